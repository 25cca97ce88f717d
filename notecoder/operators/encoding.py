"""Subword encoding of note text and batch scoring with a trained network.

Tokenizing is the one step with no built-in Spark equivalent, so it runs as
an iterator ``pandas_udf``: each Python worker loads the tokenizer once and
encodes whole Arrow batches with the ``tokenizers`` library.  Truncation,
boundary tokens, padding and the attention mask are plain array expressions
in the JVM.  Scoring hands padded id batches to a user-supplied predict
function through ``predict_batch_udf``, so the network is loaded once per
worker and fed fixed-size batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MAX_LENGTH = 512
# Characters encoded in one call. A text takes many times its size until its ids are out.
CALL_CHARS = 1 << 20


@dataclass(frozen=True)
class Boundaries:
    """Ids of the start, end and padding tokens a sequence is framed with."""
    start: int
    end: int
    pad: int


# BERT's special ids: [PAD] 0, [UNK] 100, [CLS] 101, [SEP] 102, [MASK] 103.
BERT_BOUNDARIES = Boundaries(start=101, end=102, pad=0)


def wordpiece_tokenizer_json(vocab: dict[str, int], unk_token: str = "[UNK]",
                             lowercase: bool = True) -> str:
    """A lower-casing WordPiece tokenizer over ``vocab`` as a JSON string."""
    from tokenizers import Tokenizer, normalizers, pre_tokenizers
    from tokenizers.models import WordPiece

    tok = Tokenizer(WordPiece(vocab, unk_token=unk_token))
    tok.normalizer = normalizers.BertNormalizer(lowercase=lowercase)
    tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tok.to_str()


def tokenizer_file_json(path: str) -> str:
    """Read a ``tokenizers`` JSON file so it travels with the task closure."""
    with open(path, encoding="utf-8") as handle:
        return handle.read()


def boundaries_for(tokenizer_json: str) -> Boundaries:
    """Boundary ids from a tokenizer's own special tokens.

    ``[CLS]``/``[SEP]``/``[PAD]`` when present, then ``<s>``/``</s>``/``<pad>``,
    then start- and end-of-text markers, else the last added special token.
    """
    from tokenizers import Tokenizer

    tok = Tokenizer.from_str(tokenizer_json)
    for start, end, pad in (("[CLS]", "[SEP]", "[PAD]"), ("<s>", "</s>", "<pad>"),
                            ("<|startoftext|>", "<|endoftext|>", "<|endoftext|>")):
        ids = [tok.token_to_id(t) for t in (start, end, pad)]
        if None not in ids:
            return Boundaries(*ids)
    specials = [t["id"] for t in json.loads(tokenizer_json).get("added_tokens", []) if t.get("special")]
    if not specials:
        raise ValueError("the tokenizer has no special token to frame sequences with")
    return Boundaries(specials[-1], specials[-1], specials[-1])


def encoded_parts(texts: pd.Series, tokenizer, chars: int = CALL_CHARS) -> Iterator[pd.Series]:
    """Token ids of ``texts`` in order, in parts of about ``chars`` characters or one longer text."""
    for _, part in texts.groupby(texts.str.len().cumsum().to_numpy() // chars):
        encoded = tokenizer.encode_batch_fast(part.tolist(), add_special_tokens=False)
        yield pd.Series([np.asarray(e.ids, dtype=np.int32) for e in encoded])


def token_ids(text: Column | str, tokenizer_json: str) -> Column:
    """Token ids of each text without special tokens (null text encodes as empty)."""

    @pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from tokenizers import Tokenizer

        tok = Tokenizer.from_str(tokenizer_json)
        tok.encode_special_tokens = True
        for texts in batches:
            yield from encoded_parts(texts.fillna(""), tok)

    return encode(F.col(text) if isinstance(text, str) else text)


def framed_ids(ids: Column, max_length: int, b: Boundaries) -> Column:
    """Ids cut to ``max_length - 2`` and framed by the start and end tokens."""
    body = F.slice(ids, 1, max_length - 2)
    return F.concat(F.array(F.lit(b.start)), body, F.array(F.lit(b.end)))


def truncate_and_pad(df: DataFrame, ids_col: str = "token_ids", max_length: int = MAX_LENGTH,
                     boundaries: Boundaries = BERT_BOUNDARIES, padding: str = "max_length") -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` of a fixed width.

    Truncation is on the right and counts the two boundary tokens.  With
    ``padding='max_length'`` every row has ``max_length`` entries; with
    ``'longest'`` rows pad to the longest framed row of ``df`` (one small
    aggregate, a single number).
    """
    framed = df.withColumn("_framed", framed_ids(F.col(ids_col), max_length, boundaries))
    if padding == "max_length":
        width = F.lit(max_length)
    elif padding == "longest":
        longest = framed.agg(F.max(F.size("_framed"))).first()[0] or 2
        width = F.lit(int(longest))
    else:
        raise ValueError(f"unknown padding {padding!r}")
    fill = F.greatest(width - F.size("_framed"), F.lit(0))
    return (framed.withColumn("input_ids", F.concat(
                "_framed", F.array_repeat(F.lit(boundaries.pad), fill)))
            .withColumn("attention_mask", F.concat(
                F.array_repeat(F.lit(1), F.size("_framed")), F.array_repeat(F.lit(0), fill)))
            .drop("_framed"))


def score_with_encoder(df: DataFrame, make_predict_fn: Callable, num_labels: int,
                       max_length: int = MAX_LENGTH, batch_size: int = 64) -> DataFrame:
    """Add ``logits`` from a user-supplied network for every row of ``df``.

    ``df`` holds fixed-width ``input_ids`` and ``attention_mask`` (see
    ``truncate_and_pad``).  ``make_predict_fn`` runs once per Python worker
    and returns a function mapping two ``(batch, max_length)`` int arrays to
    a ``(batch, num_labels)`` float array, as ``predict_batch_udf`` expects.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, FloatType

    predict = predict_batch_udf(make_predict_fn, return_type=ArrayType(FloatType()),
                                batch_size=batch_size,
                                input_tensor_shapes=[[max_length], [max_length]])
    return df.withColumn("logits", predict(F.col("input_ids"), F.col("attention_mask")))


def bag_of_tokens_network(weights: np.ndarray, bias: np.ndarray) -> Callable:
    """``make_predict_fn`` for a mean-of-token-rows linear network.

    Row ``i`` of ``weights`` holds token ``i``'s contribution to each label;
    padded positions are masked out.  A stand-in for any trained encoder with
    the same input and output shapes.
    """

    def make():
        w = np.asarray(weights, dtype=np.float32)
        b = np.asarray(bias, dtype=np.float32)

        def predict(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            ids = np.clip(ids.astype(np.int64), 0, w.shape[0] - 1)
            m = mask.astype(np.float32)[..., None]
            summed = (w[ids] * m).sum(axis=1)
            return (summed / np.maximum(m.sum(axis=1), 1.0) + b).astype(np.float32)

        return predict

    return make
