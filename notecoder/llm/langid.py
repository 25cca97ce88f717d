"""The language of whole texts, from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its character n-grams, and a linear softmax
turns that mean into one probability a language. Both are trained by stochastic
gradient descent on a bounded sample of labelled rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAMS = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 16
# The model learns from the whole texts of so many rows at most.
SAMPLE_ROWS = 3000
# Of one row in so many a short stretch is learned, too, since short texts look different.
SHORT_EVERY = 4
# Share of texts in one or two known languages that may be rejected.
REJECTED_SHARE = 0.001

# Every ASCII character that is not a letter separates words.
_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
_CHUNK = 1 << 20


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of the byte n-grams of ``text`` in lower case, a stretch at a time.

    A gram may begin or end with the space around a word, but holds none inside.
    """
    raw = b" " + text.lower().encode("utf-8", "replace").translate(_BYTES) + b" "
    for start in range(0, len(raw), _CHUNK):
        data = np.frombuffer(raw[start:start + _CHUNK + max(GRAMS) - 1], np.uint8).astype(np.uint32)
        space = data == 32
        found = []
        for n in GRAMS:
            last = min(len(data) - n + 1, _CHUNK)
            if last <= 0:
                continue
            grams = np.full(last, n, dtype=np.uint32)
            for k in range(n):
                grams = grams * np.uint32(0x01000193) ^ data[k:k + last]
            inside = np.zeros(last, dtype=bool)
            for k in range(1, n - 1):
                inside |= space[k:k + last]
            grams = grams[~(inside | (space[:last] & space[n - 1:n - 1 + last]))]
            found.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
        if found:
            yield np.concatenate(found)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of a whole text, ascending, and how often each occurs."""
    total = np.zeros(BUCKETS, dtype=np.uint32)
    for grams in subwords(text):
        total += np.bincount(grams, minlength=BUCKETS).astype(np.uint32)
    at = np.flatnonzero(total)
    return at, total[at]


@dataclass
class LanguageModel:
    """Embeddings, softmax weights and calibration of a trained model."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def __post_init__(self) -> None:
        # The classifier is linear in the mean, so each subword has a score a language.
        self.scores = (self.embeddings @ self.weights).astype(np.float32)

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for grams in subwords(text):
            total += self.scores[grams].sum(0, dtype=np.float64)
            n += len(grams)
        return total / max(n, 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its calibrated probability and whether to accept it."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        p = _softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.threshold)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(grams: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 5, rate: float = 0.5,
          seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on nine tenths, calibrate on the rest.

    ``grams`` has the :func:`subword_counts` of each text. The temperature makes
    probabilities match how often the model is right. The threshold rejects
    ``REJECTED_SHARE`` of the held-back texts that the model gets right and of pairs of them
    in two languages, which are no less text for that.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    y = np.searchsorted(languages, labels) if languages else np.zeros(0, int)
    order = rng.permutation(len(grams))
    held, learn = order[:len(order) // 10], order[len(order) // 10:]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    steps, step = epochs * max(len(learn), 1), 0
    for _ in range(epochs):
        for k in rng.permutation(learn):
            pace = rate * (1 - step / steps)
            step += 1
            at, counts = grams[k]
            if not len(at):
                continue
            share = (counts / counts.sum())[:, None]
            mean = (embeddings[at] * share).sum(0)
            error = _softmax(mean @ weights)
            error[y[k]] -= 1
            back = weights @ error
            weights -= pace * np.outer(mean, error)
            # Each subword moves by its share; the factor keeps small shares moving.
            embeddings[at] -= pace * len(at) ** 0.5 * share * back
    model = LanguageModel(languages, embeddings, weights)
    if len(held):
        logits = np.array([(model.scores[at] * counts[:, None]).sum(0) / max(counts.sum(), 1)
                           for at, counts in (grams[k] for k in held)])
        right = np.arange(len(held)), y[held]
        grid = np.geomspace(0.05, 20, 60)
        # One text in so many may be wrong by chance: perfect answers don't mean certainty.
        doubt = 1 / (len(held) + 2)
        losses = []
        for t in grid:
            log_p = np.log(_softmax(logits / t) + 1e-12)
            losses.append(-((1 - doubt) * log_p[right] + doubt * log_p.mean(1)).mean())
        model.temperature = float(grid[int(np.argmin(losses))])
        p = _softmax(logits / model.temperature)
        sure = p.max(1)[p.argmax(1) == y[held]]
        other = np.roll(np.arange(len(held)), 1)
        mixed = _softmax((logits + logits[other])[y[held] != y[held][other]] / 2 / model.temperature).max(1)
        if len(sure):
            model.threshold = float(np.quantile(np.concatenate([sure, mixed]), REJECTED_SHARE))
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on at most about ``sample_rows`` labelled documents that are not held out.

    Languages share the sample equally, so rare ones are learned as well. Rows are chosen
    by a hash of the id: the same rows give the same model. Texts are read whole, and only
    their subword counts reach the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, sample_rows / len(counts) / n))])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, doc_id, text in zip(batch["lang"], batch["doc_id"].astype("Int64"), batch["text"]):
                parts, place = [text], zlib.crc32(text.encode("utf-8", "replace"))
                if place % SHORT_EVERY == 0:
                    start = place // SHORT_EVERY % max(len(text) - 100, 1)
                    parts.append(text[start:start + 40 + place // 7 % 150])
                for part in parts:
                    at, n = subword_counts(part)
                    rows.append((lang, doc_id, len(part), at.astype("<u2").tobytes(), n.astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "doc_id", "size", "at", "n"]).astype({"doc_id": "Int64"})

    rows = labelled.where(draw < share[F.col("lang")]).select("lang", F.col("doc_id").cast("long"), "text").mapInPandas(
        count, "lang string, doc_id long, size int, at binary, n binary").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["size"], bytes(r["at"]), r["lang"]))
    return train([(np.frombuffer(r["at"], "<u2").astype(np.int64), np.frombuffer(r["n"], "<u4")) for r in rows],
                 [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id, held_out, lang_pred, score, accepted``. Texts that are null or have
    no letters are ``und`` with score 0, and so is every text when no labelled row
    exists to learn from. Predictions read the text alone.
    """
    model = model or fit(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in text], columns=["lang_pred", "score", "accepted"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       predict("text").alias("_p")).select("doc_id", "held_out", "_p.*")


def drop_unknown(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose language is rejected, columns unchanged.

    When no labelled row exists to learn from, every text that has a letter stays.
    """
    model = fit(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def accepted(text: pd.Series) -> pd.Series:
        if not shared.value.languages:
            return pd.Series([has_letter(t) for t in text], dtype=bool)
        return pd.Series([shared.value.predict(t)[2] for t in text], dtype=bool)

    return docs.where(accepted("text"))


def identify_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document of ``source_dir``."""
    return identify(spark.read.parquet(f"{source_dir}/documents.parquet"))
