"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

END_ID = 0
# Pieces that a Python worker keeps with their ids: about 230 bytes each, 600 at most,
# since longer pieces, which seldom come again, are not kept.
CACHE_PIECES = 1_000_000
CACHED_CHARS = 48
TOKENIZER_FILE = "byte_bpe_50k.json"

# A byte-level tokenizer never joins what precedes a single white-space character
# with what follows it, so texts can be encoded piece by piece.
# U+001C to U+001F are white space to Python alone.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACES}]?[^{_SPACES}]++(?:[{_SPACES}]+(?![^{_SPACES}]))?|[{_SPACES}]+(?![^{_SPACES}])")
# It never joins a whole run of letters, or of digits, with a sign after it either. These
# letters are the same in every version of Unicode. An apostrophe may begin an ending such
# as 's, which must stay with what precedes it when pieces are encoded together.
_WORD = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]++|[0-9]++)(?![^\x00-\x7F]|')")


def _byte_signs() -> dict[int, str]:
    """The sign that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


_SIGNS = _byte_signs()


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, looking common pieces up.

    Most words of a corpus come again and again. Up to ``cache_size`` pieces are
    kept with their ids; only the others go through the tokenizer. Words go straight to
    its model, since they need no cutting, and all other pieces of a text at once.
    """

    def __init__(self, definition: str, cache_size: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.cache: dict[str, bytes] = {}
        self.cache_size = cache_size
        self.separator = self._ids("\0")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = {mark: self._ids(mark).tobytes() for mark in ".,;:!?"}
        self.raw = [k.to_bytes(4, "little") for k in range(self.tokenizer.get_vocab_size())]
        parts = json.loads(definition)
        cutter = parts.get("pre_tokenizer") or {}
        self.model = self.tokenizer.model if (
            parts.get("normalizer") is None and cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True)
            and not cutter.get("add_prefix_space", True)) else None

    def _ids(self, text: str) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(encoded.ids, dtype="<u4")

    def _keep(self, piece: str, ids: bytes) -> None:
        if len(self.cache) < self.cache_size and len(piece) <= CACHED_CHARS:
            self.cache[piece] = ids

    def _encode_word(self, word: str) -> bytes:
        """Ids of what ``_WORD`` matches."""
        ids = self.cache.get(word)
        if ids is None:
            signs = word.replace(" ", _SIGNS[32]) if word.isascii() else word.encode().decode("latin-1").translate(_SIGNS)
            ids = b"".join([self.raw[token.id] for token in self.model.tokenize(signs)])
            self._keep(word, ids)
        return ids

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, from one call with NUL between the pieces."""
        if not pieces:
            return []
        if len(self.separator) == 1 and not any("\0" in p or p[-1:].isspace() for p in pieces):
            ids = self._ids("\0".join(pieces))
            cuts = np.flatnonzero(ids == self.separator[0])
            if len(cuts) == len(pieces) - 1:
                raw, ends = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
                starts = [0, *(end + 4 for end in ends[:-1])]
                return [raw[a:b] for a, b in zip(starts, ends)]
        return [self._ids(p).tobytes() for p in pieces]

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` and then ``END_ID``; null counts as empty."""
        text = text or ""
        if any(token in text for token in self.added):  # these cut the text by rules of their own
            return self._ids(text).tobytes() + END_ID.to_bytes(4, "little")
        pieces, cache = _PIECE.findall(text), self.cache
        parts = list(map(cache.get, pieces))
        if None in parts:
            missing = []
            for i in [i for i, part in enumerate(parts) if part is None]:
                piece, mark = pieces[i], self.marks.get(pieces[i][-1:], b"")
                if mark and piece[-2:-1].isalnum():  # a word and the mark after it never join
                    piece = piece[:-1]
                    if piece in cache:
                        parts[i] = cache[piece] + mark
                        self._keep(pieces[i], parts[i])
                        continue
                else:
                    mark = b""
                word = self.model and _WORD.match(piece)
                if word and word.end() == len(piece):
                    parts[i] = self._encode_word(piece) + mark
                elif word:
                    missing.append((i, piece, self._encode_word(word[0]), piece[word.end():], mark))
                else:
                    missing.append((i, piece, b"", piece, mark))
            new = list(dict.fromkeys(m[3] for m in missing if m[3] not in cache))
            found = dict(zip(new, self._encode_pieces(new)))
            for i, piece, word, rest, mark in missing:
                ids = word + (found[rest] if rest in found else cache[rest])
                parts[i] = ids + mark
                self._keep(piece, ids)
            for rest, ids in found.items():
                self._keep(rest, ids)
        parts.append(END_ID.to_bytes(4, "little"))
        return b"".join(parts)


@lru_cache(maxsize=1)
def encoder(definition: str, cache_size: int = CACHE_PIECES) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(definition, cache_size)


def read_definition(path: str) -> str:
    """The tokenizer file's content, which tasks get with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
