"""Conversations as training text, with attachments as placeholders and a loss mask.

A turn's content is a list of typed parts. A visitor flattens them in order: text stays
text, and an image, a recording or a document becomes a placeholder, with a note of
what it refers to and how many tokens it will take.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, HEADER_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

PART = ("struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, "
        "pages: int>")
_TURN = ("conv_id long, turn long, role string, formatted string, loss_start int, loss_end int, "
         "attachments array<struct<position: int, type: string, ref: string, tokens: long>>")


def escape(text: str) -> str:
    """``text`` without control strings: a backslash goes between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one turn; a subclass can size attachments for its model.

    Neighbouring text parts are escaped as one, so no control string forms between them.
    Call :meth:`finished` for the text.
    """

    patch, tokens_per_second, tokens_per_page = 28, 25, 1024

    def __init__(self) -> None:
        self.text, self.unescaped = "", ""
        self.attachments: list[tuple[int, str, str | None, int]] = []

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        getattr(self, f"visit_{kind}" if kind in ("text", "image", "audio", "document") else "visit_other")(part)

    def finished(self) -> str:
        """The turn's text so far, escaped."""
        self.text, self.unescaped = self.text + escape(self.unescaped), ""
        return self.text

    def visit_text(self, part: dict) -> None:
        self.unescaped += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        width, height = part["width"] or self.patch, part["height"] or self.patch
        self.attach(part, math.ceil(width / self.patch) * math.ceil(height / self.patch))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * self.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 1) * self.tokens_per_page)

    def visit_other(self, part: dict) -> None:
        self.attach(part, 1, "attachment")

    def attach(self, part: dict, tokens: int, name: str | None = None) -> None:
        self.attachments.append((len(self.finished()), part["type"], part["ref"], max(tokens, 1)))
        self.text += f"<|{name or part['type']}|>"


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every turn of ``conv_id, turn, role, parts`` (an array of ``PART``).

    A conversation is its turns' ``formatted`` texts in order. ``loss_start`` and
    ``loss_end`` bound what is learned, the content of assistant turns, and are equal
    for others. ``attachments`` has each placeholder's place in ``formatted``, its
    reference and its expanded token count; a part of an unknown type counts as one
    token. Null roles, parts and texts count as empty. Turns are formatted one by one, so conversations can be of any length.
    """

    def form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, turn, role, parts in batch.itertuples(index=False):
                visitor = PartVisitor()
                for part in parts if parts is not None else ():
                    visitor.visit(part)
                head, text = START + escape(role or "") + HEADER_END, visitor.finished()
                end = len(head) + len(text) * (role == LEARNED_ROLE)
                rows.append((conv_id, turn, role, head + text + END + "\n", len(head), end,
                             [(len(head) + at, *rest) for at, *rest in visitor.attachments]))
            out = pd.DataFrame(rows, columns=["conv_id", "turn", "role", "formatted", "loss_start",
                                              "loss_end", "attachments"])
            yield out.astype({"conv_id": "Int64", "turn": "Int64"})

    return turns.select("conv_id", "turn", "role", "parts").mapInPandas(form, _TURN)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn, placeholders included."""
    role, content = formatted.removeprefix(START).removesuffix(END + "\n").split(HEADER_END, 1)
    return unescape(role), unescape(content)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text conversations, read them back and sum each one up.

    ``turns`` has ``conv_id, turn, role, text``; rows that repeat a turn follow one another
    by role and text, and rows without a turn come last. Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``. Sorted turns stream past, so a task holds one at a time.
    """
    part = F.from_json(F.lit("{}"), PART).withField("type", F.lit("text")).withField(
        "text", F.coalesce("text", F.lit("")))
    formatted = format_turns(turns.select("conv_id", "turn", "role", F.array(part).alias("parts")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, done = None, []

        def close() -> None:
            if conv:
                done.append((conv["id"], conv["n"], conv["all"].hexdigest(), conv["learned"],
                             conv["loss"].hexdigest(), conv["chars"]))

        for batch in batches:
            for conv_id, text, start, end in batch.itertuples(index=False):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if conv is None or conv["id"] != conv_id:
                    close()
                    conv = {"id": conv_id, "n": 0, "learned": 0, "chars": 0,
                            "all": hashlib.sha256(), "loss": hashlib.sha256()}
                role, content = read_turn(text)
                learned = unescape(text[start:end])
                conv["n"] += 1
                conv["chars"] += len(text)
                conv["learned"] += len(learned)
                conv["all"].update(f"{role}\n{content}\n".encode("utf-8", "replace"))
                conv["loss"].update(learned.encode("utf-8", "replace"))
            yield table(done)
            done.clear()
        close()
        yield table(done)

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                           "formatted_chars"]).astype({"conv_id": "Int64"})

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long"))
