"""Chat transcripts as training text with a loss mask, from a declarative template.

A finite-state machine over the roles checks the order of turns while it emits
text segments, each with a flag that says whether it counts for the loss.  The
template's control strings are escaped inside texts, so the formatted text
alone gives the turns back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.llm.rows import id_as_number, id_as_text

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and in which order they may come.

    ``turns`` has the text before and after each role's turn; other roles are
    written between ``other`` with their name.  ``control`` lists the strings
    that mean something in the format: none may begin with the end of another.
    ``follows`` names the roles that may follow each role (and ``START``).
    """

    turns: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    })
    other: tuple[str, str, str] = ("<<ROLE>>", "<</ROLE>>", "<<END>>")
    control: tuple[str, ...] = ("<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "</s>", "<<ROLE>>", "<</ROLE>>", "<<END>>")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    learnt: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for a in self.control:
            for b in self.control:
                if any(b.startswith(a[k:]) for k in range(1, len(a))) or (a != b and a in b):
                    raise ValueError(f"control strings {a!r} and {b!r} overlap")

    def _pattern(self, slashes: str) -> re.Pattern[str]:
        return re.compile("|".join(rf"{re.escape(c[0])}{slashes}(?={re.escape(c[1:])})" for c in self.control))

    def escape(self, text: str) -> str:
        """Put a backslash behind the first character of each control string (escaped ones get one more)."""
        return self._pattern(r"\\*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._pattern(r"\\+").sub(lambda m: m[0][:-1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as ``(text, counts for the loss)``."""
        before, after = self.turns.get(role) or (
            f"{self.other[0]}{self.escape(role)}{self.other[1]}", self.other[2]
        )
        return [(before, False), (self.escape(text), role in self.learnt), (after, False)]

    def parse(self, text: str) -> Iterator[tuple[str, str, int]]:
        """``(role, text, end)`` of each complete turn in formatted text."""
        at = 0
        while at < len(text):
            role = next((r for r, (before, _) in self.turns.items() if text.startswith(before, at)), None)
            if role is not None:
                start, after = at + len(self.turns[role][0]), self.turns[role][1]
            else:
                named = text.find(self.other[1], at)
                if named < 0:
                    return
                role, after = self.unescape(text[at + len(self.other[0]) : named]), self.other[2]
                start = named + len(self.other[1])
            end = text.find(after, start)
            if end < 0:
                return
            at = end + len(after)
            yield role, self.unescape(text[start:end]), at


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """``(conv_id, turn_no, segment, text, loss, in_order)``: the conversations as text segments.

    Rows come out by conversation and in order, which is by ``turn`` (null
    last), then role and text.  Null roles and texts are empty; no turn is left
    out, and ``in_order`` is false from the first turn of a conversation that
    may not follow the one before.  Repeated rows are turns of their own.  A
    conversation streams through one task, a turn at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, n, good = object(), START, 0, True
        for b in batches:
            rows = []
            for conv, role, text in zip(b["conv_id"], b["role"], b["text"], strict=True):
                conv = None if pd.isna(conv) else conv
                if conv != current:
                    current, state, n, good = conv, START, 0, True
                good &= role in template.follows.get(state, ())
                state = role
                rows += [(conv, n, k, t, loss, good) for k, (t, loss) in enumerate(template.segments(role, text))]
                n += 1
            yield pd.DataFrame(rows, columns=["conv_id", "turn_no", "segment", "text", "loss", "in_order"])

    ordered = (
        turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    )
    segments = ordered.select(id_as_text("conv_id"), "role", "text").mapInPandas(
        run, "conv_id string, turn_no long, segment int, text string, loss boolean, in_order boolean"
    )
    return id_as_number(segments, "conv_id")


def digest_chats(segments: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row for each conversation, read back from its formatted text.

    ``segments`` comes from ``format_chats``, in its order.  Returns ``(conv_id,
    n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, in_order)``:
    the turns are parsed from the text alone, the loss text is what the flags
    mark, unescaped.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = object()
        current, n, turns, loss_chars, loss, chars, rest, good = none, 0, sha256(), 0, sha256(), 0, "", True

        def row() -> tuple:
            if rest:
                raise ValueError(f"conversation {current} does not end with a whole turn")
            return current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, good

        for b in batches:
            rows = []
            columns = (b["conv_id"], b["text"], b["loss"], b["in_order"])
            for conv, text, counts, in_order in zip(*columns, strict=True):
                conv = None if pd.isna(conv) else conv
                if conv != current:
                    if current is not none:
                        rows.append(row())
                    current, n, turns, loss_chars, loss, chars, rest = conv, 0, sha256(), 0, sha256(), 0, ""
                good = bool(in_order)
                chars += len(text)
                if counts:
                    plain = template.unescape(text)
                    loss_chars += len(plain)
                    loss.update(plain.encode())
                rest += text
                end = 0
                for role, said, end in template.parse(rest):
                    n += 1
                    turns.update(f"{role}\n{said}\n".encode())
                rest = rest[end:]
            yield frame(rows)
        if current is not none:
            yield frame([row()])

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names)

    digests = segments.select(id_as_text("conv_id"), "text", "loss", "in_order").mapInPandas(
        run,
        "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean",
    )
    return id_as_number(digests, "conv_id")
