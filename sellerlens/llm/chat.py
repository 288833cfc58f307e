"""Conversations rendered with turn marks, proven to read back unchanged.

A turn is written as ``<|im_start|>role``, a new line, the text and
``<|im_end|>`` with a new line. Each rendered turn is parsed again at once. If
that does not return the same role and text, because they contain marks of
their own, the turn is escaped and must then read back the same. The parser
takes every mark for one wherever it stands, so none inside a role or text
stays as it is.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
# Between the marks of a turn a role holds no other mark than that of a new line, and a text none at all.
TURN = re.compile(r"<\|im_start\|>([^<\n]*(?:<(?!\|im_(?:start|end)\|>)[^<\n]*)*)\n"
                  r"([^<]*(?:<(?!\|(?:im_start|im_end|nl)\|>)[^<]*)*)<\|im_end\|>\n")
RENDERED = (T.StructType().add("formatted", T.StringType()).add("loss_start", T.LongType()).add("loss_end", T.LongType()))


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Take one backslash out of every ``<\\|``, ``<\\\\|`` and so on."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of rendered turns; fails if anything stands outside of them."""
    turns, at = [], 0
    while at < len(formatted):
        m = TURN.match(formatted, at)
        if not m:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(m[1].replace(LINE, "\n")), unescape(m[2])))
        at = m.end()
    return turns


def _reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return parse(formatted) == [(role, text)]
    except ValueError:
        return False


def render_turn(role: str, text: str, learn: str = "assistant") -> tuple[str, int, int]:
    """The rendered turn, and where the text to learn from starts and ends in it (0, 0 if there is none)."""
    for r, t in ((role, text), (escape(role).replace("\n", LINE), escape(text))):
        formatted = f"{START}{r}\n{t}{END}\n"
        if _reads_back(formatted, role, text):
            at = len(START) + len(r) + 1
            return (formatted, at, at + len(t)) if role == learn else (formatted, 0, 0)
    raise ValueError("an escaped turn does not read back")


@F.pandas_udf(RENDERED)
def _render(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([render_turn(r or "", t or "") for r, t in zip(roles, texts)], columns=RENDERED.names)


def format_turns(turns: DataFrame) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text``: adds ``formatted``, ``loss_start`` and ``loss_end``.

    The rendered turns of a conversation, joined in order, are its training
    text; a long conversation stays spread over its rows. Null roles and
    texts are empty. Other columns are kept.
    """
    names = RENDERED.names
    return turns.drop(*names).withColumn("__r", _render("role", "text")).select("*", *[F.col(f"__r.{n}") for n in names]).drop("__r")


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations and digest what they say, one row per conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    new line, and ``loss_sha256`` the unescaped text to learn from. Turns are
    taken in order of ``turn``, nulls first; equal numbers in order of their
    rendered text. The turns stream by, so a conversation may be of any length.
    """
    def digest(batches):
        current, state = None, None

        def row():
            conv_id, n, turns, chars, loss, size = state
            return {"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": size}

        for batch in batches:
            done = []
            for conv_id, text, start, end in zip(*(batch[i].to_pylist() for i in range(4))):
                if state is None or conv_id != current:
                    done += [row()] if state else []
                    current, state = conv_id, [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                learned = unescape(text[start:end])
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([row()], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
               .select(F.col("conv_id").cast("long"), "formatted", "loss_start", "loss_end"))
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
