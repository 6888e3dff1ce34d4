"""Format chats as token ids with a loss mask.

A turn is ``<|turn|>role<|text|>text<|end|>``. Role and text are encoded by
themselves and the three markers spliced in as reserved ids, so nothing in a text
can become a marker. In the formatted text too: a backslash before ``<|`` or
another backslash keeps control strings inside texts apart, and can be taken back.
"""

from __future__ import annotations

import re
from array import array

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.llm.tokens import byte_bpe

MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# Reserved ids of the markers, past the vocabulary of 50,257.
TURN, TEXT, END = 50_257, 50_258, 50_259


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "\\<|")


def unescape(text: str) -> str:
    return re.sub(r"\\(\\|<\|)", r"\1", text)


def turn_ids(role: str | None, text: str | None, tokenizer: str) -> tuple[bytes, int, int]:
    """Ids of one turn, and where those of its text begin and end."""
    encode, mark = byte_bpe(tokenizer).encode, lambda i: i.to_bytes(4, "little")
    head = mark(TURN) + encode(escape(role or "")) + mark(TEXT)
    body = encode(escape(text or ""))
    return head + body + mark(END), len(head) // 4, (len(head) + len(body)) // 4


def read_turn(ids: bytes, tokenizer: str) -> tuple[str, str, str]:
    """Role, text and formatted text of one turn, from its ids."""
    numbers, decode = array("I", ids), byte_bpe(tokenizer).decode
    at = numbers.index(TEXT)
    role, text = decode(numbers[1:at].tobytes()), decode(numbers[at + 1:-1].tobytes())
    return unescape(role), unescape(text), f"{MARKERS[0]}{role}{MARKERS[1]}{text}{MARKERS[2]}"


def format_chats(turns: DataFrame, tokenizer: str, *, learn: Column | None = None) -> DataFrame:
    """One row per turn of ``turns(conv_id, turn, role, text)``, ready to be joined up.

    ``ids`` are the turn's token ids (little-endian unsigned 32-bit), ``offset``
    is how many ids of the conversation come before them, and the loss covers its
    ids from ``loss_start`` to before ``loss_end``: the text of the roles that
    ``learn`` holds for (by default ``assistant``), and nothing otherwise.
    ``place`` counts the turns from 1. Every turn is encoded where it is read, and
    offsets are running sums, so a long conversation costs no memory.

    Null roles and texts count as empty. Null turns come first; equal ones are
    ordered by role and text, and repeated rows all stay. Other columns are left
    out; an empty table gives an empty one.
    """
    @F.pandas_udf("ids binary, first long, last long")
    def encode(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([turn_ids(r, t, tokenizer) for r, t in zip(roles, texts)], columns=["ids", "first", "last"])

    learn = F.coalesce(F.col("role") == "assistant" if learn is None else learn, F.lit(False))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    length = (F.octet_length("ids") / 4).cast("long")
    before = F.coalesce(F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (turns.select("conv_id", "turn", "role", "text", learn.alias("learn"), encode("role", "text").alias("made"))
            .select("conv_id", "turn", "role", "text", "learn", "made.*")
            .select("conv_id", F.row_number().over(order).alias("place"), before.alias("offset"), "ids",
                    (before + F.col("first")).alias("loss_start"),
                    (before + F.when(F.col("learn"), F.col("last")).otherwise(F.col("first"))).alias("loss_end")))
