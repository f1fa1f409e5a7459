"""Training examples from conversations: one per assistant turn, with all turns before it as context.

Each turn is written as ``<|role|>`` + text + ``<|end|>``.  Characters that
start a control string of this or other common templates are escaped inside
roles and texts and can be read back exactly.  A conversation is written once;
an example is the written text up to the end of its reply, and only the
reply's text is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of control strings and what stands for them in a text; the ampersand is first in, last out.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;", "|": "&#124;"}
OPEN, BETWEEN, END = "<|", "|>", "<|end|>"


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns`` (``conv_id, turn, role, text``), and one for turns after the last of them.

    Returns ``conv_id, example`` (from 0), ``n_turns``, ``formatted`` (all turns up to and with this one),
    ``loss_start`` (from 0) and ``loss_chars``: the stretch of ``formatted`` to train on.  The row for trailing
    turns, and that of a conversation without an assistant, has a stretch of length 0; ``is_last`` marks the row
    that holds the whole conversation.  Turns are ordered by ``turn``, ties by role and text, null turns first;
    repeated rows stay.  Null roles and texts count as empty; rows with a null conversation id form one conversation.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    head = F.transform("turns", lambda t: F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(BETWEEN)))
    written = whole.select("conv_id", "turns", head.alias("heads"), F.transform("turns", lambda t: escaped(t["text"])).alias("texts"))
    parts = written.select(
        "conv_id", F.size("turns").alias("n"), F.transform("turns", lambda t: t["role"]).alias("roles"),
        F.transform("texts", F.length).alias("sizes"),
        F.zip_with("heads", "texts", lambda h, t: F.concat(h, t, F.lit(END))).alias("parts"))
    # Where each turn ends in the whole text.
    ends = F.aggregate("parts", F.array().cast("array<int>"), lambda done, part: F.concat(
        done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + F.length(part))))
    placed = parts.select("conv_id", "n", "roles", "sizes", F.array_join("parts", "").alias("whole"), ends.alias("ends"))
    wanted = F.filter(F.sequence(F.lit(1), F.col("n")), lambda k: (F.element_at("roles", k) == "assistant") | (k == F.col("n")))
    shown = placed.select("*", F.posexplode(wanted).alias("example", "k"))
    trained = F.element_at("roles", F.col("k")) == "assistant"
    size = F.element_at("sizes", F.col("k"))
    end = F.element_at("ends", F.col("k"))
    return shown.select(
        "conv_id", "example", F.col("k").alias("n_turns"), F.substring("whole", F.lit(1), end).alias("formatted"),
        (end - len(END) - size).alias("loss_start"), F.when(trained, size).otherwise(0).alias("loss_chars"),
        (F.col("k") == F.col("n")).alias("is_last"))


def read_turns(formatted: Column) -> Column:
    """Turns of a written text as an array of ``role, text``, as they were before formatting."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(F.substring(part, 3, 2**31 - 1), BETWEEN, 1)).alias("role"),
        unescaped(F.substring_index(part, BETWEEN, -1)).alias("text")))


def read_back(examples: DataFrame) -> DataFrame:
    """Digest of each conversation as its written examples hold it.

    ``conv_id, n_turns, turns_sha256`` (role, line break, text, line break of every turn), ``loss_chars,
    loss_sha256`` (all text trained on, each reply once, in order) and ``formatted_chars`` (length of the example
    that holds the whole conversation).
    """
    reply = unescaped(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.select(
        "conv_id", "example", reply.alias("reply"), F.when(F.col("is_last"), F.col("formatted")).alias("whole"))
    found = read.groupBy("conv_id").agg(
        F.max("whole").alias("whole"), F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"))
    found = found.select("conv_id", "whole", read_turns(F.col("whole")).alias("turns"),
                         F.array_join(F.transform("replies", lambda r: r["reply"]), "").alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"))
