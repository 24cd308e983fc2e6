"""Chat conversations as single training texts with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.expressions import total

START, SPLIT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
# What turns an opening bracket into a control string, here and in other common chat templates.
_TAILS = r"(\||/?s>|/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the opening bracket of every control string; one more where some already stand."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One text per conversation: conv_id, formatted, loss_spans.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are sorted by turn number, role and text. Neighbouring turns
    of one role share a role mark: ``<|start|>role<|text|>one<|next|>two<|end|>``.
    Null roles and texts count as empty; repeated rows are repeated turns; rows
    with a null conv_id form one conversation. ``loss_spans`` lists start (from
    0) and length, in code points, of each assistant text inside ``formatted``.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), text("role").alias("role"), text("text").alias("text")))).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        before, after = F.get(F.col("turns"), i - 1)["role"], F.get(F.col("turns"), i + 1)["role"]
        return F.struct(
            F.when(before.eqNullSafe(turn["role"]), F.lit("")).otherwise(F.concat(F.lit(START), escape(turn["role"]), F.lit(SPLIT))).alias("head"),
            escape(turn["text"]).alias("body"),
            F.when(after.eqNullSafe(turn["role"]), F.lit(NEXT)).otherwise(F.lit(END)).alias("tail"),
            (turn["role"] == "assistant").alias("loss"))

    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def place(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        return F.struct(
            (start + F.length(p["body"]) + F.length(p["tail"])).alias("at"),
            F.when(p["loss"], F.concat(state["spans"], F.array(F.struct(start.alias("start"), F.length(p["body"]).cast("long").alias("length")))))
            .otherwise(state["spans"]).alias("spans"))

    return (rows.withColumn("pieces", F.transform("turns", piece))
            .select("conv_id",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "").alias("formatted"),
                    F.aggregate("pieces", state, place)["spans"].alias("loss_spans")))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    groups = F.filter(F.split(formatted, r"<\|start\|>"), lambda g: g != "")

    def turns(group: Column) -> Column:
        halves = F.split(F.regexp_replace(group, r"<\|end\|>$", ""), r"<\|text\|>")
        return F.transform(F.split(halves[1], r"<\|next\|>"), lambda t: F.struct(
            unescape(halves[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(groups, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: numbers and SHA-256 digests of their turns and of the text under the loss mask."""
    turns = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return (formatted.withColumns({"read_turns": turns, "learned": learned})
            .select("conv_id", F.size("read_turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("read_turns", ""), 256).alias("turns_sha256"),
                    total(F.transform("learned", lambda t: F.length(t).cast("long"))).alias("loss_chars"),
                    F.sha2(F.array_join("learned", ""), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
