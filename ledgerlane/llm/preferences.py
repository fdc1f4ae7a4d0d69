"""Format pairs of conversations for preference training.

The turns that the chosen and the rejected conversation share from their start are
rendered once, as the prompt.  What follows becomes one completion each, with the
spans that the loss may see: the texts of the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|", "|>\n", "\n<|end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit(MIDDLE))


def _text(turn: Column) -> Column:
    return F.coalesce(turn["text"], F.lit(""))


def render(turns: Column) -> Column:
    """Render turns in order, each with its role in front and an end mark."""
    return F.array_join(F.transform(
        turns, lambda t: F.concat(_head(t), _text(t), F.lit(CLOSE))), "")


def loss_spans(turns: Column, learned_role: str) -> Column:
    """Spans (start, end) of ``learned_role``'s texts and end marks in the rendering."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, turn: Column) -> Column:
        begin = acc["at"] + F.length(_head(turn))
        end = begin + F.length(_text(turn)) + len(CLOSE)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(
            turn["role"].eqNullSafe(learned_role), F.concat(acc["spans"], span))
            .otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda acc: acc["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", chosen_col: str = "chosen",
                       rejected_col: str = "rejected",
                       learned_role: str = "assistant") -> DataFrame:
    """Return prompt and masked completions of every pair.

    ``chosen_col`` and ``rejected_col`` hold arrays of (``role``, ``text``).  The
    result has ``id_col``, ``shared_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_loss`` and ``rejected_loss`` (spans in characters).  Null roles and
    texts read as empty.  Two equal conversations share everything, so both
    completions are empty; a null or empty conversation shares nothing.
    """
    empty = F.array().cast(pairs.schema[chosen_col].dataType)
    rows = pairs.select(F.col(id_col), F.coalesce(chosen_col, empty).alias("_c"),
                        F.coalesce(rejected_col, empty).alias("_r"))
    same = F.zip_with("_c", "_r", lambda a, b: a.isNotNull() & b.isNotNull()
                      & _head(a).eqNullSafe(_head(b)) & _text(a).eqNullSafe(_text(b)))
    # zip_with pads the shorter side with nulls, so the first false ends the prefix.
    first = F.array_position(same, False)
    rows = rows.withColumn("shared_turns", F.when(first > 0, first - 1)
                           .otherwise(F.size("_c")).cast("int"))

    def rest(turns: str) -> Column:
        return F.slice(turns, F.col("shared_turns") + 1, F.size(turns))

    return rows.select(
        id_col, "shared_turns", render(F.slice("_c", F.lit(1), F.col("shared_turns"))).alias("prompt"),
        render(rest("_c")).alias("chosen"), render(rest("_r")).alias("rejected"),
        loss_spans(rest("_c"), learned_role).alias("chosen_loss"),
        loss_spans(rest("_r"), learned_role).alias("rejected_loss"))


def conversation_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Gather turn rows into one ordered array of (``role``, ``text``) per conversation.

    Turns without a number come last; ties are ordered by role and text.
    """
    rows = F.sort_array(F.collect_list(F.struct(
        F.isnull(turn_col).alias("late"), F.col(turn_col).alias("n"), "role", "text")))
    return turns.groupBy(id_col).agg(F.transform(
        rows, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
