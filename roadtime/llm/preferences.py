"""Format preference pairs for training on chosen and rejected answers.

The turns that both conversations begin with are rendered once, as the prompt.
What follows is rendered as two completions, each with the character spans
that count for training: the assistant's own words, not the markers or the
user's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row (conv_id, turns) per conversation, turns in order.

    A conversation is one training example, so its turns must fit one row.
    Exact repeats of a turn count once.
    """
    turns = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return conversations.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn.role, F.lit("user")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.replace(F.coalesce(turn.text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _body(t), F.lit("<|end|>\n"))), "")


def _learned(turns: Column) -> Column:
    """(start, stop) of each assistant turn's text and end marker in the rendered turns."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state.at + F.length(_opening(turn))
        stop = start + F.length(_body(turn)) + len("<|end|>")
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"), F.when(turn.role == "assistant", F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return F.aggregate(turns, nothing, add, lambda state: state.spans)


def format_preferences(pairs: DataFrame, *, id_column: str = "pair_id") -> DataFrame:
    """Rows (id, shared_turns, prompt, chosen, chosen_spans, rejected, rejected_spans).

    ``pairs`` has columns chosen and rejected, arrays of (role, text). Spans
    count characters of their completion. Identical conversations, and one
    that continues the other, have an empty completion on at least one side. A
    null conversation has no turns, a null text is empty and a null role is the
    user's. "<|" inside a text is broken up, so that no text can pass for a marker.
    """
    turns = {side: F.coalesce(F.col(side).cast(TURNS), F.array().cast(TURNS)) for side in ("chosen", "rejected")}
    rows = pairs.select(F.col(id_column), *(column.alias(side) for side, column in turns.items()))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", 1, shorter), F.slice("rejected", 1, shorter), lambda a, b: a.eqNullSafe(b))
    difference = F.array_position(same, False)
    rows = rows.withColumn("shared_turns", F.when(difference > 0, difference - 1).otherwise(shorter).cast("int"))
    rest = {side: F.slice(side, F.col("shared_turns") + 1, F.size(side)) for side in turns}
    return rows.select(id_column, "shared_turns", _rendered(F.slice("chosen", 1, F.col("shared_turns"))).alias("prompt"),
                       *(c for side, turn in rest.items() for c in (_rendered(turn).alias(side), _learned(turn).alias(f"{side}_spans"))))
