"""Collapses logged snapshots of growing conversations, and renders what is left as chat text.

Chat services often log a conversation anew after every turn. A running hash of
each conversation's first turns finds the logs that are the beginning of a
longer one; only the longest remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.storage import stored

#: Turns are numbered and hashed in spans of so many turn numbers, so that a long conversation is spread over tasks.
SPAN = 1000


def _beginnings(turns: DataFrame) -> DataFrame:
    """``log, place, turns, hash`` for each number of first turns of each log.

    The hash joins those of all turns up to there, each made with its place. Places and
    hashes run within a span; what came before a span is added from one row per span.
    """
    within = Window.partitionBy("log", "span").orderBy("turn", "role", "text")
    spans = Window.partitionBy("log").orderBy("span")
    earlier = spans.rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("span", F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62)))).withColumn("place", F.row_number().over(within).cast("long"))
    sizes = placed.groupBy("log", "span").agg(F.max("place").alias("size"))
    sizes = sizes.select("log", "span", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy("log")).alias("turns"))
    place = F.col("place") + F.col("before")
    hashed = placed.join(sizes, ["log", "span"]).select("log", "span", "turns", place.alias("place"), *(F.xxhash64(F.lit(i), place, "role", "text").alias(f"h{i}") for i in (0, 1)))
    upto = Window.partitionBy("log", "span").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    sums = hashed.groupBy("log", "span").agg(*(F.bit_xor(f"h{i}").alias(f"s{i}") for i in (0, 1)))
    sums = sums.select("log", "span", *(F.coalesce(F.bit_xor(f"s{i}").over(earlier), F.lit(0)).alias(f"s{i}") for i in (0, 1)))
    running = hashed.select("log", "span", "turns", "place", *(F.bit_xor(f"h{i}").over(upto).alias(f"h{i}") for i in (0, 1)))
    return running.join(sums, ["log", "span"]).select("log", "place", "turns", F.struct(*(F.col(f"h{i}").bitwiseXOR(F.col(f"s{i}")).alias(f"h{i}") for i in (0, 1))).alias("hash"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns, snapshots`` of the conversations that are no beginning of another.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken in order of ``turn``, exact repeats once;
    a null role is ``user`` and a null text empty. Of conversations with the same turns the one with the
    smallest id remains, and ``snapshots`` counts how many there were. Nothing says which rows without a
    ``conv_id`` belong together, so each is a conversation of one turn. An empty table gives no rows.
    Long texts stay whole, and other columns are left out.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    alone = F.when(F.col("conv_id").isNull(), F.sha2(F.to_json(F.struct("turn", "role", "text")), 256))
    # Ids come before rows without one.
    rows = rows.select(F.struct(F.col("conv_id").isNull().alias("no_id"), "conv_id", alone.alias("alone")).alias("log"), "turn", "role", "text").distinct()
    begun = stored(_beginnings(rows), "chat-beginnings")
    # Copies of one log meet here as one row per task, so a log repeated a million times is no hot key.
    last = begun.where("place = turns").groupBy("hash").agg(F.min("log").alias("log"), F.count(F.lit(1)).alias("snapshots"))
    kept = last.join(begun.where("place < turns").select("hash").distinct(), "hash", "left_anti").select("log", "snapshots")
    whole = rows.join(kept, "log").groupBy("log").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"), F.first("snapshots").alias("snapshots"))
    return whole.select("log.conv_id", "turns", "snapshots")


def render_chat(conversations: DataFrame, begin: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Adds ``chat``: each turn as its role and text between two marks. Marks inside a text lose their bars, so no text can fake a turn."""

    def plain(text: Column) -> Column:
        return F.replace(F.replace(text, F.lit(begin), F.lit(begin.replace("|", ""))), F.lit(end), F.lit(end.replace("|", "")))

    def one(turn: Column) -> Column:
        return F.concat(F.lit(begin), plain(turn["role"]), F.lit("\n"), plain(turn["text"]), F.lit(end))

    return conversations.withColumn("chat", F.array_join(F.transform("turns", one), "\n"))
