"""Mixes sources to target weights: how often each document goes into the mix.

Sources share a budget of words by weight. Whole epochs of a source come first;
what is then left of its target is filled by weighted sampling without
replacement (Efraimidis and Spirakis): a document's key is an exponential
variate divided by its quality weight, and the documents with the smallest keys
are taken until the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.columns import quoted
from tripmill.llm.storage import stored

MOST_REPEATS = 3
KEY_BINS = 4096
NEW_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: str = "text") -> Column:
    """A quality weight between 0.05 and 1: the share of characters that are none of the signs frequent in markup and junk."""
    length = F.length(text)
    plain = F.length(F.translate(F.col(text), "#*$%&|<>{}[]\\^~_=+@!", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.when(length > 0, plain / length), F.lit(0.05)))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh as ``weights`` in turn, and share the sum of all
    sizes. A target stops at ``most_repeats`` times its source's size; the others share the rest by
    weight. The common level is the largest of the levels reached when the sources with the lowest
    caps per weight are full, which a running sum gives without iteration.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    everything = Window.partitionBy()
    by_cap = Window.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    level = (F.sum("source_size").over(everything) - F.sum("cap").over(by_cap) + F.col("cap")) / (
        F.sum("weight").over(everything) - F.sum("weight").over(by_cap) + F.col("weight")
    )
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("cap", (F.col("source_size") * most_repeats).cast("double"))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .select("source", "source_size", F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"))
    )


def with_mix(
    docs: DataFrame, size: Column, quality: Column, keep: list[str], weights: tuple[float, ...] = (1.0, 2.0, 3.0), seed: int = 0
) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (= copies * size) to every document.

    ``docs`` has ``doc_id`` and ``source``, and ``keep`` names the columns to carry along; ``size`` and
    ``quality`` say how much a document holds and how much it is worth. Columns of ``keep`` with the
    names of new ones are replaced. The draw is a hash of the
    id and the seed, so reruns agree. Documents without words, null texts among them, are taken
    as often as their source is repeated in full. An empty table stays empty.

    A source is never sorted as a whole: its keys are summed in bins, bins below the budget are
    taken at once, and only the bin in which the budget ends is put in order.
    """
    kept = [quoted(c) for c in keep if c.lower() not in NEW_COLUMNS]
    # (0, 1]: a uniform variate from the 53 top bits of a hash.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 1) / float(1 << 53)
    rows = docs.select(*kept, F.col("source").alias("__source"), size.alias("size"), (-F.log(uniform) / quality).alias("__key"), F.xxhash64(F.lit(seed + 1), "doc_id").alias("__tie"))
    # Sizes and qualities take a look at every text, so they are found once.
    rows = stored(rows.withColumn("__bin", F.floor((1 - F.exp(-F.col("__key"))) * KEY_BINS)), "mix")

    # One row for each source and bin of keys, whatever the number of documents.
    bins = rows.groupBy("__source", "__bin").agg(F.sum("size").alias("bin_size"))
    sources = bins.groupBy(F.col("__source").alias("source")).agg(F.sum("bin_size").alias("source_size"))
    targets = source_targets(sources, weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
    running = Window.partitionBy("__source").orderBy("__bin")
    filled = bins.join(plan, F.col("__source").eqNullSafe(F.col("source"))).withColumn("after", F.sum("bin_size").over(running))
    before, after, rest = F.col("after") - F.col("bin_size"), F.col("after"), F.col("rest")
    # The last bin that the budget takes whole, and the one in which it ends.
    budget = filled.groupBy(F.col("__source").alias("__s")).agg(
        *(F.first(c).alias(c) for c in ("source_size", "target", "epochs", "rest")),
        F.max(F.when((after <= rest) & (rest > 0), F.col("__bin"))).alias("__whole"),
        F.min(F.when((before < rest) & (after > rest), F.struct("__bin", before.alias("before")))).alias("__end"),
    )
    # One row for each source goes to all tasks, so that the texts stay where they are.
    joined = rows.join(F.broadcast(budget), F.col("__source").eqNullSafe(F.col("__s")))
    last = F.coalesce(F.col("__bin") == F.col("__end.__bin"), F.lit(False))
    ordered = Window.partitionBy("__source", "__bin").orderBy("__key", "__tie")
    whole = joined.where(~last).withColumn("more", F.coalesce(F.col("__bin") <= F.col("__whole"), F.lit(False)))
    # A document belongs to the mix if the budget reaches its middle.
    cut = joined.where(last).withColumn("more", F.col("__end.before") + F.sum("size").over(ordered) - F.col("size") / 2 <= F.col("rest"))
    both = whole.unionByName(cut).withColumn("copies", (F.col("epochs") + F.col("more").cast("int")).cast("int"))
    return both.select(*kept, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
