"""Mix the sources of a corpus to target weights.

Every document gets a key by hashing, which puts the documents of a source in a
random but reproducible order. Prefix sums of their sizes along that order tell
where the source's budget ends: documents before the cut are taken, the one at
the cut in part. A budget beyond the source's size starts with whole epochs.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.tables import stored
from vigilo.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RANGE = 4_000


def weigh_in_turn(sources: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def set_targets(sources: DataFrame, share: Fraction, max_epochs: int) -> DataFrame:
    """Add ``target``: a total of ``share`` times all sizes, dealt by weight, no source above ``max_epochs`` times its size.

    ``sources`` has ``source_size`` and ``weight``, one row per source. What a
    full source cannot take goes to the others by weight. Sources fill up in
    order of size per weight, so running sums over that order tell which are
    full: those whose limit lies below an even deal of what is left.
    """
    limit, weight = F.col("source_size") * max_epochs, F.col("weight")
    full_first = Window.orderBy(limit / weight, F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = full_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * share.numerator / share.denominator
    left = total - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    dealt = sources.withColumn("even", left / open_weight).withColumn("full", limit <= F.col("even") * weight)
    # the first source that is not full sets the deal for all after it
    even = F.min(F.when(~F.col("full"), F.struct(limit / weight, "even"))).over(Window.partitionBy())["even"]
    return dealt.withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(even * weight)).drop("even", "full")


def take_to_budget(docs: DataFrame, sources: DataFrame, seed: int = 23) -> DataFrame:
    """Add ``taken``: how much of each document a mix takes that meets every source's target, repeats counted.

    ``docs`` has ``source``, ``size`` and ``doc_id``; ``sources`` has ``target``
    and ``source_size``. Documents are cut into ranges of their hashed keys, so
    no task sorts a whole source; only one sum per range is added up along a
    source.
    """
    ranges = F.greatest(F.ceil(F.col("n_docs") / ROWS_PER_RANGE), F.lit(1))
    keyed = docs.withColumn("key", F.xxhash64("doc_id", F.lit(seed)))
    budget = sources.withColumn("budget", F.round("target").cast("long")).withColumn("ranges", ranges)
    budget = budget.select(F.struct("source").alias("_source"), "source_size", "target", "budget", "ranges")
    # the upper half of the key as a number from 0 to 2^32 - 1, scaled to the number of ranges
    upper = F.shiftrightunsigned("key", 32)
    rows = (keyed.withColumn("_source", F.struct("source")).join(budget, "_source")
            .withColumn("range", F.shiftright(upper * F.col("ranges"), 32)))
    before = Window.partitionBy("_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_source", "range").agg(F.sum("size").alias("in_range")).select(
        "_source", "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("_source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.call_function("div", F.col("budget"), F.col("source_size"))).otherwise(0)
    rest = F.col("budget") - epochs * F.col("source_size")
    last = F.greatest(F.least(rest - start, F.col("size")), F.lit(0))
    return rows.join(offsets, ["_source", "range"]).select(
        *docs.columns, "source_size", "target", (epochs * F.col("size") + last).alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: Fraction = Fraction(3, 2),
                max_epochs: int = 2, seed: int = 23) -> DataFrame:
    """How many words of each document a mix of all sources takes: ``taken``, up to ``max_epochs`` times its ``size``.

    The sources, in code-point order and null last, weigh ``weights`` in turn
    and together give ``share`` times the corpus. The taken words of a source
    meet its ``target``, rounded to whole words; one document at the cut counts
    in part. Null texts have size 0; repeated rows are documents of their own;
    other columns are ignored; no rows give no rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = stored(set_targets(weigh_in_turn(sources, weights), share, max_epochs), "targets")
    return take_to_budget(sized, targets, seed)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents with the standard weights."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")
