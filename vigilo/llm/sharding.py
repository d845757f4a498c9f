"""Reproducible shuffling of a corpus into shards.

Every row gets a global row number, a Feistel network with cycle walking
permutes the numbers ``0 .. n-1``, and the permuted position gives shard and
slot. Nothing is drawn at random at run time: the same rows, seed and shard
count give the same layout on any cluster, and ``shuffled_position`` tells
where a given row number went without reading the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.sources.tables import read_table

ROUNDS = 4


def _network(number: Column, side: Column, seed: int) -> Column:
    """One pass of the Feistel network, a permutation of ``0 .. side * side - 1``."""
    left, right = F.call_function("div", number, side), number % side
    for i in range(ROUNDS):
        left, right = right, (left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), side)) % side
    return left * side + right


def shuffled_position(number: Column, total: Column, seed: int) -> Column:
    """Position of row ``number`` after shuffling ``total`` rows.

    The network works on the smallest square that holds all rows. A number
    that lands beyond the last row walks on along its cycle until it is back
    inside. Fewer than ``2 * sqrt(total) + 2`` numbers lie beyond, which bounds
    both the length of a walk and how many rows need one.
    """
    side = F.ceil(F.sqrt(total.cast("double")))
    first = _network(number, side, seed)
    walked = F.aggregate(F.sequence(F.lit(1).cast("long"), side * side - total), first,
                         lambda at, _: F.when(at < total, at).otherwise(_network(at, side, seed)))
    return F.when(first < total, first).otherwise(walked)


def number_rows(rows: DataFrame, buckets: int = 1024) -> DataFrame:
    """Columns ``row`` (the input row), ``row_number`` from 0 without gaps, ``total``.

    Rows are ordered by a hash bucket of their content and then by their
    content, so numbers do not depend on files or partitions. Equal rows are
    counted before the shuffle and numbered as one range, so many repeats of
    one row do not meet in one task. Only one count per bucket is broadcast.
    """
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    distinct = (packed.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets))))
    in_order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (distinct.groupBy("bucket").agg(F.sum("copies").alias("size"))
               .select("bucket", (F.sum("size").over(in_order) - F.col("size")).alias("before"),
                       F.sum("size").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("before") + F.col("up_to")
    return (distinct.withColumn("up_to", F.sum("copies").over(inside))
            .join(F.broadcast(offsets), "bucket")
            .select("row", "total", F.explode(F.sequence(end - F.col("copies"), end - 1)).alias("row_number")))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """The rows plus ``row_number``, ``shard`` (from 0) and ``slot`` (from 0, gapless in a shard).

    Shard sizes differ by one row at most. Any column may be null; an empty
    table gives no rows. Input columns named like the added ones are replaced.
    Rows must be comparable, so map columns are not supported.
    """
    added = ("row_number", "shard", "slot")
    position = shuffled_position(F.col("row_number"), F.col("total"), seed)
    placed = number_rows(rows).withColumn("position", position)
    return placed.select(*[F.col(f"row.`{c}`").alias(c) for c in rows.columns if c.lower() not in added],
                         "row_number", (F.col("position") % shards).cast("int").alias("shard"),
                         F.call_function("div", F.col("position"), F.lit(shards)).alias("slot"))


def shard_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with its size and checksum.

    Shards hold equal numbers of rows (law ``rows``). A null text counts as an
    empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(digest, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")
