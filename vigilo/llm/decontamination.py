"""Finding benchmark passages in a training corpus with a positional inverted index.

The rarest words of every benchmark window are indexed: for each of them a
stored posting tells document, position and neighbouring words. Shifted by a
word's place in the item, postings that belong to one copy of a passage fall on
one alignment. Alignments that all rare words of a window share are candidates;
their neighbouring words settle exact phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.tables import broadcast_if_small, stored
from vigilo.sources.tables import read_table

PHRASE, RARE_WORDS = 13, 2
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case. Null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _rare_item_words(items: DataFrame, docs: DataFrame, phrase: int, rare: int) -> DataFrame:
    """``item, item_id, place, term, around, needed``: the ``rare`` rarest words of every window of each item.

    ``around`` has the item's words beside ``place``, as far as one window reaches.
    """
    split = stored(items.select("item_id", F.xxhash64("item_id", "text").alias("item"), words(F.col("text")).alias("words"))
                   .where(F.size("words") > 0).distinct(), "benchmark-items")
    terms = stored(split.select(F.explode("words").alias("term")).distinct(), "benchmark-terms")
    common = (docs.select(F.explode(words(F.col("text"))).alias("term")).join(broadcast_if_small(terms), "term")
              .groupBy("term").agg(F.count(F.lit(1)).alias("uses")))
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - phrase, F.lit(0))))
    places = (split.withColumn("start", starts)
              .select("item", "item_id", "words", "start", F.posexplode(F.slice("words", F.col("start") + 1, F.lit(phrase))))
              .withColumnsRenamed({"pos": "offset", "col": "term"}).join(common, "term", "left"))
    rarest = Window.partitionBy("item", "start").orderBy(F.coalesce("uses", F.lit(0)), "term", "offset")
    place = F.col("start") + F.col("offset")
    from_ = F.greatest(place - (phrase - 1), F.lit(0))
    return (places.withColumn("nth", F.row_number().over(rarest)).where(F.col("nth") <= rare)
            .select("item", "item_id", "term", place.alias("place"),
                    F.slice("words", from_ + 1, place - from_).alias("before"),
                    F.slice("words", place + 2, F.lit(phrase - 1)).alias("after"),
                    F.least(F.size("words"), F.lit(rare)).alias("needed"),
                    F.least(F.size("words"), F.lit(phrase)).alias("least")).distinct())


def index_words(docs: DataFrame, terms: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """Store a posting for each place of the given terms: ``term, doc_id, at, before, after``.

    ``before`` and ``after`` are the ``phrase - 1`` words on either side. Each
    document also has one posting of the empty term, ``at`` its word count.
    """
    # the empty string leads, so that places count from 1 and it stands for the document
    split = docs.select("doc_id", F.concat(F.array(F.lit("")), words(F.col("text"))).alias("words"))
    lookup = broadcast_if_small(stored(terms.select("term").union(terms.sparkSession.createDataFrame([("",)], "term string"))
                                       .distinct(), "index-terms"))
    from_ = F.greatest(F.col("pos") - (phrase - 1), F.lit(1))
    placed = split.select("doc_id", "words", F.posexplode("words")).withColumnRenamed("col", "term").join(lookup, "term")
    whole = F.col("pos") == 0
    return stored(placed.select(
        "term", "doc_id", F.when(whole, F.size("words") - 1).otherwise(F.col("pos") - 1).alias("at"),
        F.when(~whole, F.slice("words", from_ + 1, F.col("pos") - from_)).alias("before"),
        F.when(~whole, F.slice("words", F.col("pos") + 2, F.lit(phrase - 1))).alias("after")), "postings")


def _equal_run(left: Column, right: Column) -> Column:
    """How many leading elements two arrays have in common."""
    differs = F.zip_with(left, right, lambda a, b: ~a.eqNullSafe(b))
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(F.least(F.size(left), F.size(right)))


def match_items(postings: DataFrame, rare_words: DataFrame, phrase: int = PHRASE, slop: int = 0) -> DataFrame:
    """``doc_id, item_id, first, last, exact``: where documents hold an item's rare words in its order.

    Postings are shifted by the word's place in the item, and lists are
    intersected where shifts differ by ``slop`` at most. A match is exact if
    all words from ``first`` to ``last`` equal the item's and fill a window;
    otherwise it is a proximity match, and both are the place of a rare word.
    """
    near = postings.join(broadcast_if_small(stored(rare_words.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}), "rare-words")), "term")
    shift = (F.col("at") - F.col("place")).cast("long")
    around = Window.partitionBy("doc_id", "item").orderBy("shift").rangeBetween(-slop, slop)
    shared = (near.withColumn("shift", shift).withColumn("met", F.size(F.collect_set("place").over(around)))
              .where(F.col("met") >= F.col("needed")))
    left = _equal_run(F.reverse("before"), F.reverse("item_before"))
    right = _equal_run(F.col("after"), F.col("item_after"))
    exact = F.col("left") + F.col("right") + 1 >= F.col("least")
    return shared.withColumn("left", left).withColumn("right", right).select(
        "doc_id", "item_id", F.when(exact, F.col("at") - F.col("left")).otherwise(F.col("at")).alias("first"),
        F.when(exact, F.col("at") + F.col("right")).otherwise(F.col("at")).alias("last"), exact.alias("exact"))


def find_contamination(docs: DataFrame, items: DataFrame, phrase: int = PHRASE, rare: int = RARE_WORDS) -> DataFrame:
    """Per document: its words, how many lie in benchmark windows, the items found, and the verdict.

    A window is ``phrase`` consecutive words of an item, or all words of a
    shorter item. A document is contaminated if at least a twentieth of its words
    (and at least one) lie in windows. Documents and items without words match
    nothing; repeated items count once. ``doc_id`` must be unique.
    """
    rare_words = stored(_rare_item_words(items, docs, phrase, rare), "rare-words")
    postings = index_words(docs, rare_words, phrase)
    exact = match_items(postings, rare_words, phrase).where("exact").drop("exact")
    earlier = Window.partitionBy("doc_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.coalesce(F.max("last").over(earlier), F.lit(-1)), F.col("first") - 1)
    hits = (exact.withColumn("new", F.greatest(F.col("last") - covered, F.lit(0))).groupBy("doc_id")
            .agg(F.sum("new").alias("n_hit"), F.collect_set("item_id").alias("item_ids")))
    sizes = postings.where(F.col("term") == "").select("doc_id", F.col("at").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.array_sort(F.coalesce("item_ids", F.array().cast("array<long>")).cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that are not contaminated by the benchmark, with their columns."""
    found = find_contamination(docs, read_table(spark, root, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
