"""How far the sources of a corpus differ in their words, per language.

White-space chunks are counted per document and added up inside each task, so
only distinct chunks travel. Each distinct chunk is cut into its terms once; the
terms are joined back to the counts of the chunk. Shares are whole numbers, so
every result is exact and the same on any cluster.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.tables import stored
from vigilo.sources.tables import read_table

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SCALE = 1_000_000_000
HELD_CHUNKS = 600_000
MATRIX_CELLS = 1_000_000
MANY = -1  # stands for enough documents


class ChunkCounts:
    """White-space chunks of one language: occurrences per source, and the first documents with each."""

    def __init__(self, enough: int):
        self.enough = enough
        self.per_source: dict[str, Counter[bytes]] = defaultdict(Counter)
        self.holders: dict[bytes, tuple[int, ...]] = {}

    def add(self, document: int, source: str, text: str) -> None:
        counted, held = Counter(text.encode().split()), self.holders
        self.per_source[source].update(counted)
        for chunk in counted:
            known = held.get(chunk, ())
            if len(known) < self.enough:
                held[chunk] = (*known, document)

    def rows(self, lang: str, size: int = 50_000) -> Iterator[pa.RecordBatch]:
        place = {chunk: i for i, chunk in enumerate(self.holders)}
        at = np.concatenate([np.fromiter(map(place.__getitem__, own), np.int64, len(own)) for own in self.per_source.values()])
        occurrences = np.concatenate([np.fromiter(own.values(), np.int64, len(own)) for own in self.per_source.values()])
        source = np.repeat(np.arange(len(self.per_source)), list(map(len, self.per_source.values())))
        by_chunk = np.argsort(at, kind="stable")
        found = pa.StructArray.from_arrays([pa.array(list(self.per_source)).take(pa.array(source[by_chunk])),
                                            pa.array(occurrences[by_chunk])], ["source", "occurrences"])
        ends = pa.array(np.searchsorted(at[by_chunk], np.arange(len(place) + 1)).astype(np.int32))
        rows = pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(place), pa.string()), pa.array(place, pa.binary()).cast(pa.string()),
             pa.array(self.holders.values(), pa.list_(pa.int64())), pa.ListArray.from_arrays(ends, found)],
            ["lang", "chunk", "holders", "counts"])
        for start in range(0, len(place), size):
            yield rows.slice(start, size)


def count_chunks(docs: DataFrame, enough: int) -> DataFrame:
    """Occurrences of every chunk per language, with its sources and up to ``enough`` documents, added up in parts.

    A part is written when it holds many chunks, so a task's memory does not
    grow with its input.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, ChunkCounts] = defaultdict(lambda: ChunkCounts(enough))
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("lang", "document", "source", "text"))):
                lang, *rest = (value.as_py() for value in row)
                parts[lang].add(*rest)
                if sum(len(p.holders) for p in parts.values()) >= HELD_CHUNKS:
                    for lang, part in parts.items():
                        yield from part.rows(lang)
                    parts.clear()
        for lang, part in parts.items():
            yield from part.rows(lang)

    texts = docs.select(F.monotonically_increasing_id().alias("document"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return texts.mapInArrow(run, "lang string, chunk string, holders array<long>, "
                                 "counts array<struct<source: string, occurrences: long>>")


def count_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Occurrences per language, term and source of the terms that stand in enough documents of the language.

    A term that several chunks of one document hold counts as one document.
    """
    parts = count_chunks(docs, min_documents).repartition("chunk")
    chunk, in_lang = Window.partitionBy("chunk").orderBy("lang"), Window.partitionBy("chunk", "lang")
    # the first row of a chunk cuts it into terms, the others take them over
    terms = F.regexp_extract_all(F.translate("chunk", UPPER, LOWER), F.lit(TERM), F.lit(0))
    own = F.when(F.row_number().over(chunk) == 1, terms)
    cut = parts.withColumn("own", own).withColumn("terms", F.first("own", ignorenulls=True).over(chunk))
    # documents lie in one part each, so their numbers add up; rare chunks name their few documents
    cut = cut.withColumn("documents", F.sum(F.size("holders")).over(in_lang)).withColumn(
        "first", F.row_number().over(in_lang.orderBy("lang")) == 1)
    none, rows = F.lit(None), "array<struct<source: string, holder: long, n: long>>"
    used = F.transform("counts", lambda c: F.struct(c["source"], none, c["occurrences"])).cast(rows)
    named = F.transform("holders", lambda holder: F.struct(none, holder, F.lit(0))).cast(rows)
    many = F.when(F.col("first"), F.array(F.struct(none, F.lit(MANY), F.lit(0)))).otherwise(F.array()).cast(rows)
    rows = F.concat(used, F.when(F.col("documents") < min_documents, named).otherwise(many))
    each = cut.select("lang", F.explode("terms").alias("term"), rows.alias("rows")).select("lang", "term", F.inline("rows"))
    summed = stored(each.groupBy("lang", "term", "source", "holder").agg(F.sum("n").alias("occurrences")), "summed")
    common = summed.where("source is null").groupBy("lang", "term").agg(
        ((F.min("holder") == MANY) | (F.count("holder") >= min_documents)).alias("common"))
    return (summed.where("source is not null").join(common.where("common"), ["lang", "term"])
            .select("lang", "term", "source", "occurrences"))


def share(occurrences: Column, size: Column) -> Column:
    """1 + the part of ``size`` that a term and one more occurrence make up, in billionths, rounded down."""
    scaled = (occurrences + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, size) + 1


def gap(p: Column, q: Column) -> Column:
    """The squared difference of two shares relative to the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def pair_gaps(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of ``gap`` over all terms of a language, for each two of its sources.

    ``shares`` has ``p`` for the terms a source uses, ``groups`` has ``unused``,
    the share of any other term. Terms are dealt into blocks of bounded size;
    each gives one partial sum per pair.
    """
    blocks = F.ceil(F.col("n_terms") * F.col("n_sources") / MATRIX_CELLS).cast("int")
    sizes = groups.where(F.col("n_terms") > 0).withColumn("blocks", blocks)
    sources = sizes.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "unused")
    terms = shares.join(sizes.select("lang", "source", "blocks"), ["lang", "source"]).select(
        F.col("lang").alias("l"), F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("b"), "term", "source", "p")

    def add_up(used: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if used.empty:
            return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
        names = pd.Index(own["source"])
        term, distinct = pd.factorize(used["term"])
        table = np.tile(own["unused"].to_numpy(np.int64), (len(distinct), 1))
        table[term, names.get_indexer(used["source"])] = used["p"]
        sums = [((table - q[:, None]) ** 2 // q[:, None]).sum(axis=0) for q in table.T]
        return pd.DataFrame({"lang": own["lang"].iloc[0], "source": np.tile(names, len(names)),
                             "item": np.repeat(names, len(names)), "value": np.concatenate(sums)})

    partial = terms.groupBy("l", "b").cogroup(sources.groupBy("lang", "block")).applyInPandas(
        add_up, "lang string, source string, item string, value long")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank, for each source of a language, the other sources and its own typical terms by divergence.

    Rows of part ``pair`` name another source and how far the term shares lie
    apart; rows of part ``term`` name the terms that the source uses more than
    its language does, the first ``top_terms`` of them. Terms count if at least
    ``min_documents`` documents of the language have them; a repeated row is a
    document of its own. Null texts, languages and sources are read as empty;
    sources without terms are compared like any other. Other columns are
    ignored; no rows give no rows.
    """
    counted = count_terms(docs, min_documents)
    # the shuffled chunks are summed and stored by now; Spark deletes their files once the JVM drops the plan
    docs.sparkSession._jvm.System.gc()
    counts = stored(counted, "terms")
    vocabulary = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("occurrences").alias("in_lang"))
    used = counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("in_source"))
    present = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    groups = (present.join(vocabulary, "lang", "left").join(used, ["lang", "source"], "left")
              .select("lang", "source", zero("n_terms"), zero("in_lang"), zero("in_source"),
                      F.count(F.lit(1)).over(Window.partitionBy("lang")).alias("n_sources")))
    size = F.col("in_source") + F.col("n_terms")
    groups = stored(groups.withColumn("unused", F.when(size > 0, share(F.lit(0), size))), "groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("occurrences"), size))

    other = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(other, "lang").where(F.col("source") != F.col("item"))
             .join(pair_gaps(shares.select("lang", "source", "term", "p"), groups), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", zero("value")))

    in_lang = counts.groupBy("lang", "term").agg(F.sum("occurrences").alias("all"))
    q = share(F.col("all"), F.col("in_lang") + F.col("n_terms"))
    terms = shares.join(in_lang, ["lang", "term"]).withColumn("q", q).where(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    best = terms.withColumn("rank", place).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", place).unionByName(best)


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of all documents."""
    return compare_sources(read_table(spark, root, "documents"))
