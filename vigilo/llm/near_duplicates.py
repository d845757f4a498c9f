"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents are sets of word shingles. MinHash signatures, cut into bands, bring
similar documents into common buckets. Signatures of such candidates are compared
in batches, and a pair is given up as soon as the posterior chance that it is
similar enough falls below a batch's part of a chosen miss probability. Survivors are verified on
the full sets.

Groups of copies never meet as pairs: equal sets count as one document from the
start; members of a bucket are first compared with its smallest member only; and
what is then connected is not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.components import connected_components
from vigilo.llm.fingerprints import mix, range_hashes, small_batches, split_words
from vigilo.llm.tables import broadcast_if_small, small_python_batches, stored
from vigilo.sources.tables import read_table


@dataclass(frozen=True)
class NearDuplicateParams:
    """Similarity ``percent`` of shingles of ``words`` words; signature layout.

    ``miss`` bounds the chance that comparing signatures loses a pair just similar enough, over all batches.
    """

    words: int = 5
    percent: int = 75
    bands: int = 36
    band_size: int = 5
    batch: int = 36
    miss: float = 1e-3
    block: int = 2048

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size


DEFAULT = NearDuplicateParams()


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the number of the text of each.

    A text of fewer words is one shingle; a text without words has none.
    """
    split = split_words(texts, lower=True)
    hashes, at = split.hashes(), split.windows(words)
    count = np.diff(split.first)
    short = np.flatnonzero((count > 0) & (count < words))
    shingles = np.concatenate([range_hashes(hashes, at, at + words), range_hashes(hashes, split.first[short], split.first[short + 1], 1)])
    text = np.concatenate([np.searchsorted(split.first, at, "right") - 1, short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], text[new]


def sign(docs: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit digest of the set, ``signature`` and ``buckets`` (one per band)."""
    multipliers = np.random.default_rng(3).integers(0, 2**64, params.hashes, dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, text = shingle_sets(batch.column("text"), params.words)
            sizes = np.bincount(text, minlength=batch.num_rows)
            filled = np.flatnonzero(sizes)
            starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]]).astype(int)
            lows = np.zeros((batch.num_rows, params.hashes), dtype=np.uint32)
            digests = np.zeros((2, batch.num_rows), dtype=np.uint64)
            if len(filled):
                for i, factor in enumerate(multipliers):
                    lows[filled, i] = np.minimum.reduceat(((shingles * factor) >> np.uint64(32)).astype(np.uint32), starts)
                for i in range(2):
                    digests[i, filled] = np.add.reduceat(mix(shingles.copy(), 7 + i), starts)
            bands = lows.reshape(-1, params.band_size).astype(np.uint64)
            keys = (bands * multipliers[:params.band_size]).sum(axis=1, dtype=np.uint64).reshape(batch.num_rows, params.bands)
            keys = mix(keys + np.arange(params.bands, dtype=np.uint64) * multipliers[0])
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * params.bands
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(sizes.astype(np.int64)), pa.array(digests[0].view(np.int64)),
                pa.array(digests[1].view(np.int64)), pa.array([row.tobytes() for row in lows], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "signature", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest_a long, digest_b long, signature binary, buckets array<long>")


def least_matches(params: NearDuplicateParams) -> list[int]:
    """How many hashes must agree after each batch for a pair to stay.

    With a uniform prior, the chance that the similarity reaches ``s`` after m
    of n hashes agreed is the chance of at most m successes in n + 1 trials
    with probability s. Each batch may miss its part of the total.
    """
    s, least, miss = params.percent / 100, [], params.miss * params.batch / params.hashes
    for n in range(params.batch, params.hashes + 1, params.batch):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * s**m * (1 - s)**(n + 1 - m)
        least.append(m)
    return least


def similar(left: np.ndarray, right: np.ndarray, params: NearDuplicateParams) -> np.ndarray:
    """Positions of the signature pairs that no batch gives up."""
    alive, agreed = np.arange(len(right)), np.zeros(len(right), dtype=int)
    for i, least in enumerate(least_matches(params)):
        part = slice(i * params.batch, (i + 1) * params.batch)
        agreed = agreed + (left[alive, part] == right[alive, part]).sum(axis=1)
        alive, agreed = alive[agreed >= least], agreed[agreed >= least]
    return alive


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint32).reshape(len(column), -1)


def promising_pairs(pairs: DataFrame, signed: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """The pairs ``a, b`` whose signatures are not given up."""
    side = lambda key: signed.select(F.col("doc_id").alias(key), F.col("signature").alias(f"signature_{key}"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[["a", "b"]].iloc[similar(_signatures(batch["signature_a"]), _signatures(batch["signature_b"]), params)]

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(run, "a long, b long")


def full_sets(docs: DataFrame, wanted: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """``doc_id, shingles`` (ascending hashes) of the documents in ``wanted``, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, text = shingle_sets(batch.column("text"), params.words)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=batch.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64)))],
                ["doc_id", "shingles"])

    some = broadcast_if_small(stored(wanted.select("doc_id").distinct(), "candidates"))
    return stored(docs.select("doc_id", "text").join(some, "doc_id").mapInArrow(run, "doc_id long, shingles array<long>"), "shingle-sets")


def verified_links(docs: DataFrame, pairs: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    sets = full_sets(docs, pairs.select("a").union(pairs.select("b")).toDF("doc_id"), params)
    side = lambda key: sets.select(F.col("doc_id").alias(key), F.col("shingles").alias(f"set_{key}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= params.percent * union).select("a", "b")


def _open_pairs(rows: pd.DataFrame, params: NearDuplicateParams) -> Iterator[tuple[int, int]]:
    """Positions of promising pairs in one bucket but in different components.

    A pair is reported in the first of the buckets that its documents share.
    """
    signatures = _signatures(rows["signature"])
    bands = signatures.reshape(len(rows), params.bands, params.band_size)
    bucket, band, component, block = (rows[c].to_numpy() for c in ("bucket", "band", "component", "block"))
    across = rows["i"].iat[0] != rows["j"].iat[0]
    order = np.argsort(bucket, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        step = max(1, 20_000 // len(own))
        for start in range(0, len(own), step):
            part = own[start:start + step]
            apart = (component[part][:, None] != component[own]) & (np.arange(start, start + len(part))[:, None] < np.arange(len(own)))
            if across:
                apart &= block[part][:, None] != block[own]
            a, b = np.nonzero(apart)
            a, b = part[a], own[b]
            near = similar(signatures[a], signatures[b], params)
            a, b = a[near], b[near]
            first = (bands[a] == bands[b]).all(axis=2).argmax(axis=1) == band[a]
            yield from zip(a[first].tolist(), b[first].tolist())


def missing_links(docs: DataFrame, members: DataFrame, signed: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """Verified links ``a, b`` within buckets between documents that are not connected yet.

    ``members`` has ``bucket, band, doc_id, component``. A bucket is laid out by
    component in blocks, and blocks are compared two by two unless both lie in
    one component, so a large connected group meets only the few outside it.
    Small buckets share a task. A first look at the signatures finds the
    documents with a promising pair; only their full sets are sent to the second,
    which verifies pairs in place and returns no link between documents that it
    has already connected.
    """
    bucket = Window.partitionBy("bucket")
    split = members.withColumns({"low": F.min("component").over(bucket), "high": F.max("component").over(bucket),
                                 "size": F.count(F.lit(1)).over(bucket)}).where("low < high")
    order = bucket.orderBy("component", "doc_id")
    block = F.floor((F.row_number().over(order) - 1) / params.block).cast("int")
    placed = stored(split.select("bucket", "band", "doc_id", "component", block.alias("block"),
                                 (F.col("size") > params.block).alias("large")), "open-buckets")
    lots = max(1, placed.count() // params.block)
    blocks = placed.groupBy("bucket", "large", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    first = blocks.select("bucket", "large", F.col("block").alias("i"), F.col("low").alias("low_i"))
    second = blocks.select("bucket", F.col("block").alias("j"), F.col("high").alias("high_j"))
    sides = first.join(second, "bucket").where("i <= j and low_i < high_j").select(
        "bucket", F.when(F.col("large"), F.col("bucket")).otherwise(F.pmod(F.xxhash64("bucket"), F.lit(lots))).alias("lot"),
        "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    rows = placed.drop("large").join(sides, ["bucket", "block"])
    with_signatures = lambda rows: rows.join(signed.select("doc_id", "signature"), "doc_id")

    def look(rows: pd.DataFrame) -> pd.DataFrame:
        open_rows = sorted({n for pair in _open_pairs(rows, params) for n in pair})
        return rows.drop(columns="signature").iloc[open_rows]

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sets, group, links = rows["doc_id"].to_numpy(), rows["shingles"].to_numpy(), {}, []

        def top(x: int) -> int:
            while x in group:
                x = group[x]
            return x

        component = rows["component"].tolist()
        for a, b in _open_pairs(rows, params):
            left, right = top(component[a]), top(component[b])
            if left != right:
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= params.percent * (len(sets[a]) + len(sets[b]) - common):
                    group[max(left, right)] = min(left, right)
                    links.append((ids[a], ids[b]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    keys = ["lot", "i", "j"]
    columns = "bucket long, block int, band int, doc_id long, component long, lot long, i int, j int"
    looked = with_signatures(rows).select("bucket", "block", "band", "doc_id", "component", *keys, "signature")
    found = stored(looked.groupBy(*keys).applyInPandas(look, columns), "open-documents")
    return with_signatures(found).join(full_sets(docs, found, params), "doc_id").groupBy(*keys).applyInPandas(verify, "a long, b long")


def near_duplicate_groups(docs: DataFrame, params: NearDuplicateParams = DEFAULT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest document that links lead to, for every document.

    Two documents are linked if their sets' intersection has at least
    ``percent`` hundredths of the union's size. A text of fewer words than a
    shingle is one shingle; null and blank texts have none and stay alone.
    ``doc_id`` must be unique; other columns are ignored.
    """
    small_python_batches(docs.sparkSession)
    signed = stored(sign(docs, params), "signatures")
    filled = signed.where("n_shingles > 0")
    digest = ["digest_a", "digest_b", "n_shingles"]
    kept = stored(filled.groupBy(*digest).agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    single = stored(filled.join(kept.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                    .select("doc_id", "signature", "buckets"), "distinct-signatures")
    bucket = Window.partitionBy("bucket")
    members = stored(single.select("doc_id", F.posexplode("buckets").alias("band", "bucket"))
                     .withColumns({"first": F.min("doc_id").over(bucket), "size": F.count(F.lit(1)).over(bucket)})
                     .where("size > 1").select("bucket", "band", "doc_id", "first"), "buckets")
    to_first = members.where("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(verified_links(docs, stored(promising_pairs(to_first, single, params), "pairs"), params), "links")
    groups = connected_components(links)
    labelled = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    more = missing_links(docs, labelled, single, params)
    groups = connected_components(links.union(more)).withColumnRenamed("node", "first_id")
    found = kept.join(groups, "first_id", "left").select(*digest, F.coalesce("component", "first_id").alias("component_id"))
    return signed.select("doc_id", *digest).join(found, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, with its columns."""
    again = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(again, "doc_id", "left_anti").select(*docs.columns)
