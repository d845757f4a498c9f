"""Approximate nearest neighbours by cosine, with an adaptive scan of dimensions.

Vectors are grouped into lists around centroids; a query looks into the lists
nearest to it. Inside a list, vectors are rotated at random and scanned in
blocks of columns: after each block a test on the distance so far gives up
candidates that are too far to be among the nearest. Survivors are scored
exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.tables import stored
from vigilo.sources.tables import read_table

COLUMN_BLOCK = 16
# Greater values give up fewer candidates by mistake.
CONFIDENCE = 2.1


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is finite, not zero, and of the commonest length (the shortest of equals)."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        ~bad & F.exists("embedding", lambda x: x != 0))
    length = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sound.where(F.size("embedding") == (length["size"] if length else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    """Vectors as rows, each scaled exactly by a power of two, so that squares neither overflow nor vanish."""
    matrix = np.array(column.tolist(), dtype=np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]) if len(matrix) else matrix


def _unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Unit centroids of the sample by k-means on directions."""
    unit, rng = _unit(sample), np.random.default_rng(seed)
    centroids = unit[rng.choice(len(unit), min(lists, len(unit)), replace=False)]
    for _ in range(rounds):
        nearest = (unit @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, unit)
        filled = np.abs(sums).max(axis=1) > 0
        centroids[filled] = _unit(sums[filled])
    return centroids


def scan_list(query: np.ndarray, blocks: list[np.ndarray], k: int) -> np.ndarray:
    """Positions of the candidates that the scan does not give up.

    ``query`` and the candidates are rotated unit vectors, the candidates cut
    into blocks of columns. The first candidates, measured in full, set the
    distance that others have to beat.
    """
    dims, n = len(query), len(blocks[0])
    parts = np.split(query, np.cumsum([b.shape[1] for b in blocks])[:-1])
    first = sum(((b[:8 * k] - q) ** 2).sum(axis=1) for b, q in zip(blocks, parts))
    if n <= len(first):
        return np.arange(n)
    limit = np.partition(first, min(k, len(first) - 1))[min(k, len(first) - 1)]  # one more, as the query may be among them
    alive, so_far, seen = np.arange(n), np.zeros(n), 0
    for block, part in zip(blocks, parts):
        so_far = so_far + ((block[alive] - part) ** 2).sum(axis=1)
        seen += block.shape[1]
        slack = 1 + CONFIDENCE / np.sqrt(seen) if seen < dims else 1 + 1e-9
        keep = so_far * (dims / seen) <= limit * slack**2 + 1e-12
        alive, so_far = alive[keep], so_far[keep]
    return alive


def rows_per_list(rows: DataFrame, lists: int) -> np.ndarray:
    """Number of rows in each list; one count per list goes to the driver."""
    counts = np.zeros(lists, dtype=np.int64)
    for row in rows.groupBy("list").count().collect():
        counts[row["list"]] = row["count"]
    return counts


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, probe_share: float = 0.7,
                       sample_size: int = 10_000, block_rows: int = 20_000, seed: int = 5) -> DataFrame:
    """``query_id, rank`` (from 1), ``vec_id, score`` (cosine) of the ``k`` nearest found for each query.

    Both inputs have ``vec_id`` and ``embedding`` and went through ``usable``. A
    query does not find its own id. Centroids are fitted on at most
    ``sample_size`` vectors; every vector is indexed. A query looks into the
    nearest ``probe_share`` of the lists, and further until they hold ``k``
    candidates. Ties go to the smaller id. Long lists, and lists that many
    queries look into, are cut into blocks of at most about ``block_rows``.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("embedding").toPandas()
    result = "query_id long, vec_id long, score double"
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n_lists = max(1, round(min(vectors.count() ** 0.5, sample_size / 40)))
    centroids = fit_centroids(_matrix(sample["embedding"]), n_lists, seed=seed)
    dims = centroids.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]
    cuts = list(range(COLUMN_BLOCK, dims, COLUMN_BLOCK))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(list=(_unit(_matrix(batch["embedding"])) @ centroids.T).argmax(axis=1))

    columns = "vec_id long, embedding array<double>, list int"
    plain = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    indexed = stored(vectors.select(*plain).mapInPandas(assign, columns), "vector-lists")
    sizes = rows_per_list(indexed, len(centroids))
    probes = max(1, round(probe_share * len(centroids)))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                order = (-(_unit(_matrix(batch["embedding"])) @ centroids.T)).argsort(axis=1, kind="stable")
                held = sizes[order].cumsum(axis=1)
                needed = np.maximum(probes, (held < k + 1).sum(axis=1) + 1)
                yield batch.assign(list=[o[:n] for o, n in zip(order, needed)])

    asked = stored(queries.select(*plain).mapInPandas(look_up, "vec_id long, embedding array<double>, list array<int>")
                   .withColumn("list", F.explode("list")), "vector-queries")
    pieces = lambda counts: F.get(F.lit([max(1, -(-int(n) // block_rows)) for n in counts]), F.col("list"))
    v_pieces, q_pieces = pieces(sizes), pieces(rows_per_list(asked, len(centroids)))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    left = asked.withColumn("q", own(q_pieces)).withColumn("v", every(v_pieces))
    right = indexed.withColumn("v", own(v_pieces)).withColumn("q", every(q_pieces))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(held):
            ids, originals = held["vec_id"].to_numpy(), _matrix(held["embedding"])
            blocks = [np.ascontiguousarray(b) for b in np.split(_unit(originals) @ rotation, cuts, axis=1)]
            lengths = np.sqrt((originals * originals).sum(axis=1))
            wanted = _matrix(asking["embedding"])
            for query_id, query, turned in zip(asking["vec_id"], wanted, _unit(wanted) @ rotation):
                alive = scan_list(turned, blocks, k)
                alive = alive[ids[alive] != query_id]
                score = (originals[alive] * query).sum(axis=1) / (lengths[alive] * np.sqrt((query * query).sum()))
                best = np.lexsort((ids[alive], -score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[alive[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["list", "v", "q"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors of every embedding whose id is divisible by 50, among all others."""
    vectors = usable(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
