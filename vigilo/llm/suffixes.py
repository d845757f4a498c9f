"""Removing long byte strings that occur more than once, with suffix arrays.

Text that may repeat is cut into pieces such that equal strings always lie in
pieces of one shard. Each shard sorts its suffixes by induced sorting, and the
common prefixes of neighbours in that order show what repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.fingerprints import BYTE_VALUES, buffers, range_hashes, small_batches, smallest_within
from vigilo.llm.sketches import SketchSize, maybe_repeated, repeated_values
from vigilo.llm.tables import small_python_batches, stored
from vigilo.sources.tables import read_table

# Closes a piece; UTF-8 has no such byte.
BORDER = 0xFF


@dataclass(frozen=True)
class SubstringParams:
    """Bytes in a string and in the group that marks its place, bytes that close a shard's array, size of the anchor sketch.

    ``widths`` are the numbers of neighbouring strings in a piece, from the first cut to the last.
    """

    length: int = 200
    anchor: int = 32
    widths: tuple[int, ...] = (85, 15)
    shard: int = 2_000_000
    sketch: SketchSize = SketchSize()


DEFAULT = SubstringParams()


def _deal(chunks: dict[int, list[np.ndarray]], symbols: np.ndarray, places: np.ndarray) -> None:
    """Append places to the chunks of their symbols, keeping their order."""
    order = np.argsort(symbols, kind="stable")
    symbols, places = symbols[order], places[order]
    cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
    for own, symbol in zip(np.split(places, cuts), symbols[np.concatenate([[0], cuts])].tolist() if len(places) else []):
        chunks[symbol].append(own)


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Suffix order that follows from ordered leftmost-smaller suffixes.

    One sweep up the symbols places falling suffixes, one sweep down places
    rising ones; each suffix is placed by the one that starts a symbol later.
    """
    empty = np.zeros(0, dtype=np.int64)

    def sweep(symbols: np.ndarray, chunks: dict[int, list[np.ndarray]], then: dict[int, np.ndarray], kind: bool) -> dict[int, np.ndarray]:
        done = {}
        for symbol in symbols.tolist():
            waves = []
            wave = np.concatenate(chunks.pop(symbol, [empty]))
            later = then.get(symbol, empty)
            while len(wave) or len(later):
                source, last = (wave, False) if len(wave) else (later, True)
                before = source[source > 0] - 1
                before = before[rising[before] == kind]
                values = text[before]
                same = values == symbol
                _deal(chunks, values[~same], before[~same])
                if last:
                    break
                waves.append(wave)
                wave = before[same]
            done[symbol] = np.concatenate(waves) if waves else empty
        return done

    symbols = np.unique(text)
    smaller: dict[int, list[np.ndarray]] = defaultdict(list)
    _deal(smaller, text[seeds], seeds)
    falling_chunks: dict[int, list[np.ndarray]] = defaultdict(list)
    falling_chunks[int(text[-1])].append(np.array([len(text) - 1]))
    falling = sweep(symbols, falling_chunks, {s: np.concatenate(c) for s, c in smaller.items()}, False)
    rises = sweep(symbols[::-1], defaultdict(list), {s: f[::-1] for s, f in falling.items()}, True)
    return np.concatenate([part for s in symbols.tolist() for part in (falling[s], rises[s][::-1])])


def _rank_suffixes(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names, told apart by their first ``depth`` names.

    Names are many, so ties are settled by doubling the length that ranks cover.
    """
    rank, span = names, 1
    order = np.argsort(rank, kind="stable")
    while span < depth and rank[order[-1]] < len(rank) - 1:
        following = np.zeros_like(rank)
        following[:-span] = rank[span:] + 1
        key = rank * (len(rank) + 1) + following
        order = np.argsort(key, kind="stable")
        rank, span = np.empty_like(rank), span * 2
        rank[order] = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
    return order


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of ``text`` (uint8) in ascending order, by induced sorting.

    Suffixes that agree in their first ``depth`` symbols may stand in any order.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    step = np.append(np.sign(text[1:].astype(np.int16) - text[:-1]), -1)
    change = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    rising = step[change] > 0
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(seeds) < 2:
        return _induce(text, rising, seeds)
    # sort the substrings between leftmost-smaller places, name them, and order the string of names
    found = _induce(text, rising, seeds)
    is_seed = np.zeros(n, dtype=bool)
    is_seed[seeds] = True
    found = found[is_seed[found]]
    hashes = range_hashes(BYTE_VALUES[text], seeds, np.minimum(np.append(seeds[1:], n - 1) + 1, n))
    number = np.zeros(n, dtype=np.int64)
    number[seeds] = np.arange(len(seeds))
    in_order = hashes[number[found]]
    names = np.empty(len(seeds), dtype=np.int64)
    names[number[found]] = np.concatenate([[0], np.cumsum(in_order[1:] != in_order[:-1])])
    return _induce(text, rising, seeds[_rank_suffixes(names, depth or n)])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place: the place before it in suffix order, and the length of their common prefix.

    Lengths drop by one from place to place except where the symbols before
    differ, so only there are texts compared.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    own = np.flatnonzero((before >= 0) & ((before == 0) | (text[np.arange(n) - 1] != text[np.maximum(before, 0) - 1]) | (np.arange(n) == 0)))
    padded = np.concatenate([text, np.zeros(16, dtype=np.uint8)])
    words = np.ndarray(n + 1, dtype="<u8", buffer=padded, strides=(1,))  # the eight bytes from each place on
    reach, length, alive, at = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), own, 0
    while len(alive):
        left, right = np.minimum(alive + at, n), np.minimum(before[alive] + at, n)
        differ = words[left] ^ words[right]
        whole = differ == 0
        lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)  # the first differing bit
        length[alive] = at + np.where(whole, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) >> 3)
        alive, at = alive[whole & (np.maximum(left, right) + 8 < n)], at + 8
    limit = n - np.maximum(np.arange(n), before)
    reach[own] = own + np.minimum(length, limit)[own]
    return before, np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0) * (before >= 0)


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, where strings of ``length`` bytes begin that occur more than once in the pieces."""
    text = np.frombuffer(b"".join(p + bytes([BORDER]) for p in pieces), dtype=np.uint8)
    before, common = common_prefixes(text, suffix_array(text, 2 * length))
    again = np.flatnonzero(common >= length)
    repeats = np.zeros(len(text), dtype=bool)
    repeats[again] = repeats[before[again]] = True
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes + 1) - sizes - 1
    return [np.flatnonzero(repeats[s:s + max(0, size - length + 1)]) for s, size in zip(starts, sizes)]


@dataclass
class Cuts:
    """Strings of some texts, cut into runs of neighbours: first and last byte, text, and the hash that equal strings share."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    anchor: np.ndarray


def cut_strings(data: np.ndarray, offsets: np.ndarray, width: int, params: SubstringParams) -> Cuts:
    """Runs of up to ``width`` neighbouring strings around one place, each run with the bytes common to such strings.

    A string's place is the byte group inside it with the smallest hash, so equal
    strings have it at the same distance from their start. Distances are cut into
    ranges of ``width``: strings of one range share all but ``width - 1`` of their
    bytes, and the hash of those is their anchor. A shorter line that many texts
    hold in other surroundings therefore brings no strings together.
    """
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    starts = np.flatnonzero(left >= params.length)
    if not len(starts):
        return Cuts(starts, starts, starts, np.zeros(0, np.uint64))
    values, groups, reach = BYTE_VALUES[data], np.arange(len(data) - params.anchor + 1), params.length - params.anchor + 1
    places = smallest_within(range_hashes(values, groups, groups + params.anchor), reach)[starts]
    text, part = np.searchsorted(offsets, starts, "right") - 1, (places - starts) // width
    first = np.flatnonzero(np.any([np.diff(x, prepend=-1) != 0 for x in (places, text, part)], axis=0))
    last = np.append(first[1:], len(starts)) - 1
    nearest = part[first] * width
    furthest = np.minimum(nearest + width, reach) - 1
    anchor = range_hashes(values, places[first] - nearest, places[first] - furthest + params.length)
    return Cuts(starts[first], starts[last] + params.length, text[first], anchor)


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of consecutive places."""
    first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return places[first], np.diff(np.append(first, len(places)))


def cut_pieces(texts: DataFrame, width: int, params: SubstringParams, sketch: Broadcast | None = None) -> DataFrame:
    """``anchor, digest, id, start, copies, piece``: neighbouring strings of a text that share an anchor, as one piece.

    With a sketch of all anchors, only those that may occur twice are kept.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = buffers(batch.column("text"))
            cuts = cut_strings(data, offsets, width, params)
            often = np.ones(len(cuts.anchor), bool) if sketch is None else maybe_repeated(cuts.anchor, sketch.value, params.sketch)
            begin, end, text = cuts.begin[often], cuts.end[often], cuts.text[often]
            whole, row = data.tobytes(), pa.array(text)
            yield pa.RecordBatch.from_pydict({
                "anchor": cuts.anchor[often].view(np.int64), "digest": range_hashes(BYTE_VALUES[data], begin, end, 5).view(np.int64),
                "id": batch.column("id").take(row), "start": (begin - offsets[text]).astype(np.int32),
                "copies": batch.column("copies").take(row),
                "piece": pa.array([whole[b:e] for b, e in zip(begin.tolist(), end.tolist())], pa.binary())})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"anchor long, digest long, id {kind}, start int, copies long, piece binary")


def _sort_shards(distinct: DataFrame, params: SubstringParams) -> DataFrame:
    """``anchor, digest, from, run`` of the strings in distinct pieces that occur more than once, by suffix arrays."""

    def solve(rows: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
        found = repeated_starts([r[2] for r in rows], params.length)
        whole = [np.arange(len(r[2]) - params.length + 1) if r[3] > 1 else f for r, f in zip(rows, found)]
        runs = [_runs(w) if len(w) else (w, w) for w in whole]
        return pa.RecordBatch.from_pydict({
            "anchor": pa.array([r[0] for r in rows], pa.int64()), "digest": pa.array([r[1] for r in rows], pa.int64()),
            "from": pa.array([r[0] for r in runs], pa.list_(pa.int32())), "run": pa.array([r[1] for r in runs], pa.list_(pa.int32()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "piece", "copies"))):
                if size >= params.shard and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield solve(rows)

    return (distinct.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "anchor long, digest long, from array<int>, run array<int>").where(F.size("from") > 0))


def _find_repeats(texts: DataFrame, widths: tuple[int, ...], params: SubstringParams, sketch: Broadcast | None = None) -> DataFrame:
    """``id, start, run`` of the strings in ``id, text, copies`` that occur more than once.

    Equal pieces are counted first and looked at once. Where every piece of an
    anchor has copies, all their strings repeat. The other distinct pieces are cut
    again by the next width, and what the last width leaves goes to suffix arrays.
    """
    pieces = stored(cut_pieces(texts, widths[0], params, sketch), "pieces")
    counted = pieces.groupBy("anchor", "digest").agg(F.first("piece").alias("piece"), F.sum("copies").alias("copies"))
    alike = Window.partitionBy("anchor")
    distinct = stored(counted.withColumn("uses", F.sum("copies").over(alike)).withColumn("settled", F.min("copies").over(alike) > 1)
                      .where("uses > 1").drop("uses"), "distinct")
    settled = distinct.where("settled").select("anchor", "digest", F.array(F.lit(0)).alias("from"),
                                               F.array(F.length("piece") - (params.length - 1)).alias("run"))
    rest = distinct.where("not settled")
    if len(widths) > 1:
        again = _find_repeats(rest.select(F.struct("anchor", "digest").alias("id"), F.col("piece").alias("text"), "copies"), widths[1:], params)
        found = again.groupBy("id.anchor", "id.digest").agg(F.collect_list("start").alias("from"), F.collect_list("run").alias("run"))
    else:
        found = _sort_shards(rest, params)
    return (pieces.select("anchor", "digest", "id", "start").join(settled.unionByName(found), ["anchor", "digest"])
            .select("id", "start", F.explode(F.arrays_zip("from", "run")).alias("part"))
            .select("id", (F.col("start") + F.col("part.from")).alias("start"), F.col("part.run").alias("run")))


def repeated_strings(docs: DataFrame, params: SubstringParams = DEFAULT) -> DataFrame:
    """``doc_id, start, run``: ``run`` strings from byte ``start`` on that all occur elsewhere, too."""

    def anchors(texts: pa.Array) -> np.ndarray:
        return cut_strings(*buffers(texts), params.widths[0], params).anchor

    sketch = repeated_values(docs, anchors, params.sketch)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.lit(1).cast("long").alias("copies"))
    return _find_repeats(texts, params.widths, params, sketch).withColumnRenamed("id", "doc_id")


def remove_repeated_strings(docs: DataFrame, params: SubstringParams = DEFAULT) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: the UTF-8 bytes of every text outside repeated strings.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else; all copies go. Strings never reach across documents.
    ``kept`` is binary, since a cut may split a character. A null text is empty;
    ``doc_id`` must be unique.
    """
    small_python_batches(docs.sparkSession)
    marks = repeated_strings(docs, params).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("run").alias("runs"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = buffers(batch.column("text"))
            removed, spans, kept = [], [], []
            for i in range(batch.num_rows):
                own = data[offsets[i]:offsets[i + 1]]
                starts = batch.column("starts")[i]
                gone = np.zeros(len(own), dtype=bool)
                if starts.is_valid:
                    start = starts.values.to_numpy()
                    end = start + batch.column("runs")[i].values.to_numpy() + params.length - 1
                    gone = np.cumsum(np.bincount(start, minlength=len(own) + 1) - np.bincount(end, minlength=len(own) + 1))[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(own[~gone].tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n_bytes": np.diff(offsets), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return docs.select("doc_id", "text").join(marks, "doc_id", "left").mapInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def strip_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte counts of every document and the digest of the bytes that stay."""
    return remove_repeated_strings(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
