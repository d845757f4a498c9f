"""Removing passages that repeat earlier text, found with a count-min prefilter.

A passage repeats if a window of consecutive words also starts earlier. The first
pass counts windows in a sketch: partitions sketch their own texts, and the
sketches are merged. Counts can only be too high, so every repeated window is
estimated as repeated. The second pass groups just those windows exactly.

To keep the sketch small, a window is counted under its anchor, the word group
inside it with the smallest hash. Neighbouring windows mostly share an anchor,
equal windows always have equal anchors at different places.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.llm.fingerprints import Words, mix, range_hashes, small_batches, smallest_within, split_words
from vigilo.llm.sketches import SketchSize, maybe_repeated, repeated_values
from vigilo.llm.tables import small_python_batches
from vigilo.sources.tables import read_table


@dataclass(frozen=True)
class RepeatParams:
    """Words in a window and in an anchor, and the size of the sketch."""

    window: int = 20
    anchor: int = 10
    sketch: SketchSize = SketchSize()


DEFAULT = RepeatParams()


def anchored_windows(words: Words, params: RepeatParams) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, window starts, the anchor's place in each window, and anchor hashes by place."""
    hashes, starts = words.hashes(), words.windows(params.window)
    if not len(starts):
        return hashes, starts, starts, hashes
    places = np.arange(len(hashes) - params.anchor + 1)
    groups = range_hashes(hashes, places, places + params.anchor)
    return hashes, starts, smallest_within(groups, params.window - params.anchor + 1)[starts], groups


def anchors_of_batch(texts: pa.Array, params: RepeatParams) -> np.ndarray:
    """Hashes of all anchors in some texts, one for each place."""
    _, starts, places, groups = anchored_windows(split_words(texts), params)
    return groups[np.unique(places)] if len(starts) else np.zeros(0, np.uint64)


def repeated_windows(docs: DataFrame, params: RepeatParams) -> DataFrame:
    """``doc_id, start, run``: ``run`` windows from word ``start`` on that all start earlier, too.

    Within a batch of texts only the first of equal windows is sent on, so a
    passage that many documents share reaches a task once per batch.
    """
    sketch = repeated_values(docs, lambda texts: anchors_of_batch(texts, params), params.sketch)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.take(pa.compute.sort_indices(batch.column("doc_id")))
            words = split_words(batch.column("text"))
            hashes, starts, places, groups = anchored_windows(words, params)
            if not len(starts):
                continue
            anchors = np.unique(places)
            often = maybe_repeated(groups[anchors], sketch.value, params.sketch)
            starts = starts[often[np.searchsorted(anchors, places)]]
            key = range_hashes(hashes, starts, starts + params.window, 1)
            check = (range_hashes(mix(hashes, 2), starts, starts + params.window, 3) >> np.uint64(32)).astype(np.uint32)
            first = np.zeros(len(starts), dtype=bool)
            first[np.unique(key, return_index=True)[1]] = True
            text = np.searchsorted(words.first, starts, "right") - 1
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy()
            # later windows of the batch as runs; their keys only spread them
            late, late_text = starts[~first], text[~first]
            head = np.ones(len(late), dtype=bool)
            head[1:] = (late[1:] != late[:-1] + 1) | (late_text[1:] != late_text[:-1])
            heads = np.flatnonzero(head)
            run = np.diff(np.append(heads, len(late)))
            all_text = np.concatenate([text[first], late_text[heads]])
            yield pa.RecordBatch.from_pydict({
                "key": np.concatenate([key[first], key[~first][heads]]).view(np.int64),
                "check": np.concatenate([check[first], check[~first][heads]]).view(np.int32),
                "doc_id": ids[all_text],
                "start": (np.concatenate([starts[first], late[heads]]) - words.first[all_text]).astype(np.int32),
                "run": np.concatenate([np.zeros(first.sum()), run]).astype(np.int32)})

    found = docs.select("doc_id", "text").mapInArrow(find, "key long, check int, doc_id long, start int, run int")
    place = F.struct("doc_id", "start")
    earliest = F.min(place).over(Window.partitionBy("key", "check"))
    return (found.withColumn("earliest", earliest).where((F.col("run") > 0) | (place > F.col("earliest")))
            .select("doc_id", "start", F.greatest("run", F.lit(1)).alias("run")))


def remove_repeats(docs: DataFrame, params: RepeatParams = DEFAULT, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: every text without the words that repeat earlier text.

    Words stand between ASCII white space and compare exactly. A word goes, with
    the white space after it, if it lies in a window that also starts in a
    document with a smaller id or earlier in its own. Windows are judged on the
    input. A null text stays null and has no words. Different texts need
    different ``doc_id``; repeated rows stay as many as they are. ``carry`` names
    columns to pass through.
    """
    small_python_batches(docs.sparkSession)
    marks = repeated_windows(docs, params).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("run").alias("runs"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            count, texts = np.diff(words.first), batch.column("text").to_pylist()
            removed = np.zeros(batch.num_rows, dtype=np.int64)
            for i in np.flatnonzero(batch.column("starts").is_valid().to_numpy(zero_copy_only=False)):
                start = np.array(batch.column("starts")[i].as_py())
                end = start + np.array(batch.column("runs")[i].as_py()) + params.window - 1
                steps = np.bincount(start, minlength=count[i] + 1) - np.bincount(end, minlength=count[i] + 1)
                gone = np.cumsum(steps)[:-1] > 0
                own = words.starts[words.first[i]:words.first[i + 1]]
                # from a word's first byte to the next word's: kept or gone as a whole
                cuts = np.concatenate([[words.offsets[i]], own, [words.offsets[i + 1]]])
                keep = np.repeat(np.concatenate([[True], ~gone]), np.diff(cuts))
                texts[i] = words.data[words.offsets[i]:words.offsets[i + 1]][keep].tobytes().decode()
                removed[i] = gone.sum()
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "text": pa.array(texts, pa.string()),
                                              "n_words": count.astype(np.int64), "n_removed": removed,
                                              **{c: batch.column(c) for c in carry}})

    schema = T.StructType.fromDDL("doc_id long, text string, n_words long, n_removed long")
    return docs.select("doc_id", "text", *carry).join(marks, "doc_id", "left").mapInArrow(
        clean, T.StructType([*schema, *[docs.schema[c] for c in carry]]))


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and the digest of the words that stay, joined by one space."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def strip_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their columns; texts lose the passages that repeat earlier text."""
    # the other columns travel as one, so their names cannot clash
    whole = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "text"]).alias("row"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text")}
    return remove_repeats(whole, carry=["row"]).select(
        *[new.get(c.lower(), F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
