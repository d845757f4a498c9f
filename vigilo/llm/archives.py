"""Web archives in WARC format and a fixity audit of their replicas by Merkle trees.

Records are hashed where they lie; the hashes of neighbouring offset ranges are
hashed again, up to one root per file. Two replicas are compared from the roots
down, following only branches that differ, until the damaged records are found.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.tables import python_batch_rows, stored

FAN_OUT = 16
GZIP = b"\x1f\x8b\x08"
CHUNK = 1 << 16
# Spark puts a new one into the names of each write.
WRITE_ID = re.compile(r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
RECORD_ID = re.compile(rb"\r\nWARC-Record-ID:[ \t]*([^\r]*)", re.IGNORECASE)


def write_archive(pages: DataFrame, path: str, per_file: int = 2_000) -> None:
    """Write ``page_id, url, html`` as gzipped WARC files of at most ``per_file`` resource records.

    A hash of the id picks the file, and ids are ascending in it, so equal pages
    give equal files. A null address or page is written as empty.
    """
    body, url = F.coalesce("html", F.lit("")), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    parts = -(-pages.count() // per_file) or 1
    (pages.select("page_id", F.concat(head, body).alias("value"))
     .repartition(parts, "page_id").sortWithinPartitions("page_id").select("value")
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", per_file).option("compression", "gzip").text(path))


def records(data: bytes) -> Iterator[tuple[int, int, str]]:
    """Offset, length and id of each record in a WARC file.

    Where no record starts, the rest of the file up to the next version line
    counts as one record without an id.
    """
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        found = LENGTH.search(data, at, end) if end >= 0 and data.startswith(b"WARC/", at) else None
        if found:
            stop = min(len(data), end + 4 + int(found[1]) + 4)
            name = RECORD_ID.search(data, at, end)
            yield at, stop - at, name[1].decode("utf-8", "replace") if name else ""
        else:
            stop = data.find(b"WARC/", at + 1)
            stop = len(data) if stop < 0 else stop
            yield at, stop - at, ""
        at = stop


def _member(content: bytes, at: int) -> tuple[bytes, int | None]:
    """The data of the gzip member at ``at`` and where it ends, or what can be read and None if it is damaged."""
    reader, parts = zlib.decompressobj(wbits=31), []
    try:
        while at < len(content) and not reader.eof:
            parts.append(reader.decompress(content[at:at + CHUNK]))
            at = min(at + CHUNK, len(content))
    except zlib.error:
        return b"".join(parts), None
    return b"".join(parts), at - len(reader.unused_data) if reader.eof else None


def _next_member(content: bytes, at: int) -> int:
    """Where the next gzip member begins that starts with a record; packed pages can hold other gzip headers."""
    while (at := content.find(GZIP, at)) >= 0:
        try:
            if zlib.decompressobj(wbits=31).decompress(content[at:at + CHUNK], 5) == b"WARC/":
                return at
        except zlib.error:
            pass  # not a header
        at += 1
    return len(content)


def unpacked(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The archive inside a gzip file in stretches, each with the damaged member that it was read from, if any.

    Archives usually hold one gzip member per record. A stretch ends where a
    member begins with a record, so only one is unpacked at a time; after a
    damaged member reading goes on at the next. Content that is not gzipped is
    one stretch.
    """
    if not content.startswith(GZIP) and (content.startswith(b"WARC/") or _next_member(content, 0) == len(content)):
        yield content, b""
        return
    whole, at = [], 0
    while at < len(content):
        data, end = _member(content, at)
        if end is None:
            yield b"".join(whole), b""
            end = _next_member(content, at + 1)
            yield data, content[at:end]
            whole = []
        else:
            if data.startswith(b"WARC/"):
                yield b"".join(whole), b""
                whole = []
            whole.append(data)
        at = end
    yield b"".join(whole), b""


def hash_content(content: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Start, stop, id and digest of each record in an archive file.

    A damaged member counts as one record at least, so that later records keep
    their numbers; its packed bytes go into the digest of its last record.
    """
    base = 0
    for data, damaged in unpacked(content):
        found = list(records(data)) or [(0, 0, "")] * bool(damaged)
        for i, (start, size, name) in enumerate(found, 1):
            digest = hashlib.sha256(data[start:start + size])
            if i == len(found):
                digest.update(damaged)
            yield base + start, base + start + size, name, digest.hexdigest()
        base += len(data)


def hash_records(spark: SparkSession, path: str) -> DataFrame:
    """``file`` (its name without Spark's write id), ``node`` (from 0, by offset), ``start, stop, record_id, digest`` of every record.

    The rows are stored before this returns; archives go to Python one at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = [{"file": WRITE_ID.sub("", file.rsplit("/", 1)[-1]), "node": i, "start": start, "stop": stop, "record_id": name,
                         "digest": digest}
                        for i, (start, stop, name, digest) in enumerate(hash_content(content.as_py()))]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("file", pa.string()), ("node", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()),
                    ("record_id", pa.string()), ("digest", pa.string())]))

    with python_batch_rows(spark, 1):
        return stored(spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
            run, "file string, node long, start long, stop long, record_id string, digest string"), "fixity")


def hash_tree(leaves: DataFrame, fan_out: int = FAN_OUT) -> list[DataFrame]:
    """Levels of one tree per file, stored records first and roots last; each node covers ``start`` to ``stop``."""
    levels = [leaves]
    while not levels[-1].where("node > 0").isEmpty():
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        parent = F.floor(F.col("node") / fan_out).alias("parent")
        joined = F.array_join(F.transform("children", lambda c: c["digest"]), "")
        levels.append(stored(levels[-1].groupBy("file", parent).agg(
            F.min("start").alias("start"), F.max("stop").alias("stop"), children.alias("children")).select(
            "file", F.col("parent").alias("node"), "start", "stop", F.sha2(joined, 256).alias("digest")), "fixity"))
    return levels


def _match_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """What became of each record, given those below differing branches of two trees.

    A lost or added record moves all later ones, so records are matched by
    content first, then by id, and by position where neither is left. Repeats are
    matched in their order.
    """
    numbered = lambda rows, *key: rows.withColumn("nth", F.row_number().over(Window.partitionBy("file", *key).orderBy("node")))
    by_content = ["file", "digest", "nth"]
    a, b = numbered(left, "digest"), numbered(right, "digest")
    a, b = a.join(b, by_content, "left_anti"), b.join(a, by_content, "left_anti")
    by_id = ["file", "record_id", "nth"]
    a, b = stored(numbered(a, "record_id"), "fixity"), stored(numbered(b, "record_id"), "fixity")
    changed = a.join(b, by_id, "left_semi")
    a, b = a.join(b, by_id, "left_anti"), b.join(a, by_id, "left_anti")
    in_place = ["file", "node"]
    states = [(changed, "changed"), (a.join(b, in_place, "left_semi"), "changed"), (a.join(b, in_place, "left_anti"), "missing"),
              (b.join(a, in_place, "left_anti"), "added")]
    return reduce(DataFrame.unionByName, [rows.select("file", "node", "start", "stop", "record_id", F.lit(state).alias("state"))
                                          for rows, state in states])


def differing_records(left: list[DataFrame], right: list[DataFrame], fan_out: int = FAN_OUT) -> DataFrame:
    """Records that differ between two replicas, found by descending from differing roots.

    ``file, node, start, stop, record_id`` as in the left replica; where it has
    no such record, as in the right one. ``state`` is ``changed``, ``missing`` (in
    the right) or ``added``. Records that only moved within their file are not listed.
    """
    open_nodes = None
    for k in range(max(len(left), len(right)) - 1, -1, -1):
        sides = [tree[k] if k < len(tree) else tree[0].limit(0) for tree in (left, right)]
        if open_nodes is not None:
            sides = [nodes.withColumn("parent", F.floor(F.col("node") / fan_out)).join(open_nodes, ["file", "parent"], "left_semi").drop("parent")
                     for nodes in sides]
        if k:
            a, b = (nodes.select("file", F.col("node").alias("parent"), "digest") for nodes in sides)
            same = ["file", "parent", "digest"]
            open_nodes = stored(a.join(b, same, "left_anti").union(b.join(a, same, "left_anti")).select("file", "parent").distinct(), "fixity")
    return _match_records(*sides)


def audit_replicas(spark: SparkSession, left: str, right: str) -> DataFrame:
    """Compare two folders of WARC files with equal names and locate the records that differ.

    A file that only one folder holds has all its records missing or added; empty
    files have none. Equal records of one file are told apart by their order.
    """
    return differing_records(hash_tree(hash_records(spark, left)), hash_tree(hash_records(spark, right)))
