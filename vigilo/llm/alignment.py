"""Alignment of two tokenizers on the same texts.

Both tokenizers cover the same bytes, so the byte offsets where tokens of both
end cut a text into groups of tokens that stand for each other. The corpus then
tells which id pairs go together: how many documents link a pair, and which
partner each id of the first vocabulary has most often.

Documents are aligned in blocks of bounded text. Tokens never span the border
before a lone space between two words, so texts are cut there, and a worker
aligns a chunk that it remembers only once. A block's distinct pairs meet the
corpus-wide counts, not the pairs of every document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigilo.llm.tables import stored
from vigilo.sources.tables import read_table

# a lone space with a word character or ASCII sign on both sides
BORDER = re.compile(r"(?<=[!-~\w])(?= [!-~\w])")
BLOCK_CHARS = 1_000_000
CACHED_CHUNKS, CACHED_CHUNK_CHARS = 100_000, 40
ALIGNED = ("block long, doc_id long, groups string, n_a long, n_b long, n_groups long, n_links long, "
           "links array<int>, times array<long>, pairs array<long>, holders array<int>")
MEASURED = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

# groups as text; packed longs: A tokens, B tokens, groups; packed longs: id pair (A id x 2^32 + B id), times, ...
Chunk = tuple[str, bytes, bytes]


@dataclass(frozen=True)
class Vocabularies:
    """File contents of a byte-level BPE tokenizer (A, JSON) and a sentence-piece model (B)."""

    byte_level: bytes
    pieces: bytes


def byte_of_character() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    def __init__(self, vocabularies: Vocabularies):
        self.a = Tokenizer.from_str(vocabularies.byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
        byte = byte_of_character()
        spell = lambda token: bytes(map(byte.__getitem__, token)) if set(token) <= byte.keys() else token.encode()
        self.bytes_a = {i: spell(token) for token, i in self.a.get_vocab().items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = dict(enumerate(map(piece_bytes, names)))
        self.size_a, self.size_b = (np.array([len(t[i]) for i in range(len(t))], np.int64) for t in (self.bytes_a, self.bytes_b))
        # a vocabulary with pieces across word borders needs whole texts
        self.cuts = not any(re.search("[^▁]▁", name) for name in names)
        self.known: dict[str, Chunk | None] = {}

    def spelled(self, texts: list[str], a: list[list[int]], b: list[list[int]]) -> list[int]:
        """Places of the texts that the tokens of both lists spell byte by byte."""
        spell_a, spell_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        together = [b"".join(map(spell, chain.from_iterable(ids))) for spell, ids in ((spell_a, a), (spell_b, b))]
        sizes = [np.fromiter(map(len, map(str.encode, texts)), np.int64)]
        sizes += [np.add.reduceat(np.append(size[_flat(ids)], 0), _starts(ids)) for size, ids in ((self.size_a, a), (self.size_b, b))]
        if together == ["".join(texts).encode()] * 2 and (sizes[0] == sizes[1]).all() and (sizes[0] == sizes[2]).all():
            return list(range(len(texts)))
        return [i for i, text in enumerate(texts)
                if b"".join(map(spell_a, a[i])) == text.encode() == b"".join(map(spell_b, b[i]))]

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens of either list stand before each byte offset where tokens of both end."""
        ends_a = dict(zip(np.cumsum(self.size_a[a]).tolist(), count(1)))
        ends_b = dict(zip(np.cumsum(self.size_b[b]).tolist(), count(1)))
        common = sorted(ends_a.keys() & ends_b.keys())
        return tuple(np.fromiter(map(ends.__getitem__, common), np.int64, len(common)) for ends in (ends_a, ends_b))

    def align_chunks(self, texts: list[str]) -> dict[str, Chunk | None]:
        """Align pieces of text, all laid end to end; None for those that a tokenizer alters."""
        ids_a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        ids_b = self.b.encode([t[1:] for t in texts], num_threads=1)
        made: dict[str, Chunk | None] = dict.fromkeys(texts)
        good = self.spelled(texts, ids_a, ids_b)
        if not good:
            return made
        ids_a, ids_b = [ids_a[i] for i in good], [ids_b[i] for i in good]
        a, b = _flat(ids_a), _flat(ids_b)
        to_a, to_b = self.groups(a, b)
        from_a, from_b = np.append(0, to_a[:-1]), np.append(0, to_b[:-1])
        n_a, n_b = to_a - from_a, to_b - from_b
        # groups before the end of each text
        ends = np.searchsorted(to_a, np.cumsum(np.fromiter(map(len, ids_a), np.int64)), "right")
        pairs, times, link_ends = links(a, b, from_a, from_b, n_a, n_b)
        written = [f"{i}|{j}" for i, j in zip(a[from_a].tolist(), b[from_b].tolist())]
        for g in np.flatnonzero((n_a > 1) | (n_b > 1)).tolist():
            x, y = a[from_a[g]:to_a[g]].tolist(), b[from_b[g]:to_b[g]].tolist()
            written[g] = ",".join(map(str, x)) + "|" + ",".join(map(str, y))
        packed = np.stack([pairs, times], axis=1).tobytes()
        cuts = (link_ends[ends - 1] * 16).tolist()
        counts = [np.fromiter(map(len, ids), np.int64) for ids in (ids_a, ids_b)]
        sizes = np.stack([*counts, np.diff(ends, prepend=0)], axis=1).tobytes()
        start = cut = 0
        for k, (i, end, to) in enumerate(zip(good, ends.tolist(), cuts)):
            made[texts[i]] = ";".join(written[start:end]), sizes[24 * k:24 * k + 24], packed[cut:to]
            start, cut = end, to
        return made

    def align(self, texts: list[str | None]) -> Iterator[list[Chunk]]:
        """The aligned chunks of each text; none for empty texts and those that a tokenizer alters."""
        cut = [(BORDER.split(" " + t) if self.cuts else [" " + t]) if t else [] for t in texts]
        needed = set(chain.from_iterable(cut))
        if len(self.known) > CACHED_CHUNKS:  # common chunks are in every block
            self.known = {c: self.known[c] for c in needed & self.known.keys()}
        new = needed - self.known.keys()
        made = self.align_chunks(list(new)) if new else {}
        self.known |= made
        for chunks in cut:
            found = list(map(self.known.__getitem__, chunks))
            yield [] if None in found else found
        for long in [c for c in made if len(c) > CACHED_CHUNK_CHARS]:
            del self.known[long]


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int64)


def _starts(ids: list[list[int]]) -> np.ndarray:
    return np.cumsum([0, *map(len, ids[:-1])])


def links(a: np.ndarray, b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id pairs (A id x 2^32 + B id) that share a group, how often, and where each group's pairs end.

    Groups of many tokens hold few distinct ids many times, so their counts are
    multiplied instead of listing every pair of tokens.
    """
    large = {}
    for g in np.flatnonzero(n_a * n_b > 1_000).tolist():
        x, times_x = np.unique(a[from_a[g]:from_a[g] + n_a[g]], return_counts=True)
        y, times_y = np.unique(b[from_b[g]:from_b[g] + n_b[g]], return_counts=True)
        large[g] = np.add.outer(x << 32, y).ravel(), np.multiply.outer(times_x, times_y).ravel()
    size = n_a * n_b
    for g, (pairs, _) in large.items():
        size[g] = len(pairs)
    ends = np.cumsum(size)
    group = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(group)) - (ends - size)[group]
    if large:
        at[np.isin(group, list(large))] = 0
    pairs = a[from_a[group] + at // n_b[group]] << 32 | b[from_b[group] + at % n_b[group]]
    times = np.ones(len(pairs), np.int64)
    for g, (own, n) in large.items():
        pairs[ends[g] - size[g]:ends[g]], times[ends[g] - size[g]:ends[g]] = own, n
    return pairs, times, ends


@lru_cache(maxsize=2)
def aligner(vocabularies: Vocabularies) -> Aligner:
    """One aligner per Python worker and pair of vocabularies."""
    return Aligner(vocabularies)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[str | None]]]:
    """The documents of a batch, in blocks of bounded text."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
        ids.append(doc_id.as_py())
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def align_block(own: Aligner, ids: list[int], texts: list[str | None]) -> pd.DataFrame:
    """One row per document; the first one also carries the block's distinct pairs and how many documents hold each."""
    rows, pairs_of, times_of = [], [], []
    for chunks in own.align(texts):
        written, sizes, packed = zip(*chunks) if chunks else ((), (), ())
        linked = np.frombuffer(b"".join(packed), np.int64).reshape(-1, 2)
        pairs, place = np.unique(linked[:, 0], return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, place, linked[:, 1])
        pairs_of.append(pairs)
        times_of.append(times)
        rows.append((";".join(written), *np.frombuffer(b"".join(sizes), np.int64).reshape(-1, 3).sum(axis=0), times.sum()))
    table, place, holders = np.unique(np.concatenate(pairs_of), return_inverse=True, return_counts=True)
    out = pd.DataFrame(rows, columns=["groups", "n_a", "n_b", "n_groups", "n_links"])
    out.insert(0, "doc_id", ids)
    out["links"] = np.split(place.astype(np.int32), np.cumsum([len(p) for p in pairs_of])[:-1])
    out["times"] = times_of
    out["pairs"] = [table, *[None] * (len(ids) - 1)]
    out["holders"] = [holders.astype(np.int32), *[None] * (len(ids) - 1)]
    return out


def align_texts(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Token groups of every document: ``doc_id``, ``groups`` as ``a1,a2|b1;a3|b2``, counts, links.

    Groups hold the ids of both tokenizers between two common token ends.
    ``links`` points into the ``pairs`` of the document's block, which its first
    row carries. Texts that are null, empty or altered by a tokenizer have no
    tokens: an empty text of groups and zeros. Other columns are ignored,
    repeated rows are aligned as often as they occur, no rows give no rows.
    """
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("groups", pa.string()),
                        *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                        ("links", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())),
                        ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(vocabularies)
        number = count(TaskContext.get().partitionId() << 32)
        for ids, texts in chain.from_iterable(map(_blocks, batches)):
            rows = align_block(own, ids, texts).assign(block=next(number))
            yield pa.RecordBatch.from_pandas(rows, schema, preserve_index=False)

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def count_pairs(pairs: DataFrame) -> DataFrame:
    """How many documents link each id pair, and whether that is the most of its A id.

    ``pairs`` has ``pair`` and ``holders`` (documents that link it). A window
    holds the partners of one A id, so at most the B vocabulary.
    """
    counted = pairs.groupBy("pair").agg(F.sum("holders").alias("documents"))
    partners = Window.partitionBy(F.shiftright("pair", 32))
    return counted.withColumn("best", F.col("documents") == F.max("documents").over(partners))


def measure_links(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Per document: token, group and link counts, and how common its links are in the whole corpus.

    ``n_best`` counts links whose id pair stands in as many documents as the
    best pair of its A id; ``count_sum`` adds up, over all links, the documents
    that hold the pair. ``groups_sha256`` is empty for documents without
    tokens. See ``align_texts`` for nulls, repeated rows and empty tables.
    """
    named = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links"]
    aligned = stored(align_texts(docs, vocabularies).select(*kept, named, "links", "times", "pairs", "holders"), "aligned")
    pairs = aligned.where(F.col("pairs").isNotNull()).select("block", F.posexplode(F.arrays_zip("pairs", "holders"))).select(
        "block", "pos", F.col("col.pairs").alias("pair"), F.col("col.holders").alias("holders"))
    rated = pairs.join(count_pairs(pairs), "pair").select(
        F.col("block").alias("part"), "pos", "documents", "best")

    def add_up(rows: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        documents, best = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
        documents[table["pos"]], best[table["pos"]] = table["documents"], table["best"]
        rows["n_best"] = [int(best[links] @ times) for links, times in zip(rows["links"], rows["times"])]
        rows["count_sum"] = [int(documents[links] @ times) for links, times in zip(rows["links"], rows["times"])]
        return rows[MEASURED]

    texts = aligned.drop("pairs", "holders")
    return texts.groupBy("block").cogroup(rated.groupBy("part")).applyInPandas(
        add_up, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in MEASURED))


def default_vocabularies() -> Vocabularies:
    """The byte-level and sentence-piece vocabularies in the folder that the environment variable TOKENIZER_DIR names."""
    def content(name: str) -> bytes:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return Vocabularies(content("byte_bpe_50k.json"), content("piece_bpe_32k.model"))


def align_documents(spark: SparkSession, root: str, vocabularies: Vocabularies | None = None) -> DataFrame:
    """Align both tokenizers on every document. Only the Spark driver reads the vocabulary files."""
    return measure_links(read_table(spark, root, "documents"), vocabularies or default_vocabularies())
