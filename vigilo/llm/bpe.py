"""Byte-level BPE encoding and decoding with the ranks of an existing vocabulary.

An automaton over the vocabulary (bytes mapped to Latin-1 characters) finds the
longest token at every position of a piece. Encoding takes longest matches and
steps back where two adjacent tokens could not have come out of the merges;
whether they could is remembered per pair. The result equals merging by rank,
in time linear in the piece.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from vigilo.llm.tables import small_python_batches
from vigilo.sources.tables import read_table

# How the public tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES, CACHED_PIECE_CHARS = 400_000, 64


class BytePairCoder:
    """Encodes and decodes by the lines of a rank file: token in base64, space, rank."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.rank_of = ranks
        self.token_of = {rank: token for token, rank in ranks.items()}
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        # the longest shorter token that a token starts with
        self.shorter = {rank: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
                        for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        for rank in sorted(self.token_of):
            pair = self._last_merge(self.token_of[rank], rank, ranks)
            self.halves[rank] = pair or (rank, rank)
            if pair:
                self.merged[pair] = rank
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def _last_merge(token: bytes, rank: int, ranks: dict[bytes, int]) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
            if ranks.get(parts[best] + parts[best + 1], rank) >= rank:
                raise ValueError(f"no merges lead to token {rank}")
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges can leave these two tokens side by side.

        They cannot if a merge across the border comes before the merges that
        made its two neighbours; so both tokens are taken apart, latest merge
        first, looking at the pair of tokens at the border each time.
        """
        known = self.fits.get((left, right))
        if known is not None:
            return known
        a, b, limit, fits = left, right, len(self.token_of) + 1, True
        while True:
            if self.merged.get((a, b), limit) < limit:
                fits = False
                break
            inner_a, inner_b = self.halves[a][1], self.halves[b][0]
            if a == inner_a and b == inner_b:
                break
            # undo the later of the two merges; what crosses the border must come after it
            if b == inner_b or (a != inner_a and a > b):
                limit, a = a, inner_a
            else:
                limit, b = b + 1, inner_b
        self.fits[left, right] = fits
        return fits

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of a split text."""
        if piece in self.rank_of:
            return [self.rank_of[piece]]
        longest: list[int] = [0] * len(piece)
        width = [0] * len(piece)
        for end, rank in self.automaton.iter(piece.decode("latin-1")):
            n = self.size[rank]
            if n > width[start := end - n + 1]:
                width[start], longest[start] = n, rank
        ids: list[int] = []
        open_end = bytearray(b"\1") * (len(piece) + 1)
        at, token = 0, longest[0] if piece else None
        while at < len(piece):
            while token is not None:
                end = at + self.size[token]
                if open_end[end] and (not ids or self.compatible(ids[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:  # no way on from here: shorten the token before
                open_end[at] = 0
                token = ids.pop()
                at -= self.size[token]
                token = self.shorter[token]
            else:
                ids.append(token)
                at = end
                token = longest[at] if at < len(piece) else None
        return ids

    def _packed(self, piece: str) -> bytes:
        packed = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) <= CACHED_PIECE_CHARS:
            if len(self.pieces) >= CACHED_PIECES:
                self.pieces.clear()
            self.pieces[piece] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, without special tokens."""
        known = self.pieces.get
        return np.frombuffer(b"".join([known(p) or self._packed(p) for p in self.split.findall(text)]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.token_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def coder(rank_file: bytes) -> BytePairCoder:
    """One coder per Python worker and vocabulary."""
    return BytePairCoder(rank_file)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids in order) of every document; a null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = coder(rank_file).encode
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [encode(t or "").astype("int32") for t in batch["text"]]})

    small_python_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: token count, digest of the ids and digest of the text decoded from them.

    Works batch by batch, so ids of a batch are never held beyond it. A null
    text counts as empty; other columns are ignored; no rows give no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, digest = coder(rank_file), lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = own.encode(text or "")
                rows.append((doc_id, len(ids), digest(ids.tobytes()), digest(own.decode(ids))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    small_python_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_ranks() -> str:
    """The multilingual rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenize_documents(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode every document. Only the driver reads the rank file at ``ranks``."""
    return round_trip_digests(read_table(spark, root, "documents"), read_ranks(ranks or default_ranks()))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the given documents."""
    return encode_texts(docs, read_ranks(default_ranks()))
