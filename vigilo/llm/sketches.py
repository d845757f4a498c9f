"""A count-min sketch of hashed values in a text column, built and merged by partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from vigilo.llm.fingerprints import mix, small_batches

BLOCK_BITS = 22


@dataclass(frozen=True)
class SketchSize:
    """Rows of the sketch and the power of two of cells in each.

    The size is fixed, which bounds what is broadcast. Where a corpus has many
    more values than cells, more of them look repeated; none is ever missed.
    """

    rows: int = 2
    cell_bits: int = 27


def _cells(values: np.ndarray, row: int, size: SketchSize) -> np.ndarray:
    return (mix(values.copy(), 20 + row) >> np.uint64(64 - size.cell_bits)).astype(np.int64)


def repeated_values(docs: DataFrame, values: Callable[[pa.Array], np.ndarray], size: SketchSize) -> Broadcast:
    """Broadcast, for each row of the sketch, a bit per cell: whether it was counted twice or more.

    ``values`` gives the hashes to count in some texts. Every partition counts
    its own, and cells are merged block by block.
    """
    blocks, width = 1 << max(0, size.cell_bits - BLOCK_BITS), 1 << min(size.cell_bits, BLOCK_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, rows = values(batch.column("text")), []
            for row in range(size.rows if len(found) else 0):
                cell, times = np.unique(_cells(found, row, size), return_counts=True)
                cuts = np.searchsorted(cell, np.arange(1, blocks) * width)
                for block, (own, n) in enumerate(zip(np.split(cell, cuts), np.split(times, cuts))):
                    own = (own % width).astype(np.int32)
                    rows.append({"block": row * blocks + block, "once": own, "again": own[n > 1]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                {"block": pa.int32(), "once": pa.list_(pa.int32()), "again": pa.list_(pa.int32())}))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, once, again in zip(batch["block"].to_pylist(), batch["once"], batch["again"]):
                first, second = seen.setdefault(block, np.zeros((2, width), dtype=bool))
                own = once.values.to_numpy()
                second[own] |= first[own]
                first[own] = True
                second[again.values.to_numpy()] = True
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(seen), pa.int32()),
                                          "bits": pa.array([np.packbits(s[1]).tobytes() for s in seen.values()], pa.binary())})

    counted = docs.select("text").mapInArrow(count, "block int, once array<int>, again array<int>")
    merged = counted.repartition(blocks * size.rows, "block").mapInArrow(merge, "block int, bits binary")
    sketch = np.zeros((size.rows * blocks, -(-width // 8)), dtype=np.uint8)
    for part in merged.collect():
        sketch[part["block"]] = np.frombuffer(part["bits"], np.uint8)
    return docs.sparkSession.sparkContext.broadcast(sketch.reshape(size.rows, -1))


def maybe_repeated(values: np.ndarray, sketch: np.ndarray, size: SketchSize) -> np.ndarray:
    """Whether each value may have been counted twice or more; never false for one that was."""
    often = np.ones(len(values), dtype=bool)
    for row, bits in enumerate(sketch):
        cell = _cells(values, row, size)
        often &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
    return often
