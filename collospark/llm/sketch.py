"""A count-min sketch that tells which 64-bit digests surely occur only once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from collospark.llm.windows import scrambled

SEEDS = scrambled(np.arange(1, 4, dtype=np.uint64))
BLOCK = 1 << 16
# Counters of each of the sketch's rows, at least and at most; a task holds one byte for each.
FEWEST, MOST = BLOCK, 1 << 24


def _cells(digests: np.ndarray, width: int) -> list[np.ndarray]:
    """The counter of each digest in every row of the sketch, numbered through all rows."""
    keys = digests.view(np.uint64)
    return [(scrambled(keys ^ s) & np.uint64(width - 1)).astype(np.int64) + i * width for i, s in enumerate(SEEDS)]


def repeated_cells(digests: DataFrame, expected: int) -> np.ndarray:
    """Count all digests, one bigint column, and return for every counter whether it passed one, as packed bits.

    Counters stop at two, all that the question needs.  Their number follows ``expected``, the number of digests, up to
    ``MOST`` a row: with many more digests fewer are proven single, but none wrongly.  Tasks send the blocks of
    counters they touched, and blocks are summed one after another, so no task holds more than one sketch.
    """
    width = FEWEST
    while width < min(2 * expected, MOST):
        width *= 2
    column = digests.columns[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(len(SEEDS) * width, np.uint8)
        for batch in batches:
            for cells in _cells(batch[column].to_numpy(), width):
                met, times = np.unique(cells, return_counts=True)
                counters[met] = np.minimum(counters[met] + np.minimum(times, 2), 2)
        blocks = counters.reshape(-1, BLOCK)
        for i in np.flatnonzero(blocks.any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([blocks[i].tobytes()])], ["block", "counters"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(BLOCK, np.uint8)

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(total > 1).tobytes()])], ["block", "bits"])

        for batch in batches:
            for i, counters in zip(batch["block"].to_pylist(), batch["counters"].to_pylist(), strict=True):
                if i != block:
                    if block is not None:
                        yield packed()
                    block, total = i, np.zeros(BLOCK, np.uint8)
                total = np.minimum(total + np.frombuffer(counters, np.uint8), 2)
        if block is not None:
            yield packed()

    blocks = digests.mapInArrow(count, "block int, counters binary")
    bits = np.zeros((len(SEEDS) * width // BLOCK, BLOCK // 8), np.uint8)
    for row in blocks.repartition("block").sortWithinPartitions("block").mapInArrow(add, "block int, bits binary").collect():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def surely_single(digest: str, bits: np.ndarray) -> Column:
    """True where the sketch proves that ``digest`` was counted once; false where it may have been met again."""
    width = len(bits) * 8 // len(SEEDS)

    @F.arrow_udf(BooleanType())
    def single(digests: pa.Array) -> pa.Array:
        again = np.ones(len(digests), bool)
        for cells in _cells(digests.to_numpy(zero_copy_only=False), width):
            again &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 > 0
        return pa.array(~again)

    return single(F.col(digest))
