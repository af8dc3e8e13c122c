"""How far scores rest on chance: intervals from a Poisson bootstrap over corpus lines.

In each of many draws every line counts 0, 1, 2 or more times instead of once, as a hash of the line, the draw and a
seed decides.  One pass sums all draws at once, as arrays with one place for each draw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark import runtime

DRAWS = 300
# How often a Poisson number of mean 1 is at most 0, 1, 2, ...
POISSON = np.exp(-1.0) * np.cumsum(1 / np.cumprod([1, *range(1, 12)], dtype=float))
# Keys whose sums a task holds before it passes them on.
HELD_KEYS = 20_000
CHUNK = 2_000


def line_weights(lines: np.ndarray, draws: int = DRAWS) -> np.ndarray:
    """How often each line, given by a 64-bit hash, counts in each draw."""
    x = lines.view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(POISSON, (x >> np.uint64(11)) / 2.0**53, side="right")


def _batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = np.concatenate([*sums.values(), np.zeros(0, np.int64)])
    ends = np.arange(len(sums) + 1, dtype=np.int32) * DRAWS
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.ListArray.from_arrays(ends, values)], ["key", "sums"])


def _summed(rows: DataFrame) -> DataFrame:
    """``key, sums``: for each key, its lines' counts summed in every draw.  ``rows`` has ``line, match_count, key``."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                counts = line_weights(part["line"].to_numpy()) * part["match_count"].to_numpy()[:, None]
                keys, which = np.unique(part["key"].to_numpy(), return_inverse=True)
                order = np.argsort(which, kind="stable")
                sums = np.add.reduceat(counts[order], np.searchsorted(which[order], np.arange(len(keys))))
                for key, own in zip(keys.tolist(), sums, strict=True):
                    held[key] = held[key] + own if key in held else own
                if len(held) >= HELD_KEYS:
                    yield _batch(held)
                    held = {}
        yield _batch(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, None
        for batch in batches:
            done = {}
            values = batch["sums"].flatten().to_numpy().reshape(-1, DRAWS)
            for key, own in zip(batch["key"].to_pylist(), values, strict=True):
                if key == last:
                    total = total + own
                    continue
                if last is not None:
                    done[last] = total
                last, total = key, own
            yield _batch(done)
        if last is not None:
            yield _batch({last: total})

    schema = "key bigint, sums array<bigint>"
    return rows.mapInArrow(draw, schema).repartition("key").sortWithinPartitions("key").mapInArrow(add, schema)


def score_intervals(valid: DataFrame, kept: DataFrame, seed: int = 1) -> DataFrame:
    """``decade, w1, w2, npmi, lower, upper``: where 95% of each kept pair's scores lie in the draws.

    ``valid`` has ``line`` (anything that tells lines apart), ``decade, w1, w2, match_count``; ``kept`` has ``decade, w1,
    w2, npmi``.  The same seed gives the same intervals in whatever order lines come.  Draws without the pair, or with no
    other pair, give no score and are left out.  Only lines that share a word with a kept pair are counted apart.
    """
    pair, first = F.xxhash64(F.lit(1), "decade", "w1", "w2"), F.xxhash64(F.lit(2), "w1")
    second, total = F.xxhash64(F.lit(3), "w2"), F.xxhash64(F.lit(4))
    kept = runtime.cut_lineage(kept.select("decade", "w1", "w2", "npmi", F.array(pair, first, second, total).alias("keys")))
    wanted, count = runtime.save_counted(kept.select(F.explode("keys").alias("key")).distinct())
    keys = F.explode(F.array(pair, first, second, total)).alias("key")
    rows = valid.select(F.xxhash64("line", F.lit(seed)).alias("line"), F.col("match_count").cast("bigint").alias("match_count"), keys)
    wanted = F.broadcast(wanted) if count <= runtime.broadcast_rows(valid.sparkSession) else wanted
    rows = rows.join(wanted, "key", "left_semi").select("line", "match_count", "key")
    sums = runtime.cut_lineage(_summed(rows))

    # Arrays are long, so they meet their pairs in a shuffle unless Spark finds them small.
    scored = kept.select("decade", "w1", "w2", "npmi", *[F.col("keys")[i].alias(f"key{i}") for i in range(4)])
    for i in range(4):
        scored = scored.join(sums.select(F.col("key").alias(f"key{i}"), F.col("sums").alias(f"sums{i}")), f"key{i}")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                c12, c1, c2, n = (part[f"sums{i}"].flatten().to_numpy().reshape(-1, DRAWS).astype(float) for i in range(4))
                known = (c12 > 0) & (c12 < n)
                c12, c1, c2, n = (np.where(known, x, d) for x, d in ((c12, 1), (c1, 1), (c2, 1), (n, 2)))
                found = (np.log(c12) + np.log(n) - np.log(c1) - np.log(c2)) / (np.log(n) - np.log(c12))
                found = np.sort(np.where(known, found, np.inf), axis=1)
                draws = known.sum(axis=1)
                at = [np.clip(np.ceil(q * draws).astype(int) - 1, 0, DRAWS - 1) for q in (0.025, 0.975)]
                ends = [pa.array(found[np.arange(len(part)), i], mask=draws == 0) for i in at]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("decade", "w1", "w2", "npmi")), *ends], names)

    names = ["decade", "w1", "w2", "npmi", "lower", "upper"]
    columns = scored.select("decade", "w1", "w2", "npmi", *[f"sums{i}" for i in range(4)])
    return columns.mapInArrow(rank, "decade int, w1 string, w2 string, npmi double, lower double, upper double")
