"""Word vectors from the scores of word pairs, by a randomized factorization of the score matrix.

The matrix has a row per first word, a column per second word and the pair's score where it is positive, else 0.  Only
the pairs that occur are stored.  Starting from random directions, multiplying by the matrix and its transpose in turn
draws the directions towards those that explain most of the scores.  A multiplication is a join and a sum per word;
only matrices of the vectors' own size reach the driver.  Vectors make up nearly all the data that moves, so they move as
32-bit numbers, after each task has added up its own; sums and products are taken in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark import runtime
from collospark.operators.joins import attach_totals
from collospark.operators.scores import score_npmi

MAX_ROUNDS = 60
# Another round follows while the last one explained so much more of the squared scores.
MIN_GAIN = 0.005
# Directions whose share of the strongest one is smaller are rounding errors.
NEGLIGIBLE = 1e-11
# A task holds the vectors of so many pairs while it adds them up, and passes on so many sums at a time.
HELD_PAIRS, PASSED_SUMS = 300_000, 10_000


def word_vectors(stats: DataFrame, size: int = 50, seed: int = 1) -> DataFrame:
    """``word, position, vector``: a vector of ``size`` numbers for each word as ``first`` and as ``second`` word.

    ``stats`` holds one row per pair with ``w1, w2, c12, c1, c2, n``.  The dot product of a first and a second word's
    vector estimates the score of their pair, or 0 if it is negative, undefined or the pair never occurs.  Words
    without any positive score get zeros.  An empty table gives no rows.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")
    score = F.greatest(F.coalesce("npmi", F.lit(0.0)), F.lit(0.0))
    entries = runtime.cut_lineage(score_npmi(stats).select("w1", "w2", score.alias("score")))

    width = size + max(10, size // 2)
    signs = [F.when(F.xxhash64("w2", F.lit(seed), F.lit(i)) < 0, -1).otherwise(1).cast("float") for i in range(width)]
    firsts, count = _sums(entries.withColumn("vector", F.array(*signs)), "w1", width)
    explained = 0.0
    for _ in range(MAX_ROUNDS):
        upright = _scaled_axes(_gram(firsts, width), -0.5)
        seconds, second_count = _product(entries, _turned(firsts, upright), count, "w1", "w2", width)
        gram = _gram(seconds, width)
        before, explained = explained, float(np.linalg.eigvalsh(gram)[-size:].sum())
        if explained - before <= MIN_GAIN * explained:
            break
        turned = _turned(seconds, _scaled_axes(gram, -0.5))
        firsts, count = _product(entries, turned, second_count, "w2", "w1", width)
    else:
        raise RuntimeError(f"the vectors still changed after {MAX_ROUNDS} rounds")

    # Both sides get the same share of each direction's weight.
    sides = [
        (firsts, "w1", "first", upright @ _scaled_axes(gram, 0.25)[:, -size:]),
        (seconds, "w2", "second", _scaled_axes(gram, -0.25)[:, -size:]),
    ]
    first, second = [
        _turned(table, matrix).select(F.col(word).alias("word"), F.lit(position).alias("position"), "vector")
        for table, word, position, matrix in sides
    ]
    return first.unionByName(second)


def _sums(pairs: DataFrame, word: str, width: int) -> tuple[DataFrame, int]:
    """Each ``word``'s sum of ``vector`` times ``score`` with its number of pairs, saved, and the number of words."""

    def added(held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct words of ``held`` with the sums of their vectors and of their numbers of pairs."""
        words, vectors, rows = zip(*held, strict=True)
        words = pa.concat_arrays(words).dictionary_encode()
        codes = words.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        sums = np.add.reduceat(np.concatenate(vectors)[order], starts, axis=0, dtype=np.float64).astype(np.float32)
        return words.dictionary, sums, np.add.reduceat(np.concatenate(rows)[order], starts)

    def passed(held: list) -> Iterator[pa.RecordBatch]:
        words, sums, rows = added(held)
        for i in range(0, len(words), PASSED_SUMS):
            own = sums[i : i + PASSED_SUMS]
            vectors = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * width, own.ravel())
            columns = [words[i : i + PASSED_SUMS], vectors, pa.array(rows[i : i + PASSED_SUMS])]
            yield pa.RecordBatch.from_arrays(columns, [word, "vector", "rows"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, width)
            scores = batch["score"].to_numpy().astype(np.float32)
            held.append((batch[word], vectors * scores[:, None], np.ones(len(scores), np.int64)))
            total += len(scores)
            if total >= HELD_PAIRS:
                held = [added(held)]
                total = len(held[0][0])
                if total > HELD_PAIRS // 2:
                    yield from passed(held)
                    held, total = [], 0
        if total:
            yield from passed(held)

    parts = pairs.select(word, "score", "vector").mapInArrow(add, f"{word} string, vector array<float>, rows bigint")
    names = [f"s{i}" for i in range(width)]
    # Dealt by word first, so that the sums below need no further shuffle.
    sums = parts.repartition(word).groupBy(word).agg(
        F.sum("rows").alias("rows"), *[F.sum(F.col("vector")[i]).alias(s) for i, s in enumerate(names)]
    )
    return runtime.save_counted(sums.select(word, F.array(*names).cast("array<float>").alias("vector"), "rows"))


def _product(entries: DataFrame, vectors: DataFrame, count: int, source: str, word: str, width: int):
    """For each ``word``, the vectors of its ``source`` words summed by score."""
    # The limit on broadcast rows is meant for rows of about ten numbers.
    limit = runtime.broadcast_rows(entries.sparkSession) * 10 // width
    vectors = vectors.withColumn("vector", F.col("vector").cast("array<float>"))
    return _sums(attach_totals(entries, vectors, [source], broadcast_rows=limit, totals_count=count), word, width)


def _gram(vectors: DataFrame, width: int) -> np.ndarray:
    """The dot products of all columns: each task sums its own rows, Spark adds up the tasks."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, width).astype(np.float64)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "value": total.ravel()})

    cells = vectors.select("vector").mapInArrow(partial, "cell bigint, value double")
    gram = np.zeros(width * width)
    for row in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        gram[row.cell] = row.value
    return gram.reshape(width, width)


def _scaled_axes(gram: np.ndarray, power: float) -> np.ndarray:
    """The main axes of ``gram`` as columns, weakest first, each times its weight to ``power``; negligible ones are 0."""
    weights, axes = np.linalg.eigh(gram)
    strong = weights > NEGLIGIBLE * max(weights[-1], np.finfo(float).tiny)
    return axes * np.where(strong, np.where(strong, weights, 1.0) ** power, 0.0)


def _turned(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """``vectors`` with every vector multiplied by ``matrix``."""

    @F.pandas_udf("array<double>")
    def turn(column: pd.Series) -> pd.Series:
        return pd.Series(list(np.array(column.tolist()).reshape(-1, len(matrix)) @ matrix))

    return vectors.withColumn("vector", turn("vector"))
