"""Dating changes in how often a pair is used."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_cuts(years: np.ndarray, counts: np.ndarray, sums: np.ndarray, penalty: float) -> list[int]:
    """Where the stretches of the cheapest cut begin, and the series' length at the end.

    ``years`` are the places with occurrences, ``counts`` these, and ``sums[i]`` all totals before place ``i``.  A stretch
    of ``K`` occurrences among ``T`` costs ``-2 K ln(K / T)``.  Places without occurrences cost nothing on their own, so
    the best cuts touch a place that has some.
    """
    ends = np.unique(np.concatenate([[0, len(sums) - 1], years, years + 1]))
    seen = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(years, ends)].astype(float)
    total = sums[ends].astype(float)
    best, last = np.full(len(ends), -penalty), np.zeros(len(ends), int)
    for i in range(1, len(ends)):
        k, t = seen[i] - seen[:i], total[i] - total[:i]
        cost = best[:i] + penalty - 2 * k * np.log(np.where(k > 0, k, t) / t)
        last[i] = np.argmin(cost)
        best[i] = cost[last[i]]
    cuts = [len(ends) - 1]
    while cuts[-1]:
        cuts.append(int(last[cuts[-1]]))
    return ends[cuts[::-1]].tolist()


def frequency_breaks(valid: DataFrame, penalty: float = 10.83) -> DataFrame:
    """Cut each pair's yearly history into stretches of steady use.

    ``valid`` has ``w1, w2, year, match_count``.  Returns ``w1, w2, from_year, to_year, occurrences, share``, the last
    being the pair's part of all occurrences in these years.  Years without occurrences of any pair don't count.  The
    penalty for each cut is in units of twice the log-likelihood.  One pair has at most one number for each year, and
    the totals by year are the only thing that every task holds.
    """
    by_year = valid.groupBy("year").agg(F.sum("match_count").alias("total")).filter("total > 0").toPandas().sort_values("year")
    years, sums = by_year["year"].to_numpy(), np.concatenate([[0], np.cumsum(by_year["total"].to_numpy(np.int64))])
    series = valid.groupBy("w1", "w2", "year").agg(F.sum("match_count").alias("n")).groupBy("w1", "w2")
    series = series.agg(F.sort_array(F.collect_list(F.when(F.col("n") > 0, F.struct("year", "n")))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, own in enumerate(batch["found"] if len(years) else []):
                at, counts = (own.values.field(i).to_numpy() for i in (0, 1))
                places = np.searchsorted(years, at)
                cuts = best_cuts(places, counts, sums, penalty)
                before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(places, cuts)].tolist()
                for a, b, x, y in zip(cuts, cuts[1:], before, before[1:], strict=False):
                    rows.append(row)
                    found.append((int(years[a]), int(years[b - 1]), y - x, (y - x) / int(sums[b] - sums[a])))
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.float64()]
            rows = pa.array(rows, pa.int64())
            columns = [batch[c].take(rows) for c in ("w1", "w2")] + [pa.array([f[i] for f in found], t) for i, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["w1", "w2", "from_year", "to_year", "occurrences", "share"])

    return series.mapInArrow(cut, "w1 string, w2 string, from_year int, to_year int, occurrences bigint, share double")
