"""Daily totals of a stream: published once, late rows kept apart, and nothing lost by a restart (made-up rows)."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from collospark.streaming import days
from collospark.streaming import deliveries as S


def row(day: int, hour: int = 12, ngram: str | None = "אב בית", count: int | None = 1, year: int = 1995):
    return (ngram, year, count, None, datetime(2026, 3, day, hour))


BATCHES = [
    [row(1), row(1, 23), row(2), row(1, ngram=None), row(1, ngram="אב x")],
    # The 1st closes with the row of the 3rd at 0:00, but rows of this batch are still in time.
    [row(3, 0), row(1, count=5), row(2, year=1890)],
    [row(1, count=7), row(1, count=None), row(2, ngram="של בית"), row(3), (*row(1)[:4], None)],
    [row(9, ngram=None), row(3, count=2)],
    [row(2, count=3), row(9, count=4)],
]


def run(spark, base):
    stream = S.read_deliveries(spark, f"{base}/in/*")
    days.start_daily_totals(stream, f"{base}/out", f"{base}/ck", 24, stop_words=["של"]).awaitTermination()


def write(spark, base, number):
    spark.createDataFrame(BATCHES[number], S.DELIVERY_SCHEMA).coalesce(1).write.parquet(f"{base}/in/part-{number}")


def published(spark, base):
    return {(r.day.day, r.decade): (r.records, r.occurrences) for r in days.published_totals(spark, f"{base}/out").collect()}


def test_days_close_once_and_late_rows_are_kept(spark, scratch):
    assert days.daily_totals(spark, f"{scratch}/out").collect() == []
    seen = []
    for number in range(len(BATCHES)):
        write(spark, scratch, number)
        run(spark, scratch)
        run(spark, scratch)  # nothing new arrived
        seen.append(published(spark, scratch))
    first = {(1, 1990): (3, 7)}
    assert seen[:3] == [{}, first, first]
    assert seen[3] == seen[4] == first | {(2, 1990): (1, 1), (2, 1890): (1, 1), (3, 1990): (3, 4)}

    days.close_open_days(spark, f"{scratch}/out")
    days.close_open_days(spark, f"{scratch}/out")
    assert published(spark, scratch) == seen[4] | {(9, 1990): (1, 4)}
    late = Counter((r.loaded_at and r.loaded_at.day, r.match_count) for r in days.late_rows(spark, f"{scratch}/out").collect())
    assert late == Counter([(1, 7), (1, None), (None, 1), (2, 3)])
    got = {(r.day, r.decade): tuple(r)[2:] for r in days.daily_totals(spark, f"{scratch}/out").collect()}
    assert got == {
        (date(2026, 3, 1), 1990): (5, 14, 2), (date(2026, 3, 2), 1990): (2, 4, 1), (date(2026, 3, 2), 1890): (1, 1, 0),
        (date(2026, 3, 3), 1990): (3, 4, 0), (date(2026, 3, 9), 1990): (1, 4, 0), (None, 1990): (1, 1, 1),
    }


def test_rows_after_the_end_are_late_and_unfinished_batches_are_replaced(spark, scratch):
    write(spark, scratch, 0)
    run(spark, scratch)
    days.close_open_days(spark, f"{scratch}/out")
    before = published(spark, scratch)
    # A stop left tables of the next batch without its progress.
    extra = spark.createDataFrame([(date(2026, 3, 1), 1990, 99, 99)], days.TOTALS_SCHEMA)
    extra.write.parquet(f"{scratch}/out/published/batch=1/step=0")
    assert published(spark, scratch) == before == {(1, 1990): (2, 2), (2, 1990): (1, 1)}
    write(spark, scratch, 1)
    run(spark, scratch)
    assert published(spark, scratch) == before
    assert days.late_rows(spark, f"{scratch}/out").count() == 2


def test_negative_delay_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        days.start_daily_totals(spark.range(1), scratch, scratch, -1)
