"""Removing boilerplate lines, which many sites share.

Every line's sites are counted by a HyperLogLog sketch; sketches of the same line merge by aggregation, so a line in
a third of all documents costs one small row per task.  Only lines whose estimate lies near the threshold have their
distinct sites counted exactly.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from collospark import runtime
from collospark.llm.joins import lookup

SKETCH_BITS = 12
# Lines within this many standard errors of the threshold are counted exactly.
MARGIN = 5
INK = r"(?U)[^\s\p{Cf}]"  # neither white space of any script nor invisible
BLANK = " \t\n\x0b\x0c\r\xa0\u3000\u200b\ufeff"
# Lines of fewer words and characters are short: "Read more", but also "else:" or "Yes."
SHORT_WORDS, SHORT_CHARS = 5, 30


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line that may be boilerplate: ``key`` tells documents apart, ``place`` counts lines, ``line`` is a hash.

    Short lines are common within ordinary texts, so they only count where page furniture stands: as the first or last of
    several lines, and not indented.
    """
    site_hash = F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit("")), F.col(site).isNull())
    key = F.xxhash64("doc_id", _text())
    last = F.size(F.split(F.rtrim(_text(), F.lit(BLANK)), "\n")) - 1
    first = F.size(F.split(_text(), "\n")) - F.size(F.split(F.ltrim(_text(), F.lit(BLANK)), "\n"))
    ends = F.when(first < last, F.array(first, last)).otherwise(F.array().cast("array<int>"))
    rows = docs.select("doc_id", site_hash.alias("site"), key.alias("key"), ends.alias("ends"), F.posexplode(F.split(_text(), "\n")))
    bare = F.btrim("col", F.lit(" \t\x0b\x0c\r"))
    long = (F.char_length(bare) >= SHORT_CHARS) | (F.size(F.split(bare, r"\s+")) >= SHORT_WORDS)
    furniture = F.array_contains("ends", F.col("pos")) & ~F.col("col").rlike(r"\A[ \t]")
    rows = rows.filter((long | furniture) & F.col("col").rlike(INK))
    return rows.select("doc_id", "site", "key", F.col("pos").alias("place"), F.xxhash64(bare).alias("line"))


def boilerplate_lines(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """``line, first``: the lines found on at least ``min_sites`` sites and where each stands first."""
    found = _lines(docs, site)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "place")).alias("first")
    lines = found.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), first)
    lines = lines.select("line", "first", F.hll_sketch_estimate("sketch").alias("sites"))
    error = min_sites * MARGIN * 1.04 / 2 ** (SKETCH_BITS / 2) + 1
    lines = runtime.cut_lineage(lines.filter(F.col("sites") >= min_sites - error))

    near = lines.filter(F.col("sites") <= min_sites + error).select("line", F.lit(True).alias("near"))
    pairs = lookup(found.select("line", "site"), near, ["line"]).filter("near").select("line", "site").distinct()
    exact = pairs.groupBy("line").agg(F.count(F.lit(1)).alias("exact"))
    return lookup(lines, exact, ["line"]).filter(F.coalesce("exact", "sites") >= min_sites).select("line", "first")


@F.arrow_udf(StringType())
def _without(texts: pa.Array, places: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts.to_pylist(), places.to_pylist(), strict=True):
        if gone:
            drop = set(gone)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)
        out.append(text)
    return pa.array(out, pa.string())


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10, count_as: str | None = None) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from all documents but the first that has them.

    Keeps the rows and columns of ``docs``; only ``text`` changes, and ``count_as`` names an added column with the
    number of lines removed, in place of a column of that name.  A line's first place, by ``doc_id`` and then position, keeps it, so nothing is lost
    altogether.  Lines are compared without surrounding white space.  Short lines go only from the start or end of a
    text and are counted only there, so a "Read more" footer goes, while code and dialogue that many sites have stay
    whole.  Blank lines always stay.
    A null site counts as one site, a null text stays null, and a text may end up empty.  Rows that repeat a document
    keep or lose the same lines.
    """
    boilerplate = boilerplate_lines(docs, site, min_sites)
    found = lookup(_lines(docs, site).select("key", "place", "line"), boilerplate, ["line"])
    gone = found.filter("first is not null and (key <> first.key or place <> first.place)").select("key", "place")
    gone, lines = runtime.save_counted(gone.distinct())
    places = gone.groupBy("key").agg(F.collect_list("place").alias("places"))
    if lines <= runtime.broadcast_rows(docs.sparkSession):
        places = F.broadcast(places)

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.xxhash64("doc_id", _text()).alias("key")).join(places, "key", "left")
    kept = [
        _without(F.col("row.text").cast("string"), F.col("places")).alias(c) if c == "text" else F.col(f"row.`{c}`")
        for c in docs.columns
        if c != count_as
    ]
    return rows.select(*kept, *([F.greatest(F.size("places"), F.lit(0)).alias(count_as)] if count_as else []))
