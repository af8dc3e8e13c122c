"""Reference SQL (DuckDB dialect) for the delivery jobs, used to test them."""

from collospark.plans.delivery_jobs import DELIVERY_MIN_NPMI, DELIVERY_MIN_REL_NPMI, MIN_NPMI, MIN_REL_NPMI


def _pipeline(source: str, min_npmi: float, min_rel_npmi: float, select: str) -> str:
    """Count, score and share the valid records of ``source`` (``ngram, year, match_count``), then ``select``."""
    return rf"""
WITH src AS ({source}), recs AS (
  SELECT string_split(rtrim(ngram, ' '), ' ') AS g, year, match_count FROM src WHERE ngram IS NOT NULL
), valid AS (
  SELECT year - year % 10 AS decade, g[1] AS w1, g[2] AS w2, match_count FROM recs
  WHERE len(g) = 2 AND regexp_full_match(g[1], '[א-ת]+') AND regexp_full_match(g[2], '[א-ת]+')
    AND g[1] NOT IN (SELECT word FROM stop_words) AND g[2] NOT IN (SELECT word FROM stop_words)
), pairs AS (
  SELECT decade, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12 FROM valid GROUP BY decade, w1, w2
), stats AS (
  SELECT *, CAST(sum(c12) OVER (PARTITION BY w1) AS BIGINT) AS c1,
            CAST(sum(c12) OVER (PARTITION BY w2) AS BIGINT) AS c2,
            CAST(sum(c12) OVER () AS BIGINT) AS n
  FROM pairs
), scored AS (
  SELECT *, CASE WHEN c12 > 0 AND c12 < n
                 THEN (log10(c12) + log10(n) - log10(least(c1, c2)) - log10(greatest(c1, c2))) / -log10(c12 / n)
            END AS npmi
  FROM stats
), shares AS (
  SELECT *, npmi / nullif(sum(npmi) OVER (PARTITION BY decade), 0) AS rel_npmi,
         coalesce(npmi >= {min_npmi!r} AND rel_npmi >= {min_rel_npmi!r}, false) AS kept
  FROM scored
)
{select}"""


DELIVERY = "SELECT ngram, year, match_count FROM ngram_counts"
CORPUS = (
    "SELECT string_split(value, chr(9))[1] AS ngram, CAST(string_split(value, chr(9))[2] AS INTEGER) AS year, "
    "CAST(string_split(value, chr(9))[3] AS BIGINT) AS match_count FROM ngram_lines"
)

PAIR_STATISTICS_SQL = _pipeline(
    DELIVERY, DELIVERY_MIN_NPMI, DELIVERY_MIN_REL_NPMI, "SELECT decade, w1, w2, c12, c1, c2, n FROM stats"
)

EXTRACT_FROM_RECORDS_SQL = _pipeline(
    DELIVERY, DELIVERY_MIN_NPMI, DELIVERY_MIN_REL_NPMI, "SELECT decade, w1, w2, npmi + 0.0 AS npmi, rel_npmi + 0.0 AS rel_npmi FROM shares WHERE kept"
)

INCREMENTAL_REFRESH_SQL = _pipeline(
    f"{CORPUS} UNION ALL {DELIVERY}", MIN_NPMI, MIN_REL_NPMI,
    "SELECT decade, w1, w2, npmi + 0.0 AS npmi, rel_npmi + 0.0 AS rel_npmi FROM shares WHERE kept",
)

INCREMENTAL_MERGE_SQL = rf"""
WITH src AS (
  SELECT ngram, year, match_count, 0 AS part FROM ({CORPUS})
  UNION ALL SELECT ngram, year, match_count, 1 AS part FROM ngram_counts
), recs AS (
  SELECT string_split(rtrim(ngram, ' '), ' ') AS g, year, match_count, part FROM src WHERE ngram IS NOT NULL
), valid AS (
  SELECT year - year % 10 AS decade, g[1] AS w1, g[2] AS w2, match_count, part FROM recs
  WHERE len(g) = 2 AND regexp_full_match(g[1], '[א-ת]+') AND regexp_full_match(g[2], '[א-ת]+')
    AND g[1] NOT IN (SELECT word FROM stop_words) AND g[2] NOT IN (SELECT word FROM stop_words)
)
SELECT decade, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12,
       CAST(coalesce(sum(match_count) FILTER (WHERE part = 1), 0) AS BIGINT) AS c12_delivery
FROM valid GROUP BY decade, w1, w2"""


_BEFORE = _pipeline(CORPUS, MIN_NPMI, MIN_REL_NPMI, "SELECT * FROM shares")
_AFTER = _pipeline(f"{CORPUS} UNION ALL {DELIVERY}", MIN_NPMI, MIN_REL_NPMI, "SELECT * FROM shares")
DELIVERY_EFFECT_SQL = f"""
SELECT decade, w1, w2, CASE WHEN coalesce(a.kept, false) THEN 'gained' ELSE 'lost' END AS change,
       b.npmi AS npmi_before, b.rel_npmi AS rel_npmi_before, a.npmi AS npmi_after, a.rel_npmi AS rel_npmi_after
FROM ({_BEFORE}) b FULL JOIN ({_AFTER}) a USING (decade, w1, w2)
WHERE coalesce(a.kept, false) <> coalesce(b.kept, false)"""
