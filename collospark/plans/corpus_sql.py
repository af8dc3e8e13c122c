"""Reference SQL (DuckDB dialect) for the corpus jobs, used to test them.

Each constant is a complete query over tables registered under their names
(``ngram_lines``, ``stop_words``) and returns what the job of the same name
returns.  They are written independently of the Spark code: window sums
stand in for the joins, and nothing is optimized for scale.
"""

from collospark.plans.corpus_jobs import MIN_NPMI, MIN_REL_NPMI

# Typed records, each tagged with the first validity rule it breaks.
TAGGED = r"""
WITH records AS (
  SELECT source_file, line_key, value,
         string_split(value, chr(9))[1] AS ngram,
         CAST(string_split(value, chr(9))[2] AS INTEGER) AS year,
         CAST(string_split(value, chr(9))[3] AS BIGINT) AS match_count,
         string_split(rtrim(string_split(value, chr(9))[1], ' '), ' ') AS g
  FROM ngram_lines
), tagged AS (
  SELECT *,
         CASE WHEN len(g) <> 2 THEN 'token_count'
              WHEN NOT (regexp_full_match(g[1], '[א-ת]+') AND regexp_full_match(g[2], '[א-ת]+')) THEN 'alphabet'
              WHEN g[1] IN (SELECT word FROM stop_words) OR g[2] IN (SELECT word FROM stop_words) THEN 'stop_word'
         END AS reason
  FROM records
)"""

# Valid records, pair counts, statistics, scores and shares.
PAIRS = TAGGED + r""", valid AS (
  SELECT year - year % 10 AS decade, g[1] AS w1, g[2] AS w2, match_count FROM tagged WHERE reason IS NULL
), pairs AS (
  SELECT decade, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12, count(*) AS lines FROM valid GROUP BY decade, w1, w2
)"""

SHARES = PAIRS + r""", stats AS (
  SELECT decade, w1, w2, c12,
         CAST(sum(c12) OVER (PARTITION BY w1) AS BIGINT) AS c1,
         CAST(sum(c12) OVER (PARTITION BY w2) AS BIGINT) AS c2,
         CAST(sum(c12) OVER () AS BIGINT) AS n
  FROM pairs
), scored AS (
  SELECT *,
         CASE WHEN c12 > 0 AND c12 < n
              THEN (log10(c12) + log10(n) - log10(least(c1, c2)) - log10(greatest(c1, c2))) / -log10(c12 / n)
         END AS npmi
  FROM stats
), shares AS (
  SELECT *, npmi / nullif(sum(npmi) OVER (PARTITION BY decade), 0) AS rel_npmi,
         c12::HUGEINT * n >= c1::HUGEINT * c2 AND npmi IS NOT NULL AS positive
  FROM scored
)"""


def _kept(min_npmi: float, min_rel_npmi: float) -> str:
    return f"coalesce(npmi >= {min_npmi!r} AND rel_npmi >= {min_rel_npmi!r}, false)"


KEPT = _kept(MIN_NPMI, MIN_REL_NPMI)

READ_NGRAM_LINES_SQL = "SELECT source_file, line_key, value FROM ngram_lines"

PARSE_RECORDS_SQL = TAGGED + "\nSELECT source_file, line_key, ngram, year, match_count FROM records"

SPLIT_BIGRAMS_SQL = TAGGED + "\nSELECT source_file, line_key, g[1] AS w1, g[2] AS w2 FROM records WHERE len(g) = 2"

FILTER_ALPHABET_SQL = TAGGED + r"""
SELECT source_file, line_key, g[1] AS w1, g[2] AS w2 FROM records
WHERE len(g) = 2 AND regexp_full_match(g[1], '[א-ת]+') AND regexp_full_match(g[2], '[א-ת]+')"""

REMOVE_STOP_WORDS_SQL = TAGGED + r"""
SELECT source_file, line_key, g[1] AS w1, g[2] AS w2 FROM records
WHERE len(g) = 2 AND g[1] NOT IN (SELECT word FROM stop_words) AND g[2] NOT IN (SELECT word FROM stop_words)"""

WITH_DECADE_SQL = TAGGED + "\nSELECT source_file, line_key, year, year - year % 10 AS decade FROM records"

PAIR_COUNTS_SQL = PAIRS + "\nSELECT decade, w1, w2, c12 FROM pairs"

FIRST_WORD_COUNTS_SQL = PAIRS + "\nSELECT w1, CAST(sum(c12) AS BIGINT) AS c1 FROM pairs GROUP BY w1"

SECOND_WORD_COUNTS_SQL = PAIRS + "\nSELECT w2, CAST(sum(c12) AS BIGINT) AS c2 FROM pairs GROUP BY w2"

CORPUS_TOTAL_SQL = PAIRS + r"""
SELECT CAST(coalesce(sum(c12), 0) AS BIGINT) AS n, CAST(coalesce(sum(lines), 0) AS BIGINT) AS valid_lines FROM pairs"""

PAIR_STATISTICS_SQL = SHARES + "\nSELECT decade, w1, w2, c12, c1, c2, n FROM stats"

STATS_HALVES_SQL = SHARES + r"""
SELECT decade, w1, w2, c12, least(c1, c2) AS c_low, greatest(c1, c2) AS c_high, n FROM stats"""

KEPT_SQL = SHARES + f"\nSELECT decade, w1, w2, npmi + 0.0 AS npmi, rel_npmi + 0.0 AS rel_npmi FROM shares WHERE {KEPT}"

AUDIT_TOTALS_SQL = SHARES + f"""
SELECT (SELECT count(*) FROM tagged WHERE reason IS NULL) AS counted,
       (SELECT count(*) FROM tagged WHERE reason IS NOT NULL) AS not_counted,
       count(*) FILTER (WHERE positive) AS positive,
       count(*) FILTER (WHERE NOT positive) AS negative,
       count(*) FILTER (WHERE NOT {KEPT}) AS filtered,
       count(*) FILTER (WHERE {KEPT}) AS not_filtered
FROM shares"""

APPROX_VOCABULARY_SQL = PAIRS + r"""
SELECT decade, CAST(count(DISTINCT w1) AS DOUBLE) AS first_words, CAST(count(DISTINCT w2) AS DOUBLE) AS second_words,
       CAST(count(*) AS DOUBLE) AS pairs
FROM pairs GROUP BY decade"""

FREQUENT_PAIRS_SQL = PAIRS + r"""
SELECT decade, w1, w2, c12 AS c12_estimate
FROM (SELECT *, sum(c12) OVER (PARTITION BY decade) AS t FROM pairs)
WHERE c12 >= 0.001 * t"""

REJECTED_RECORDS_SQL = TAGGED + r"""
SELECT source_file, line_key, ngram, reason, match_count FROM tagged WHERE reason IS NOT NULL"""

STOP_WORD_HITS_SQL = TAGGED + r""", acceptable AS (
  SELECT source_file, line_key, match_count, g FROM records
  WHERE len(g) = 2 AND regexp_full_match(g[1], '[א-ת]+') AND regexp_full_match(g[2], '[א-ת]+')
), hits AS (
  SELECT DISTINCT source_file, line_key, match_count, word
  FROM (SELECT source_file, line_key, match_count, unnest([g[1], g[2]]) AS word FROM acceptable)
)
SELECT s.word, CAST(count(h.word) AS BIGINT) AS lines, CAST(coalesce(sum(h.match_count), 0) AS BIGINT) AS occurrences
FROM stop_words s LEFT JOIN hits h ON h.word = s.word
GROUP BY s.word"""

DECADE_SUMMARY_SQL = SHARES + f"""
SELECT decade, count(*) AS pairs, CAST(sum(c12) AS BIGINT) AS occurrences,
       count(*) FILTER (WHERE positive) AS positive, count(*) FILTER (WHERE NOT positive) AS negative,
       count(*) FILTER (WHERE {KEPT}) AS kept, sum(npmi) + 0.0 AS npmi_sum
FROM shares GROUP BY decade"""

VOCABULARY_POSITIONS_SQL = PAIRS + r"""
SELECT word, CAST(sum(c1) AS BIGINT) AS c1, CAST(sum(c2) AS BIGINT) AS c2 FROM (
  SELECT w1 AS word, c12 AS c1, 0 AS c2 FROM pairs UNION ALL SELECT w2, 0, c12 FROM pairs
) GROUP BY word"""

DUPLICATE_LINES_SQL = r"""
SELECT value, count(*) AS copies, count(DISTINCT source_file) AS files
FROM ngram_lines GROUP BY value HAVING count(*) >= 2"""

SPLIT_YEAR_COUNTS_SQL = TAGGED + r"""
SELECT ngram, year, count(*) AS lines, CAST(sum(match_count) AS BIGINT) AS total,
       count(DISTINCT match_count) AS distinct_counts
FROM records GROUP BY ngram, year HAVING count(*) >= 2"""

YEARLY_VALID_TOTALS_SQL = TAGGED + r"""
SELECT year,
       count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines,
       CAST(coalesce(sum(match_count) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS valid_occurrences,
       CAST(coalesce(sum(match_count) FILTER (WHERE reason IS NOT NULL), 0) AS BIGINT) AS invalid_occurrences
FROM tagged GROUP BY year"""

TOP_COLLOCATIONS_SQL = SHARES + f"""
SELECT decade, w1, w2, CAST(rank AS INTEGER) AS rank, npmi + 0.0 AS npmi, rel_npmi + 0.0 AS rel_npmi FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY npmi DESC, w1, w2) AS rank
  FROM shares WHERE {KEPT}
) WHERE rank <= 10"""

COUNTS_BEYOND_32BIT_SQL = SHARES + r"""
SELECT CAST(coalesce(max(n), 0) AS BIGINT) AS n, max(c12) AS max_c12, max(c1) AS max_c1, max(c2) AS max_c2,
       coalesce(greatest(max(n), max(c12), max(c1), max(c2)) > 2147483647, false) AS exceeds_32bit
FROM stats"""

FILE_LEVEL_AUDIT_SQL = TAGGED + r"""
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       CAST(coalesce(sum(match_count) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS accepted_occurrences,
       CAST(max(len(string_split(value, chr(9)))) AS INTEGER) AS fields
FROM tagged GROUP BY source_file"""

PAIR_FREQUENCY_HISTOGRAM_SQL = PAIRS + r"""
SELECT decade, CAST(CASE WHEN c12 >= 1 THEN floor(log2(c12)) ELSE -1 END AS INTEGER) AS bucket,
       count(*) AS pairs, CAST(sum(c12) AS BIGINT) AS occurrences
FROM pairs GROUP BY ALL"""

PERFECT_SCORE_PAIRS_SQL = SHARES + r"""
SELECT decade, w1, w2, c12, n FROM stats WHERE c12 = c1 AND c12 = c2 AND c12 > 0 AND c12 < n"""

VOCABULARY_GROWTH_SQL = PAIRS + r"""
, firsts AS (SELECT decade, count(*) AS k FROM (SELECT w1, min(decade) AS decade FROM pairs GROUP BY w1) GROUP BY decade)
, seconds AS (SELECT decade, count(*) AS k FROM (SELECT w2, min(decade) AS decade FROM pairs GROUP BY w2) GROUP BY decade)
, both_words AS (SELECT decade, count(*) AS k FROM (SELECT w1, w2, min(decade) AS decade FROM pairs GROUP BY w1, w2) GROUP BY decade)
SELECT d.decade, coalesce(f.k, 0) AS new_first_words, coalesce(s.k, 0) AS new_second_words, coalesce(b.k, 0) AS new_pairs
FROM (SELECT DISTINCT decade FROM pairs) d
LEFT JOIN firsts f ON f.decade = d.decade LEFT JOIN seconds s ON s.decade = d.decade
LEFT JOIN both_words b ON b.decade = d.decade"""

FIRST_KEPT_DECADE_SQL = f"""
SELECT w1, w2, min(decade) AS first_kept_decade, count(*) AS kept_decades
FROM ({KEPT_SQL}) AS kept GROUP BY w1, w2
"""

FREQUENCY_CURVES_SQL = TAGGED + r""", counts AS (
  SELECT g[1] AS w1, g[2] AS w2, year, CAST(sum(match_count) AS BIGINT) AS occurrences
  FROM tagged WHERE reason IS NULL GROUP BY ALL
), years AS (
  SELECT year, sum(occurrences) AS total FROM counts GROUP BY year
), shares AS (
  SELECT w1, w2, year, occurrences, occurrences / nullif(total, 0) AS share FROM counts JOIN years USING (year)
)
SELECT s.w1, s.w2, s.year, s.occurrences, s.share,
       (SELECT coalesce(sum(o.share), 0) FROM shares o
        WHERE o.w1 = s.w1 AND o.w2 = s.w2 AND o.year BETWEEN s.year - 3 AND s.year + 3)
       / nullif((SELECT count(*) FROM years y WHERE y.total > 0 AND y.year BETWEEN s.year - 3 AND s.year + 3), 0)
       AS smoothed_share
FROM shares s"""

SIGNIFICANT_PAIRS_SQL = PAIRS + r""", k AS (
  SELECT w1, w2, sum(c12)::DOUBLE AS k, sum(c12)::BIGINT AS occurrences FROM pairs GROUP BY w1, w2
), t AS (
  SELECT *, sum(k) OVER (PARTITION BY w1) AS c1, sum(k) OVER (PARTITION BY w2) AS c2, sum(k) OVER () AS n FROM k
), cells AS (
  SELECT w1, w2, occurrences, k, c1, c2, n,
         unnest([k, c1 - k, c2 - k, n - c1 - c2 + k]) AS o,
         unnest([c1 * c2 / n, c1 * (n - c2) / n, (n - c1) * c2 / n, (n - c1) * (n - c2) / n]) AS e
  FROM t WHERE k::HUGEINT * n::HUGEINT > c1::HUGEINT * c2::HUGEINT
)
SELECT w1, w2, occurrences, c1 * c2 / n AS expected, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS g2
FROM cells GROUP BY ALL HAVING g2 >= 10.83"""
