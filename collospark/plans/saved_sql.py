"""Reference SQL (DuckDB dialect) for the jobs over saved statistics and scores, used to test them.

Each constant returns what the job of the same name returns, over tables
registered under their names (``pair_stat_lines``, ``score_lines``).
"""

from collospark.plans.saved_jobs import MIN_NPMI, MIN_REL_NPMI

# Parsed score lines and each score's share of its decade's sum.
SCORE_SHARES = r"""
WITH score_rows AS (
  SELECT part_file, value,
         CAST(split_part(split_part(value, chr(9), 1), ' ', 1) AS INTEGER) AS decade,
         split_part(split_part(value, chr(9), 1), ' ', 2) AS w1,
         split_part(split_part(value, chr(9), 1), ' ', 3) AS w2,
         split_part(value, chr(9), 2) AS score_text,
         CASE WHEN split_part(value, chr(9), 2) = 'NaN' THEN NULL
              ELSE CAST(split_part(value, chr(9), 2) AS DOUBLE) END AS npmi
  FROM score_lines
), score_shares AS (
  SELECT *, npmi / nullif(sum(npmi) OVER (PARTITION BY decade), 0) AS rel_npmi FROM score_rows
)"""

# Parsed half-lines and the merged statistics of each pair.
HALVES = r"""
WITH halves AS (
  SELECT CAST(split_part(k, ' ', 1) AS INTEGER) AS decade, split_part(k, ' ', 2) AS w1, split_part(k, ' ', 3) AS w2,
         CAST(split_part(v, ' ', 1) AS BIGINT) AS c12, CAST(split_part(v, ' ', 2) AS BIGINT) AS c,
         CAST(split_part(v, ' ', 3) AS BIGINT) AS n
  FROM (SELECT split_part(value, chr(9), 1) AS k, split_part(value, chr(9), 2) AS v FROM pair_stat_lines)
), merged AS (
  SELECT decade, w1, w2,
         CASE WHEN count(*) = 2 AND min(c12) = max(c12) AND min(n) = max(n) THEN min(c12)
              ELSE error('inconsistent statistics') END AS c12,
         min(c) AS c_low, max(c) AS c_high, min(n) AS n
  FROM halves GROUP BY decade, w1, w2
), scored AS (
  SELECT *,
         CASE WHEN c12 > 0 AND c12 < n THEN log10(c12) + log10(n) - log10(c_low) - log10(c_high) END AS pmi,
         CASE WHEN c12 > 0 AND c12 < n
              THEN (log10(c12) + log10(n) - log10(c_low) - log10(c_high)) / -log10(c12 / n) END AS npmi
  FROM merged
)"""

KEPT = f"coalesce(npmi >= {MIN_NPMI!r} AND rel_npmi >= {MIN_REL_NPMI!r}, false)"

SELECT_COLLOCATIONS_SQL = SCORE_SHARES + f"\nSELECT decade, w1, w2, npmi, rel_npmi + 0.0 AS rel_npmi FROM score_shares WHERE {KEPT}"

DECADE_SCORE_SUMS_SQL = SCORE_SHARES + "\nSELECT decade, sum(npmi) + 0.0 AS npmi_sum, count(*) AS pairs FROM score_rows GROUP BY decade"

MERGE_HALF_STATS_SQL = HALVES + "\nSELECT decade, w1, w2, c12, c_low, c_high, n FROM merged"

RELATIVE_NPMI_SQL = SCORE_SHARES + "\nSELECT decade, w1, w2, npmi, rel_npmi + 0.0 AS rel_npmi FROM score_shares"

ORDER_COLLOCATIONS_SQL = SCORE_SHARES + r"""
SELECT decade, w1, w2, npmi, row_number() OVER (ORDER BY decade, npmi DESC, w1, w2) AS pos
FROM score_rows WHERE npmi IS NOT NULL"""

SCORES_ROUND_TRIP_SQL = SCORE_SHARES + "\nSELECT decade, w1, w2, npmi FROM score_rows"

SCORE_NPMI_SQL = HALVES + "\nSELECT decade, w1, w2, pmi + 0.0 AS pmi, npmi + 0.0 AS npmi FROM scored"

SCORE_SAVED_STATISTICS_SQL = HALVES + "\nSELECT decade, w1, w2, npmi + 0.0 AS npmi FROM scored"

NPMI_QUANTILE_COUNTS_SQL = SCORE_SHARES + r"""
SELECT decade, count(*) AS pairs FROM score_rows WHERE npmi IS NOT NULL GROUP BY decade"""

NEGATIVE_SUM_DECADES_SQL = SCORE_SHARES + r"""
SELECT decade, sum(npmi) + 0.0 AS npmi_sum, count(*) AS pairs, count(*) FILTER (WHERE npmi >= 0) AS positive_pairs
FROM score_rows GROUP BY decade HAVING sum(npmi) IS NULL OR sum(npmi) <= 0"""

THRESHOLD_SWEEP_SQL = SCORE_SHARES + r""", grid AS (
  SELECT a AS min_npmi, b AS min_rel_npmi
  FROM (SELECT unnest([0.3, 0.5, 0.7, 0.9]) AS a) CROSS JOIN (SELECT unnest([0.0, 0.001, 0.005, 0.01, 0.02]) AS b)
)
SELECT CAST(g.min_npmi AS DOUBLE) AS min_npmi, CAST(g.min_rel_npmi AS DOUBLE) AS min_rel_npmi,
       count(s.decade) AS kept, count(DISTINCT s.decade) AS kept_decades
FROM grid g LEFT JOIN score_shares s ON s.npmi >= g.min_npmi AND s.rel_npmi >= g.min_rel_npmi
GROUP BY g.min_npmi, g.min_rel_npmi"""

REVERSED_PAIR_SCORES_SQL = SCORE_SHARES + r"""
SELECT a.decade, a.w1, a.w2, a.npmi, b.npmi AS reverse_npmi
FROM score_rows a JOIN score_rows b ON a.decade = b.decade AND a.w1 = b.w2 AND a.w2 = b.w1
WHERE a.w1 < a.w2"""

PAIR_DECADE_TRAJECTORY_SQL = SCORE_SHARES + r"""
SELECT w1, w2, count(npmi) AS decades, min(decade) AS first_decade, max(decade) AS last_decade,
       max(npmi) AS max_npmi, min(npmi) AS min_npmi
FROM score_rows GROUP BY w1, w2"""

WORD_COLLOCATES_SQL = SCORE_SHARES + f""", top_word AS (
  SELECT w1 AS word FROM score_rows GROUP BY w1 ORDER BY count(*) DESC, w1 LIMIT 1
)
SELECT decade, w1, w2, npmi, rel_npmi + 0.0 AS rel_npmi FROM score_shares
WHERE {KEPT} AND (w1 = (SELECT word FROM top_word) OR w2 = (SELECT word FROM top_word))"""

SAVED_STATS_VALIDATION_SQL = r"""
WITH halves AS (
  SELECT CAST(split_part(k, ' ', 1) AS INTEGER) AS decade, split_part(k, ' ', 2) AS w1, split_part(k, ' ', 3) AS w2,
         CAST(split_part(v, ' ', 1) AS BIGINT) AS c12, CAST(split_part(v, ' ', 2) AS BIGINT) AS c,
         CAST(split_part(v, ' ', 3) AS BIGINT) AS n
  FROM (SELECT split_part(value, chr(9), 1) AS k, split_part(value, chr(9), 2) AS v FROM pair_stat_lines)
), common AS (
  SELECT n FROM halves GROUP BY n ORDER BY count(*) DESC, n DESC LIMIT 1
), keys AS (
  SELECT decade, w1, w2, count(*) AS lines,
         CASE WHEN count(*) <> 2 THEN 'half_count'
              WHEN min(c12) <> max(c12) OR min(n) <> max(n) THEN 'disagree'
              WHEN min(c12) < 1 OR max(c12 - c) > 0 OR max(c - n) > 0 THEN 'range'
              WHEN min(n) <> (SELECT n FROM common) THEN 'total'
         END AS problem
  FROM halves GROUP BY decade, w1, w2
)
SELECT decade, w1, w2, lines, problem FROM keys WHERE problem IS NOT NULL"""

SAVED_SCORES_VALIDATION_SQL = r"""
WITH parsed AS (
  SELECT part_file, value,
         TRY_CAST(split_part(split_part(value, chr(9), 1), ' ', 1) AS INTEGER) AS decade,
         split_part(split_part(value, chr(9), 1), ' ', 2) AS w1,
         split_part(split_part(value, chr(9), 1), ' ', 3) AS w2,
         split_part(value, chr(9), 2) AS score_text,
         TRY_CAST(split_part(value, chr(9), 2) AS DOUBLE) AS score
  FROM score_lines
), keys AS (
  SELECT decade, w1, w2, count(*) AS lines,
         arg_min(score_text, (part_file, value)) AS score_text, arg_min(score, (part_file, value)) AS score
  FROM parsed GROUP BY decade, w1, w2
)
SELECT decade, w1, w2, score_text,
       CASE WHEN lines > 1 THEN 'repeated'
            WHEN score IS NULL OR isnan(score) THEN 'missing'
            WHEN score < -1 - 1e-9 OR score > 1 + 1e-9 THEN 'range'
            WHEN decade IS NULL OR decade % 10 <> 0 THEN 'decade'
       END AS problem
FROM keys
WHERE lines > 1 OR score IS NULL OR isnan(score) OR score < -1 - 1e-9 OR score > 1 + 1e-9
   OR decade IS NULL OR decade % 10 <> 0"""

COLLOCATIONS_IN_DECADE_RANGE_SQL = SCORE_SHARES + f"""
SELECT decade, w1, w2, npmi, rel_npmi + 0.0 AS rel_npmi FROM score_shares WHERE {KEPT} AND decade BETWEEN 1900 AND 1990"""

THRESHOLD_CHANGE_SQL = SCORE_SHARES + f"""
SELECT decade, w1, w2, npmi, rel_npmi + 0.0 AS rel_npmi, kept_before, kept_after FROM (
  SELECT *, {KEPT} AS kept_before, coalesce(npmi >= 0.4 AND rel_npmi >= 0.005, false) AS kept_after FROM score_shares
) WHERE kept_before <> kept_after"""
