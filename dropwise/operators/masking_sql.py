"""DuckDB SQL stating what the masking and key-recovery jobs return.

Recovery is spelled out the direct way here: every text is unshifted by
every key and its pieces looked up, the opposite of the Spark job, which
shifts the dictionary instead.
"""

from __future__ import annotations

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def _rotated(k: int) -> str:
    k %= 26
    return UPPER[k:] + UPPER[:k] + LOWER[k:] + LOWER[:k]


def _shift_sql(col: str, key_expr: str) -> str:
    """Shift ASCII letters of ``col`` by an integer SQL expression 0..25."""
    rot = (
        f"substr('{UPPER}', ({key_expr}) + 1) || substr('{UPPER}', 1, {key_expr}) || "
        f"substr('{LOWER}', ({key_expr}) + 1) || substr('{LOWER}', 1, {key_expr})"
    )
    return f"translate({col}, '{UPPER}{LOWER}', {rot})"


MASK_TEXT_SQL = (
    f"SELECT source_file, line_no, translate(loan_reason, '{UPPER}{LOWER}', '{_rotated(3)}') AS masked_reason "
    "FROM loans_raw"
)

UNMASK_TEXT_SQL = (
    f"SELECT source_file, line_no, translate(loan_reason, '{UPPER}{LOWER}', '{_rotated(-3)}') AS unmasked_reason "
    "FROM loans_raw"
)

RECOVER_CTE = f"""
words AS (SELECT DISTINCT word FROM word_list),
texts AS (SELECT source_file, line_no, loan_reason FROM loans_raw WHERE loan_reason IS NOT NULL),
keyed AS (SELECT source_file, line_no, loan_reason, unnest(range(1, 26)) AS k FROM texts),
cand AS (
  SELECT source_file, line_no, loan_reason, k, {_shift_sql('loan_reason', '26 - k')} AS c FROM keyed
),
pieces AS (SELECT source_file, line_no, k, lower(unnest(string_split(c, ' '))) AS p FROM cand),
scores AS (
  SELECT x.source_file, x.line_no, x.k, count(w.word) AS score
  FROM pieces x LEFT JOIN words w ON w.word = x.p GROUP BY x.source_file, x.line_no, x.k
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY score DESC, k ASC) AS rn FROM scores
),
recovered AS (
  SELECT t.source_file, t.line_no,
    CASE WHEN r.score > 0 THEN r.k ELSE 0 END AS key,
    coalesce(r.score, 0) AS score,
    CASE WHEN r.score > 0 THEN c.c ELSE t.loan_reason END AS recovered
  FROM texts t
  LEFT JOIN ranked r ON r.source_file = t.source_file AND r.line_no = t.line_no AND r.rn = 1
  LEFT JOIN cand c ON c.source_file = t.source_file AND c.line_no = t.line_no AND c.k = r.k
)"""

RECOVER_SHIFT_KEYS_SQL = "WITH " + RECOVER_CTE + "\nSELECT source_file, line_no, CAST(key AS INTEGER) AS key, score, recovered FROM recovered"

DROP_SHIFT_KEYS_SQL = (
    "WITH "
    + RECOVER_CTE
    + """,
per_key AS (SELECT source_file, key, count(*) AS n FROM recovered GROUP BY source_file, key),
top AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, key ASC) AS rn,
         sum(n) OVER (PARTITION BY source_file) AS rows
  FROM per_key
)
SELECT source_file, rows, CAST(key AS INTEGER) AS key, n AS agreeing, key <> 0 AS masked FROM top WHERE rn = 1
"""
)
