"""The raw text usage export, parsed into typed usage rows.

The export repeats its header line now and then and spells missing values in
several ways.  Header repeats are dropped; every other row is kept, a bad
value becoming NULL rather than dropping the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions import NULL_TOKENS, iso_date, null_if_token, plain_number

LANDING_COLUMNS = ["sub_id", "emp_id", "tool_name", "last_login_date", "logins_last_30_days"]


def is_header_repeat(columns: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) == F.lit(c))
    return F.coalesce(cond, F.lit(False))


def parsed_fields(null_tokens: tuple[str, ...] = NULL_TOKENS) -> dict[str, F.Column]:
    """The typed value of each text column of the export."""
    clean = {c: null_if_token(F.col(c), null_tokens) for c in LANDING_COLUMNS}
    return clean | {
        "last_login_date": iso_date(clean["last_login_date"]),
        "logins_last_30_days": plain_number(clean["logins_last_30_days"]),
    }


def parse_usage_landing(landing: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Typed usage rows from the text export: sub_id, emp_id and tool_name as
    text (spaces kept), last_login_date from exact yyyy-MM-dd calendar dates,
    logins_last_30_days from plain decimal numbers."""
    kept = landing.where(~is_header_repeat(LANDING_COLUMNS))
    return kept.select(*[value.alias(c) for c, value in parsed_fields(null_tokens).items()])


# DuckDB statement of the parse.
USAGE_LANDING_PARSE_SQL = r"""
WITH kept AS (
  SELECT * FROM usage_landing
  WHERE NOT coalesce(sub_id = 'sub_id' AND emp_id = 'emp_id' AND tool_name = 'tool_name'
                     AND last_login_date = 'last_login_date'
                     AND logins_last_30_days = 'logins_last_30_days', false)
), nulled AS (
  SELECT CASE WHEN sub_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '<NA>', 'None') THEN NULL ELSE sub_id END AS sub_id,
         CASE WHEN emp_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '<NA>', 'None') THEN NULL ELSE emp_id END AS emp_id,
         CASE WHEN tool_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '<NA>', 'None') THEN NULL ELSE tool_name END AS tool_name,
         CASE WHEN last_login_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '<NA>', 'None') THEN NULL ELSE last_login_date END AS d,
         CASE WHEN logins_last_30_days IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '<NA>', 'None') THEN NULL ELSE logins_last_30_days END AS n
  FROM kept
)
SELECT sub_id, emp_id, tool_name,
       CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS last_login_date,
       CASE WHEN regexp_full_match(trim(n, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(n, ' ') AS DOUBLE) END AS logins_last_30_days
FROM nulled
"""
