"""Reference SQL (DuckDB) for the history jobs across extracts."""

from indicator_lake.operators.curate_sql import ORDINAL_SQL, number_sql

_KEY = "indicator_title, geographic_area, data_year_title"



def _mean(extract: str) -> str:
    """The mean of an extract's values; of equal values it is that value, without rounding."""
    rows = f"FILTER (WHERE ordinal = (SELECT o FROM {extract}))"
    return f"CASE WHEN min(v) {rows} = max(v) {rows} THEN min(v) {rows} ELSE avg(v) {rows} END"


EXTRACT_REVISION_DIFF_SQL = f"""WITH rows AS (
  SELECT {_KEY}, {number_sql('rate_percent')} AS v, {ORDINAL_SQL} AS ordinal
  FROM indicator_observations
),
l AS (SELECT max(ordinal) AS o FROM rows),
p AS (SELECT max(ordinal) AS o FROM rows WHERE ordinal < (SELECT o FROM l)),
per_key AS (
  SELECT {_KEY},
         {_mean('p')} AS old_value,
         {_mean('l')} AS new_value,
         count(*) FILTER (WHERE ordinal = (SELECT o FROM p)) AS old_rows,
         count(*) FILTER (WHERE ordinal = (SELECT o FROM l)) AS new_rows
  FROM rows WHERE ordinal = (SELECT o FROM l) OR ordinal = (SELECT o FROM p)
  GROUP BY ALL
)
SELECT {_KEY}, old_value, new_value, CASE
  WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
  WHEN old_value IS NOT DISTINCT FROM new_value THEN 'same' ELSE 'changed' END AS change_kind
FROM per_key"""

VALUE_REVISION_HISTORY_SQL = f"""
SELECT {_KEY}, min({ORDINAL_SQL}) AS first_ordinal, max({ORDINAL_SQL}) AS last_ordinal,
       count(DISTINCT {ORDINAL_SQL}) AS extracts_present,
       count(DISTINCT {number_sql('rate_percent')}) AS distinct_values,
       count(DISTINCT rate_percent) AS distinct_texts
FROM indicator_observations GROUP BY ALL"""

OBSERVATION_UPSERT_SQL = f"""WITH rows AS (
  SELECT o.{_KEY.replace(', ', ', o.')}, o.rate_percent, {number_sql('o.rate_percent')} AS rate_percent_num,
         CAST(o.extract_year AS INTEGER) * 100 + CAST(o.extract_month AS INTEGER) AS ordinal,
         o.source_file, o.line_no, f.landed_at
  FROM indicator_observations o LEFT JOIN landed_files f ON o.source_file = f.file_path
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {_KEY}
    ORDER BY ordinal DESC, landed_at IS NOT NULL DESC, landed_at DESC, source_file DESC, line_no DESC
  ) AS r FROM rows
)
SELECT {_KEY}, rate_percent, rate_percent_num, ordinal, source_file, line_no FROM ranked WHERE r = 1"""
