"""Reference SQL (DuckDB) for the landing reports over the listing of the raw folder."""

from indicator_lake.operators.curate_sql import ORDINAL_SQL, curated_select_sql, latest_sql

LATE_FILE_REPORT_SQL = f"""WITH files AS (
  SELECT file_path, {ORDINAL_SQL} AS ordinal, landed_at FROM landed_files WHERE file_name <> '_READY'
)
SELECT f.file_path, f.ordinal, f.landed_at,
       (SELECT min(g.landed_at) FROM files g WHERE g.ordinal > f.ordinal) AS first_newer_at
FROM files f
WHERE EXISTS (SELECT 1 FROM files g WHERE g.ordinal > f.ordinal AND g.landed_at < f.landed_at)"""

EXTRACT_FILE_COMPLETENESS_SQL = """
SELECT extract_year, extract_month, version,
       count(*) FILTER (WHERE file_name <> '_READY' AND starts_with(file_name, 'state')) AS state_files,
       count(*) FILTER (WHERE file_name <> '_READY' AND starts_with(file_name, 'county')) AS county_files,
       CAST(coalesce(sum(byte_size) FILTER (WHERE file_name <> '_READY'), 0) AS BIGINT) AS data_bytes,
       min(landed_at) FILTER (WHERE file_name <> '_READY') AS first_landed,
       max(landed_at) FILTER (WHERE file_name <> '_READY') AS last_landed,
       bool_or(file_name = '_READY') AS has_ready,
       bool_or(file_name = '_READY')
         AND count(*) FILTER (WHERE file_name <> '_READY' AND starts_with(file_name, 'state')) > 0
         AND count(*) FILTER (WHERE file_name <> '_READY' AND starts_with(file_name, 'county')) > 0
         AS complete
FROM landed_files GROUP BY extract_year, extract_month, version"""

LATEST_READY_EXTRACT_CURATE_SQL = f"""WITH ready_rows AS (
  SELECT o.* FROM indicator_observations o
  WHERE EXISTS (
    SELECT 1 FROM landed_files f
    WHERE f.file_name = '_READY' AND f.extract_year = o.extract_year
      AND f.extract_month = o.extract_month AND f.version = o.version
  )
),
latest AS ({latest_sql('ready_rows')})
{curated_select_sql('latest')}"""
