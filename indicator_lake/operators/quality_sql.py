"""Reference SQL (DuckDB) for the data quality checks."""

from indicator_lake.operators.curate_sql import (
    ORDINAL_SQL,
    curated_ctes,
    latest_sql,
    number_sql,
    period_select_sql,
)

_BAD_PERIOD = (
    "(data_year_num IS NULL OR data_year_span IS NULL OR data_year_span < 1 "
    "OR data_year_num < 1900 OR data_year_num > 2100)"
)
_UNPARSED = f"(rate_percent IS NOT NULL AND {number_sql('rate_percent')} IS NULL)"

MALFORMED_PERIOD_TITLES_SQL = f"""WITH latest AS ({latest_sql('indicator_observations')}),
titles AS (SELECT data_year_title, count(*) AS row_count FROM latest GROUP BY data_year_title)
SELECT data_year_title, data_year_num, data_year_span, data_year_period_type, row_count
FROM ({period_select_sql('titles')}) WHERE {_BAD_PERIOD}"""

UNPARSEABLE_VALUES_SQL = f"""WITH latest AS ({latest_sql('indicator_observations')})
SELECT rate_percent, count(*) AS row_count, count(DISTINCT indicator_title) AS indicator_count
FROM latest WHERE {_UNPARSED} GROUP BY rate_percent"""

DUPLICATE_MAPPING_KEYS_SQL = """
SELECT geographic_area, count(*) AS lookup_rows, count(DISTINCT dsrip_region) AS region_count
FROM area_region_map GROUP BY geographic_area HAVING count(*) >= 2"""

UNMAPPED_GEOGRAPHIES_SQL = f"""WITH latest AS ({latest_sql('indicator_observations')})
SELECT geographic_area, count(*) AS row_count, count(DISTINCT indicator_title) AS indicator_count,
       coalesce(geographic_area <> 'New York State', false) AS in_rollups
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM area_region_map m WHERE m.geographic_area = l.geographic_area)
GROUP BY geographic_area"""

EXTRACT_ROW_COUNTS_SQL = f"""
SELECT extract_year, extract_month, version, {ORDINAL_SQL} AS ordinal, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count,
       {ORDINAL_SQL} = (SELECT max({ORDINAL_SQL}) FROM indicator_observations) AS is_latest
FROM indicator_observations GROUP BY extract_year, extract_month, version"""

EXTRACT_VERSION_CONFLICTS_SQL = f"""WITH folders AS (
  SELECT extract_year, extract_month, version, {ORDINAL_SQL} AS ordinal, count(*) AS row_count
  FROM indicator_observations GROUP BY extract_year, extract_month, version
),
counted AS (SELECT *, count(*) OVER (PARTITION BY ordinal) AS folders FROM folders)
SELECT ordinal, extract_year, extract_month, version, row_count, folders
FROM counted WHERE folders >= 2"""

CURATED_ROW_RECONCILE_SQL = f"""WITH {curated_ctes()},
matches AS (
  SELECT geographic_area, count(*) AS n FROM area_region_map
  WHERE geographic_area IS NOT NULL GROUP BY geographic_area
),
joined AS (SELECT m.n FROM latest l LEFT JOIN matches m ON l.geographic_area = m.geographic_area)
SELECT count(*) AS latest_rows, count(*) FILTER (WHERE n IS NULL) AS unmatched_rows,
       count(n) AS matched_rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows,
       (SELECT count(*) FROM curated) AS curated_rows
FROM joined"""

REGION_MEMBERSHIP_SUMMARY_SQL = f"""WITH latest AS ({latest_sql('indicator_observations')}),
reporting AS (SELECT DISTINCT geographic_area FROM latest WHERE geographic_area IS NOT NULL)
SELECT m.dsrip_region, count(*) AS lookup_rows, count(DISTINCT m.geographic_area) AS areas,
       count(DISTINCT r.geographic_area) AS areas_reporting,
       count(DISTINCT m.geographic_area) - count(DISTINCT r.geographic_area) AS areas_silent
FROM area_region_map m LEFT JOIN reporting r ON m.geographic_area = r.geographic_area
GROUP BY m.dsrip_region"""

SUPPRESSION_RATE_SQL = f"""WITH {curated_ctes()}
SELECT indicator_title, geographic_area, count(*) AS row_count,
       count(*) FILTER (WHERE lower(trim(rate_percent)) = 's') AS suppressed_rows,
       count(*) FILTER (WHERE rate_percent_num IS NULL) AS missing_rows,
       count(*) FILTER (WHERE rate_percent_num IS NULL) / count(*) AS missing_share
FROM curated GROUP BY ALL"""

INDICATOR_COVERAGE_SQL = f"""WITH {curated_ctes()}
SELECT indicator_title, count(*) AS row_count, count(DISTINCT geographic_area) AS areas,
       count(DISTINCT CASE WHEN rate_percent_num IS NOT NULL THEN geographic_area END) AS areas_with_value,
       count(DISTINCT data_year_title) AS periods, count(DISTINCT data_year_period_type) AS period_types
FROM curated GROUP BY ALL"""

QUARANTINE_INVALID_ROWS_SQL = f"""WITH {curated_ctes()},
tagged AS (
  SELECT *, CASE
    WHEN geographic_area IS NULL THEN 'null_area'
    WHEN data_year_num IS NULL OR data_year_span < 1 THEN 'bad_period'
    WHEN rate_percent IS NOT NULL AND trim(rate_percent) <> '' AND trim(rate_percent) <> 's'
         AND rate_percent_num IS NULL THEN 'unparsed_value'
  END AS reason FROM curated
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

PREPUBLISH_QUALITY_REPORT_SQL = f"""WITH latest AS ({latest_sql('indicator_observations')}),
periods AS ({period_select_sql('latest')}),
conflicts AS ({EXTRACT_VERSION_CONFLICTS_SQL}),
checks AS (
  SELECT 'unmapped_area' AS check_name, count(*) AS offending FROM latest l
  WHERE geographic_area IS NOT NULL AND geographic_area <> 'New York State'
    AND NOT EXISTS (SELECT 1 FROM area_region_map m WHERE m.geographic_area = l.geographic_area)
  UNION ALL SELECT 'null_area', count(*) FROM latest WHERE geographic_area IS NULL
  UNION ALL SELECT 'bad_period', count(*) FROM periods WHERE {_BAD_PERIOD}
  UNION ALL SELECT 'unparsed_value', count(*) FROM latest WHERE {_UNPARSED}
  UNION ALL SELECT 'duplicate_lookup_key', count(*) FROM ({DUPLICATE_MAPPING_KEYS_SQL})
  UNION ALL SELECT 'split_extract', count(*) FROM conflicts
    WHERE ordinal = (SELECT max({ORDINAL_SQL}) FROM indicator_observations)
)
SELECT check_name, CAST(offending AS BIGINT) AS offending, offending = 0 AS passed FROM checks"""
