"""Reference SQL for the curate step, in DuckDB's dialect.

The tests run these statements over the landed tables (registered as views under their table
names) and compare the results with the Spark plans. They restate the rules independently of
the DataFrame code, so they are written out in full rather than generated from it.
"""

# Text of a decimal number, NaN or Infinity with blanks around it; group 1 is the number.
NUMBER_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)\s*$"
# Text of a whole number with blanks around it; group 1 is the number.
WHOLE_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def number_sql(text: str) -> str:
    """SQL for the lenient numeric reading of ``text``."""
    body = f"regexp_extract({text}, '{NUMBER_PATTERN}', 1)"
    return f"(CASE WHEN {body} <> '' THEN TRY_CAST({body} AS DOUBLE) END)"


def whole_sql(text: str) -> str:
    """SQL for the strict whole-number reading of ``text``."""
    return f"TRY_CAST(regexp_extract({text}, '{WHOLE_PATTERN}', 1) AS INTEGER)"


RAW_COLUMNS_SQL = (
    "geographic_area, topic_area, indicator_title, year_type, data_year_title, numerator, "
    "measurement, rate_percent, data_source, data_notes, extract_year, extract_month, version"
)

ORDINAL_SQL = "(CAST(extract_year AS INTEGER) * 100 + CAST(extract_month AS INTEGER))"


def period_select_sql(source: str) -> str:
    """SELECT adding data_year_num, data_year_span and data_year_period_type to ``source``."""
    lo = whole_sql("split_part(data_year_title, '-', 1)")
    hi = whole_sql("split_part(data_year_title, '-', 2)")
    return f"""
SELECT * EXCLUDE (_rng, _lo, _hi, _whole),
  CASE WHEN _rng THEN CAST(trunc((_lo::BIGINT + _hi::BIGINT) / 2.0) AS INTEGER) ELSE _whole END AS data_year_num,
  CASE WHEN _rng THEN CAST(_hi::BIGINT - _lo::BIGINT + 1 AS INTEGER) ELSE 1 END AS data_year_span,
  CASE WHEN _rng AND _hi::BIGINT - _lo::BIGINT + 1 = 3 THEN 'three_year_average'
       WHEN _rng AND _hi::BIGINT - _lo::BIGINT + 1 = 5 THEN 'five_year_average'
       WHEN _rng THEN 'multi_year_average'
       ELSE 'single_year' END AS data_year_period_type
FROM (SELECT *, data_year_title LIKE '%-%' AS _rng, {lo} AS _lo, {hi} AS _hi,
             {whole_sql('data_year_title')} AS _whole
      FROM {source})"""


def curated_select_sql(source: str, extra: tuple[str, ...] = ()) -> str:
    """SELECT of the 18 curated columns (and ``extra`` raw columns) over the relation ``source``."""
    extras = "".join(f", l.{c}" for c in extra)
    base = f"""
  SELECT l.geographic_area, l.topic_area, l.indicator_title, l.year_type, l.data_year_title,
         l.numerator, l.measurement, l.rate_percent, l.data_source, l.data_notes,
         l.extract_year, l.extract_month, l.version,
         coalesce(m.dsrip_region, l.geographic_area) AS dsrip_region,
         {number_sql('l.rate_percent')} AS rate_percent_num{extras}
  FROM {source} l LEFT JOIN area_region_map m ON l.geographic_area = m.geographic_area"""
    periods = period_select_sql(f"({base})")
    cols = (
        "geographic_area, topic_area, indicator_title, year_type, data_year_title, numerator, "
        "measurement, rate_percent, data_source, data_notes, extract_year, extract_month, version, "
        "dsrip_region, rate_percent_num, data_year_num, data_year_span, data_year_period_type"
    )
    return f"SELECT {cols}{''.join(', ' + c for c in extra)} FROM ({periods})"


def latest_sql(raw: str) -> str:
    """Rows of ``raw`` whose extract ordinal is the greatest over ``raw``."""
    return f"SELECT * FROM {raw} WHERE {ORDINAL_SQL} = (SELECT max({ORDINAL_SQL}) FROM {raw})"


def curated_ctes(raw: str = "indicator_observations") -> str:
    """CTEs ``latest`` (newest extract's raw rows, 15 columns) and ``curated`` (18 columns)."""
    return f"""
latest AS ({latest_sql(raw)}),
curated AS ({curated_select_sql('latest')})"""


CURATED_METRICS_SQL = f"WITH {curated_ctes()} SELECT * FROM curated"

LATEST_EXTRACT_ROWS_SQL = f"WITH {curated_ctes()} SELECT * FROM latest"

PERIOD_FIELDS_SQL = f"""
WITH titles AS (
  SELECT data_year_title, count(*) AS row_count FROM indicator_observations GROUP BY data_year_title
)
SELECT data_year_title, data_year_num, data_year_span, data_year_period_type, row_count
FROM ({period_select_sql('titles')})"""

ALL_EXTRACTS_CURATED_SQL = curated_select_sql("indicator_observations", ("source_file", "line_no"))
