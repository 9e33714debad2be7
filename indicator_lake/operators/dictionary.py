"""The data dictionary of the published tables: what each column means, and what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEANINGS = {
    "geographic_area": "County, state total or city row; in derived dashboard rows the region or the statewide comparison",
    "topic_area": "Topic that the indicator belongs to",
    "indicator_title": "Name of the indicator",
    "year_type": "Whether the period is a single year or several, as delivered",
    "data_year_title": "Reporting period as delivered: a year or a range of years",
    "numerator": "Number of events, as delivered",
    "measurement": "Unit of the value, such as a percentage or a rate per so many people",
    "rate_percent": "The value as delivered, marks of suppressed or unstable values included; NULL in derived rows",
    "data_source": "System that the figures come from, or how a derived row was calculated",
    "data_notes": "Remarks on the figures, or on how a derived row was calculated",
    "extract_year": "Year of the extract, from its folder",
    "extract_month": "Month of the extract, from its folder and spelt as there",
    "version": "Version of the extract's folder",
    "dsrip_region": "Region of the area; an area that the lookup doesn't know is its own region",
    "rate_percent_num": "The value as a number; NULL if the delivered text isn't one; an average in derived rows",
    "data_year_num": "The year, or the middle year of a range",
    "data_year_span": "Number of years in the period",
    "data_year_period_type": "Length of the period in words: single year, or an average over three, five or several years",
    "geography_row_type": "Whether the row was delivered, is a region's average, or is the statewide comparison",
}
COLUMNS = (
    "table_name string, position int, column_name string, data_type string, null_rows long, "
    "distinct_values long, lowest double, highest double, description string"
)


def data_dictionary(table: DataFrame, name: str, meanings: dict[str, str] | None = None) -> DataFrame:
    """One row per column of ``table``: its place, type, gaps, distinct values, range and meaning.

    Distinct values are exact and left out for doubles; the range is that of numbers, NaN left out.
    A column without a meaning is an error, so that the dictionary never lags behind the table.

    The table is read once. Its rows are first reduced to the distinct values of each column, with
    their counts, so that no task holds the values of a column.
    """
    meanings = meanings or MEANINGS
    missing = [f.name for f in table.schema.fields if not meanings.get(f.name, "").strip()]
    if missing:
        raise ValueError(f"no meaning given for the columns {missing} of {name}")
    fields = [(n, f.name, f.dataType.simpleString(), meanings[f.name]) for n, f in enumerate(table.schema.fields, 1)]
    numeric = [n for n, _, kind, _ in fields if kind in ("int", "double")]
    values = F.explode(
        F.array(*(F.struct(F.lit(n).alias("position"), F.col(f"`{column}`").cast("string").alias("value")) for n, column, _, _ in fields))
    )
    distinct = table.select(values.alias("v")).select("v.*").groupBy("position", "value").agg(F.count("*").alias("uses"))
    number = F.when(F.col("position").isin(numeric), F.col("value")).try_cast("double")
    number = F.when(~F.isnan(number), number)
    found = distinct.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("uses"))), F.lit(0)).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        F.min(number).alias("lowest"),
        F.max(number).alias("highest"),
    )
    named = table.sparkSession.createDataFrame(fields, "position int, column_name string, data_type string, description string")
    is_double = F.col("data_type") == "double"
    return named.join(found, "position", "left").select(
        F.lit(name).alias("table_name"),
        "position",
        "column_name",
        "data_type",
        F.coalesce("null_rows", F.lit(0)).alias("null_rows"),
        F.when(~is_double, F.coalesce("distinct_values", F.lit(0))).alias("distinct_values"),
        "lowest",
        "highest",
        "description",
    )
