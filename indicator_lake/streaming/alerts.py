"""Late-file alerts on the landing listing.

A data file is late when a data file of a newer extract landed strictly before it; a
newest-extract refresh would ignore it. Listing records arrive in landing order, so when a file
arrives every file that could make it late has arrived already. The running state is the
earliest landing per extract ordinal (one row per extract, however many files), and each
micro-batch checks its files against that state merged with its own files. Alerts are
appended to a table once per micro-batch, so each file is alerted once, also across restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from indicator_lake.operators.landing import data_files, flag_late_files
from indicator_lake.streaming.commits import committed, current, publish_batch, read
from indicator_lake.streaming.sources import listing_stream

FIRST_LANDED_SCHEMA = T.StructType(
    [T.StructField("ordinal", T.IntegerType()), T.StructField("first_landed", T.TimestampNTZType())]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("first_newer_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class AlertTables:
    state_table: str
    state_base: str
    alert_table: str
    alert_base: str


def start_late_file_alerts(
    spark: SparkSession, listing_root: str, t: AlertTables, checkpoint: str
) -> StreamingQuery:
    """Append an alert to ``t.alert_table`` for every late data file in the listing stream."""

    def update(batch: DataFrame, batch_id: int) -> None:
        files = data_files(batch)
        state = current(spark, t.state_table, FIRST_LANDED_SCHEMA)
        if committed(spark, t.alert_table)[0] < batch_id:
            seen = state.unionByName(
                files.groupBy("ordinal").agg(F.min("landed_at").alias("first_landed"))
            )
            alerts = flag_late_files(files, seen.groupBy("ordinal").agg(F.min("first_landed").alias("first_landed")))
            previous = current(spark, t.alert_table, ALERT_SCHEMA)
            publish_batch(previous.unionByName(alerts), t.alert_table, t.alert_base, batch_id)
        if committed(spark, t.state_table)[0] < batch_id:
            merged = (
                state.unionByName(files.groupBy("ordinal").agg(F.min("landed_at").alias("first_landed")))
                .groupBy("ordinal")
                .agg(F.min("first_landed").alias("first_landed"))
            )
            publish_batch(merged, t.state_table, t.state_base, batch_id)

    return (
        listing_stream(spark, listing_root)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .queryName("late_file_alerts")
        .start()
    )
