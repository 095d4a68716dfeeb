"""Streaming jobs that maintain data quality metrics.

No watermark is set, so late rows always count toward their event-time day or hour.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from parcelspark.functions.parsing import parse_gps
from parcelspark.functions.responses import is_error
from parcelspark.jobs.run import Run
from parcelspark.operators.columns import union_sources
from parcelspark.operators.validation import REASON_COLUMN
from parcelspark.plans import deliveries, geocoding
from parcelspark.schemas import GEOCODE_RESPONSES
from parcelspark.streaming.repeats import deduplicate_stream
from parcelspark.streaming.sinks import BatchTable
from parcelspark.streaming.stream import Stream

_SECONDS_PER_HOUR = 3600


def daily_quality(run: Run) -> Stream:
    """Count incoming rows and data quality issues per dataset and UTC export date."""
    timestamped_df = run.inputs.stream_feeds().filter(col("exported_at").isNotNull())
    day = expr(
        "date_from_unix_date(int(floor(unix_seconds(exported_at) / 86400))) AS day"
    )
    metrics_df = (
        deliveries.validate_source_rows(timestamped_df)
        .groupBy("dataset", day)
        .agg(
            count("*").alias("n_rows"),
            count(REASON_COLUMN).alias("n_invalid"),
            count_if(parse_gps(col("gps_text")).isNull()).alias("n_no_gps"),
            count_if(col("street").isNull()).alias("n_no_street"),
        )
    )
    name = "daily_quality"

    def overwrite_metrics(batch_df: DataFrame, batch_id: int) -> None:
        run.warehouse.overwrite_table(name, batch_df, f"batch-{batch_id}")

    writer = metrics_df.writeStream.outputMode("complete").foreachBatch(
        overwrite_metrics
    )
    return Stream(run, name, writer, lambda: run.warehouse.read(name))


def geocoder_health(run: Run) -> Stream:
    """Count geocoder errors, hits and non-error misses per direction and UTC hour."""
    epoch_seconds = unix_seconds("requested_at")
    calls_df = geocoding.with_hit(run.inputs.stream_table(GEOCODE_RESPONSES)).select(
        "response_id",
        "direction",
        timestamp_seconds(epoch_seconds - pmod(epoch_seconds, _SECONDS_PER_HOUR)).alias(
            "hour_start"
        ),
        is_error(col("http_status")).alias("error"),
        "hit",
    )
    table = BatchTable(run.warehouse, "geocoder_health")
    counters = {
        "n_requests": lit(1),
        "n_errors": col("error").cast("int"),
        "n_hits": col("hit").cast("int"),
    }

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.withColumns(counters)
        if previous_versions := table.saved(batch_id - 1):
            counts_df = union_sources(counts_df, run.warehouse.scan(previous_versions))
        totals_df = counts_df.groupBy("direction", "hour_start").agg(
            *[F.sum(c).alias(c) for c in counters]
        )
        derived_metrics = [
            "n_requests - n_errors - n_hits AS n_misses",
            "n_hits / n_requests AS hit_rate",
        ]
        table.save_stateful(batch_id, totals_df.selectExpr("*", *derived_metrics))

    writer = (
        deduplicate_stream(calls_df)
        .writeStream.outputMode("update")
        .foreachBatch(update_metrics)
    )
    read_result = partial(run.warehouse.read, table.name)
    return Stream(run, table.name, writer, read_result, growing_state=True)
