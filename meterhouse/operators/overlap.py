"""Count concurrent trips with a sweep-line algorithm over pickup and dropoff events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.calendar import from_epoch_micros, to_epoch_micros

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_TIME_BUCKET_MICROS = 10_000_000


def count_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute active trips, peak concurrency and occupied minutes per fleet and clock hour.

    Expects cleaned trips, each active over the half-open interval [pickup, dropoff). Trips are
    split at hour boundaries, so hours are independent. The running count is computed within
    ten-second buckets and then across an hour's buckets, which spreads busy hours over many tasks.
    """
    hour, event_time = F.col("hour"), F.col("instant")
    keys = ["taxi_type", "hour"]
    spanned_hours = F.expr(
        f"sequence(floor(start / {_MICROS_PER_HOUR}), floor((stop - 1) / {_MICROS_PER_HOUR}))"
    )
    start_event = F.struct(
        F.greatest("start", hour * _MICROS_PER_HOUR).alias("instant"),
        F.lit(1).alias("step"),
    )
    end_event = F.struct(
        F.least("stop", (hour + 1) * _MICROS_PER_HOUR).alias("instant"),
        F.lit(-1).alias("step"),
    )
    deltas_df = (
        trips.select(
            "taxi_type",
            to_epoch_micros("pickup_datetime").alias("start"),
            to_epoch_micros("dropoff_datetime").alias("stop"),
        )
        .withColumn("hour", F.explode(spanned_hours))
        .select(*keys, F.inline(F.array(start_event, end_event)))
        .groupBy(*keys, "instant")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("begun")
        )
        .withColumn("stretch", F.floor(event_time / _TIME_BUCKET_MICROS))
    )
    bucket_window = Window.partitionBy(*keys, "stretch").orderBy("instant")
    buckets_df = (
        deltas_df.withColumn("level", F.sum("change").over(bucket_window))
        .groupBy(*keys, "stretch")
        .agg(
            F.sum("change").alias("change"),
            F.sum("begun").alias("begun"),
            F.max(F.struct("level", (-event_time).alias("earliness"))).alias("top"),
            F.sum(
                F.col("change")
                * (hour * _MICROS_PER_HOUR - event_time).cast("decimal(10)")
            ).alias("occupied"),
        )
    )
    active_before_bucket = F.sum("change").over(
        Window.partitionBy(*keys).orderBy("stretch")
    ) - F.col("change")
    return (
        buckets_df.withColumn("carried", active_before_bucket)
        .withColumn(
            "top",
            F.col("top").withField("level", F.col("top.level") + F.col("carried")),
        )
        .groupBy(*keys)
        .agg(
            from_epoch_micros(hour * _MICROS_PER_HOUR).alias("hour_start"),
            F.sum("begun").alias("active_trips"),
            F.max("top")["level"].alias("peak_trips"),
            from_epoch_micros(-F.max("top")["earliness"]).alias("peak_at"),
            (F.sum("occupied").cast("double") / _MICROS_PER_MINUTE).alias(
                "occupied_minutes"
            ),
        )
        .drop("hour")
    )
