"""Parse stored weather and holiday feed responses into rows.

A response is usable only if it has HTTP status 200 and its body is valid JSON with the expected
structure. Any other response produces no rows, because a partially parsed response would be
ingested as if it were complete.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions import json
from meterhouse.functions.calendar import parse_iso_date
from meterhouse.functions.frames import union_all
from meterhouse.sources.schemas import WEATHER_MEASURES

OUTCOMES = ("usable", "timeout", "http_error", "invalid_json", "wrong_shape")

# Maps each column to its source array in the "daily" object of a weather response.
WEATHER_ARRAYS = {
    "day": "time",
    "temp_mean_c": "temperature_2m_mean",
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "precipitation_mm": "precipitation_sum",
    "weathercode": "weathercode",
}


def validate_weather_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and its six daily arrays, which must have equal lengths."""
    array_columns = {
        column: json.elements("document", f"$.daily.{json_field}")
        for column, json_field in WEATHER_ARRAYS.items()
    }
    shape_checks = [
        F.col("day").isNotNull(),
        *(F.size(column) == F.size("day") for column in WEATHER_MEASURES),
        *(F.forall(column, json.is_number_or_null) for column in WEATHER_MEASURES),
        F.forall(
            "weathercode", lambda x: x.try_cast("double").eqNullSafe(x.try_cast("int"))
        ),
    ]
    return (
        responses_df.withColumn("document", json.parse_json_document("body"))
        .withColumns(array_columns)
        .withColumn("outcome", _classify_response(reduce(operator.and_, shape_checks)))
    )


def parse_weather_days(responses_df: DataFrame, latest: bool = False) -> DataFrame:
    """Return one weather record per day, with its source ``response_id``.

    Deduplicate by keeping each day's earliest record, or its most recent if ``latest`` is true.
    """
    daily_df = validate_weather_responses(responses_df).select(
        "response_id",
        F.posexplode(_if_usable(F.arrays_zip(*WEATHER_ARRAYS))).alias(
            "position", "report"
        ),
    )
    measures = [
        F.col("report")[name].cast(data_type).alias(name)
        for name, data_type in WEATHER_MEASURES.items()
    ]
    agg_func = F.max_by if latest else F.min_by
    selected_record = agg_func(
        F.struct(*measures, "response_id"), F.struct("response_id", "position")
    )
    return (
        daily_df.groupBy(
            _parse_date_as_timestamp(F.col("report.day").try_cast("string")).alias(
                "weather_date"
            )
        )
        .agg(selected_record.alias("winner"))
        .filter("weather_date IS NOT NULL")
        .select("weather_date", "winner.*")
    )


def validate_holiday_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and its ``entries``, which must all be JSON objects."""
    return (
        responses_df.withColumn("document", json.parse_json_document("body"))
        .withColumn("entries", json.elements("document"))
        .withColumn("outcome", _classify_response(F.forall("entries", json.is_object)))
    )


def parse_holiday_lists(responses_df: DataFrame, latest: bool = False) -> DataFrame:
    """Return a possibly empty ``holidays`` array for each ``holiday_year`` with a usable response.

    Keep each year's earliest usable response, or its most recent if ``latest`` is true.
    """

    def parse_holiday(entry: Column) -> Column:
        return F.struct(
            _parse_date_as_timestamp(
                F.try_variant_get(entry, "$.date", "string")
            ).alias("holiday_date"),
            F.try_variant_get(entry, "$.name", "string").alias("holiday_name"),
        )

    holidays = F.filter(
        F.transform("entries", parse_holiday), lambda x: x.holiday_date.isNotNull()
    )
    agg_func = F.max_by if latest else F.min_by
    return (
        validate_holiday_responses(responses_df)
        .withColumns(
            {"holidays": holidays, "usable_id": _if_usable(F.col("response_id"))}
        )
        .groupBy(F.col("request_year").alias("holiday_year"))
        .agg(agg_func("holidays", "usable_id").alias("holidays"))
        .filter("holidays IS NOT NULL")
    )


def explode_holiday_lists(holiday_lists_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_holiday_lists` output into one row per holiday, keeping duplicates."""
    return holiday_lists_df.select(F.inline("holidays"), "holiday_year")


def feed_health(
    weather_responses_df: DataFrame, holiday_responses_df: DataFrame
) -> DataFrame:
    """Count request attempts by outcome for each feed and requested year."""
    validated_by_feed = {
        "weather": validate_weather_responses(weather_responses_df),
        "holidays": validate_holiday_responses(holiday_responses_df),
    }
    attempts_df = union_all(
        responses_df.select(F.lit(feed).alias("feed"), "request_year", "outcome")
        for feed, responses_df in validated_by_feed.items()
    )
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return (
        attempts_df.groupBy("feed", "request_year")
        .agg(F.count("*").alias("attempts"), *outcome_counts)
        .withColumn("needs_refetch", F.col("usable") == 0)
    )


def _classify_response(has_expected_shape: Column) -> Column:
    return (
        F.when(F.isnull("http_status"), "timeout")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.isnull("document"), "invalid_json")
        .when(has_expected_shape, "usable")
        .otherwise("wrong_shape")
    )


def _if_usable(value: Column) -> Column:
    # Avoid a filter: predicate pushdown would re-parse the JSON for every array it checks.
    return F.when(F.col("outcome") == "usable", value)


def _parse_date_as_timestamp(date_str: Column) -> Column:
    return parse_iso_date(date_str).cast("timestamp_ntz")
