"""Tests for ingesting trip files and feed responses."""

import logging
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse import Inputs
from meterhouse.config import GREEN, YELLOW
from meterhouse.errors import MissingInputError, SchemaError
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.plans import ingestion, revisions
from meterhouse.queries import ingestion as queries
from meterhouse.sources import feeds, schemas
from tests.builders import (
    write_monthly_file,
    holiday_body,
    trip,
    weather_body,
    write_inputs,
    write_trips,
)
from tests.checks import (
    collect_by_key,
    crash_before_publishing,
    collect_records,
    data_file_mtimes,
)

DAY = ["2025-01-01"]


def make_responses_df(spark, *bodies):
    rows = [(index, 2025, 200, body) for index, body in enumerate(bodies)]
    return create_local_dataframe(spark, rows, schemas.to_ddl(schemas.FEED_RESPONSES))


def test_monthly_files_with_mixed_types_are_ingested_once_with_ten_columns(
    spark, tmp_path, lake
):
    write_monthly_file(tmp_path, YELLOW, "2025-01", [trip(), trip()])
    inputs = Inputs(spark, tmp_path)
    assert ingestion.land_trips(inputs, lake) == {"yellow": 2, "green": 0}
    initial_mtimes = data_file_mtimes(lake.root)

    write_monthly_file(tmp_path, YELLOW, "2025-01", [trip()] * 9)
    write_monthly_file(
        tmp_path,
        YELLOW,
        "2025-02",
        [trip(passenger_count=1.5)],
        count_type=pa.float64(),
    )
    write_monthly_file(
        tmp_path / "green", GREEN, "2025-01", [trip()], count_type=pa.int32()
    )
    assert ingestion.land_trips(inputs, lake) == {"yellow": 1, "green": 1}

    assert initial_mtimes.items() <= data_file_mtimes(lake.root).items()
    assert all(len(pq.read_schema(path)) == 10 for path in data_file_mtimes(lake.root))
    raw_rows = (
        lake.raw("yellow").read().select("file_month", "passenger_count").collect()
    )
    assert sorted(raw_rows) == [
        (date(2025, 1, 1), 1),
        (date(2025, 1, 1), 1),
        (date(2025, 2, 1), 1.5),
    ]


def test_all_input_files_are_ingested_in_one_commit(spark, tmp_path, lake):
    input_dir = tmp_path / "odd [name] 100%"
    table_path = input_dir / "yellow_trips.parquet"
    float_type = pa.float64()
    write_trips(table_path / "whole.parquet", YELLOW, [trip(passenger_count=1)])
    write_trips(
        table_path / "floating.parquet", YELLOW, [trip(passenger_count=1.5)], float_type
    )
    write_trips(
        table_path / "file_month=2025-04-01/a.parquet",
        YELLOW,
        [trip()],
        without=["file_month"],
    )
    write_monthly_file(input_dir, YELLOW, "2025-05", [trip(passenger_count=2)])
    write_monthly_file(input_dir, YELLOW, "2025-06", [trip(passenger_count=3)])
    write_monthly_file(
        input_dir / "yellow",
        YELLOW,
        "2025-11",
        [trip(passenger_count=3.5)],
        count_type=float_type,
    )

    assert ingestion.land_trips(Inputs(spark, input_dir), lake) == {
        "yellow": 6,
        "green": 0,
    }
    assert lake.raw("yellow").manifest().version == 1
    raw_df = (
        lake.raw("yellow").read().selectExpr("month(file_month)", "passenger_count")
    )
    assert sorted(raw_df.collect()) == [
        (3, 1),
        (3, 1.5),
        (4, 1),
        (5, 2),
        (6, 3),
        (11, 3.5),
    ]


def test_error_names_missing_column_or_directory(spark, tmp_path, lake):
    write_monthly_file(tmp_path, GREEN, "2025-01", [trip()], without=["tip_amount"])
    with pytest.raises(SchemaError, match="tip_amount"):
        ingestion.land_trips(Inputs(spark, tmp_path), lake)
    with pytest.raises(MissingInputError, match="nowhere"):
        Inputs(spark, tmp_path / "nowhere")


def test_trip_ingestion_is_atomic_and_retries_three_times(spark, tmp_path, lake):
    inputs = Inputs(spark, write_inputs(tmp_path, yellow=[trip()] * 3, green=None))
    with crash_before_publishing("raw/yellow", times=4), pytest.raises(OSError):
        ingestion.land_trips(inputs, lake)
    assert not lake.raw("yellow").exists()
    with crash_before_publishing("raw/yellow", times=3):
        assert ingestion.land_trips(inputs, lake)["yellow"] == 3
    assert lake.raw("yellow").read().count() == 3


def test_verify_landing_reports_ok_missing_and_unexpected_files(
    spark, tmp_path, caplog
):
    out_of_range_trip = trip(file_month=date(2024, 12, 20))
    input_dir = write_inputs(
        tmp_path, yellow=[trip(), trip(), out_of_range_trip], green=None
    )
    with caplog.at_level(logging.INFO, "meterhouse"):
        files = collect_by_key(queries.verify_landing(spark, input_dir), "file_name")

    def get_file_stats(name):
        return tuple(files[f"{name}.parquet"].values())[2:]

    expected_size = pytest.approx(0.005, abs=0.004)
    assert len(files) == 25
    assert get_file_stats("yellow_tripdata_2025-03") == ("ok", 2, 10, 2, expected_size)
    assert get_file_stats("yellow_tripdata_2024-12") == (
        "unexpected",
        1,
        10,
        2,
        expected_size,
    )
    assert get_file_stats("yellow_tripdata_2025-04") == ("missing", 0, None, 2, None)
    assert get_file_stats("green_tripdata_2025-03") == ("missing", 0, None, 0, None)
    assert "no green trip files" in caplog.text
    assert YELLOW.pickup_column in caplog.text


def test_weather_responses_require_valid_json_and_schema(spark):
    # The malformed response bodies are synthetic.
    valid_body = weather_body(DAY)
    expected = {
        valid_body: "usable",
        f"\n {valid_body}\r\n": "usable",
        weather_body([]): "usable",
        weather_body(DAY, weathercode=[3.0], precipitation_sum=[None]): "usable",
        valid_body[:-1]: "invalid_json",
        valid_body + " trailing": "invalid_json",
        f"{valid_body},{valid_body}": "invalid_json",
        valid_body.replace('"', "'"): "invalid_json",
        weather_body(DAY, float("nan")): "invalid_json",
        "": "invalid_json",
        None: "invalid_json",
        f"[{valid_body}]": "wrong_shape",
        '{"daily": {}}': "wrong_shape",
        weather_body(DAY, "10.5"): "wrong_shape",
        weather_body(DAY, True): "wrong_shape",
        weather_body(DAY, weathercode=[3.5]): "wrong_shape",
        weather_body(DAY, weathercode=[3, 3]): "wrong_shape",
        weather_body(DAY, weathercode=None): "wrong_shape",
    }
    validated_df = feeds.validate_weather_responses(make_responses_df(spark, *expected))
    assert dict(validated_df.select("body", "outcome").collect()) == expected


def test_holiday_responses_require_json_array_of_objects(spark):
    # The malformed response bodies are synthetic.
    expected = {
        "[]": "usable",
        '[{}, {"date": 5, "name": ["x"]}]': "usable",
        '{"date": "2025-01-01"}': "wrong_shape",
        "[{}, null]": "wrong_shape",
        "[[]]": "wrong_shape",
        "[{}": "invalid_json",
        "[{}]]": "invalid_json",
        "<html>": "invalid_json",
    }
    validated_df = feeds.validate_holiday_responses(make_responses_df(spark, *expected))
    assert dict(validated_df.select("body", "outcome").collect()) == expected


def test_feed_health_counts_attempts_by_outcome(spark, awkward_dir):
    health = sorted(
        tuple(row) for row in queries.feed_health(spark, awkward_dir).collect()
    )
    assert health[2:] == [
        ("holidays", 2025, 3, 2, 0, 0, 0, 1, False),
        ("weather", 2025, 4, 3, 0, 1, 0, 0, False),
        ("weather", 2026, 2, 0, 1, 0, 0, 1, True),
    ]


def test_ingested_weather_days_and_holiday_years_are_not_overwritten(spark, lake):
    def land_weather(days, temperature):
        response_df = make_responses_df(spark, weather_body(days, temperature))
        return ingestion.land_weather(feeds.parse_weather_days(response_df), lake)

    def land_holidays(*days):
        response_df = make_responses_df(spark, holiday_body(*days))
        return ingestion.land_holiday_lists(
            feeds.parse_holiday_lists(response_df), lake
        )

    assert (land_weather(DAY, 1.0), land_weather([*DAY, "2025-01-02"], 2.0)) == (1, 1)
    weather_df = lake.raw("weather").read().orderBy("weather_date")
    assert [day.temp_mean_c for day in weather_df.collect()] == [1.0, 2.0]
    assert (land_holidays(), land_holidays(*DAY)) == (0, 0)
    assert lake.raw("holidays").read().isEmpty()


def test_repeated_weather_upsert_leaves_measures_unchanged(spark, awkward_dir, lake):
    def snapshot_measures(weather_df):
        return repr(
            collect_records(weather_df.select(*schemas.WEATHER).orderBy("weather_date"))
        )

    expected = snapshot_measures(queries.upsert_weather(spark, awkward_dir, lake.root))
    inputs = Inputs(spark, awkward_dir)
    with crash_before_publishing("raw/weather"), pytest.raises(OSError):
        revisions.upsert_weather(inputs, lake)
    assert snapshot_measures(lake.raw("weather").read()) == expected
    assert snapshot_measures(revisions.upsert_weather(inputs, lake)) == expected
