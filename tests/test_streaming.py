"""Tests that streams match batch results regardless of arrival order, batch size or restarts."""

import os
import random
import time

import pyarrow as pa
import pytest

from meterhouse import Inputs
from meterhouse.config import FLEETS, GREEN, YELLOW
from meterhouse.errors import SchemaError
from meterhouse.streaming import trips
from meterhouse.streaming.sources import Pace
from tests import awkward
from tests.builders import write_monthly_file, trip, write_inputs, write_trips
from tests.checks import run_reference_sql

JOBS = {
    "stream_trip_landing": trips.land_trips,
    "stream_clean_trips": trips.clean_trips,
    "stream_revenue_daily": trips.revenue_daily,
    "stream_zone_hourly_demand": trips.zone_hourly_demand,
    "stream_quality_monitor": trips.quality_monitor,
}
NUM_PARTS = 3


@pytest.fixture
def inputs(spark, tmp_path):
    """Create an input folder with every table except the trip data."""
    tables = {**awkward.EDGE_CASE_TABLES, "yellow": None, "green": None}
    return Inputs(spark, write_inputs(tmp_path / "in", **tables))


def write_input_files(inputs, *parts, days_old=0):
    for fleet in FLEETS:
        rows = awkward.EDGE_CASE_TABLES[fleet.taxi_type]
        shuffled = random.Random(5).sample(rows, len(rows))
        for part in parts:
            path = inputs.folder / f"{fleet.taxi_type}_trips.parquet/{part}.parquet"
            write_trips(path, fleet, shuffled[part::NUM_PARTS])
            os.utime(path, (time.time() - days_old * 86_400,) * 2)


def simulate_crash_before_commit(tmp_path):
    """Delete checkpoint commit markers to simulate a crash just after the first batch is written."""
    commit_markers = list(tmp_path.rglob("_checkpoint/commits/*0*"))
    assert commit_markers
    for marker in commit_markers:
        marker.unlink()


def test_rejected_trips_are_quarantined_with_rule_number(inputs, lake, awkward_dir):
    write_input_files(inputs, *range(NUM_PARTS))
    trips.clean_trips(inputs, lake).finish()
    quarantine_df = lake.streamed("rejected_trips").read()
    expected_rules = [
        row["stream_rule_no"]
        for row in run_reference_sql("classified_trips", awkward_dir)
    ]
    assert sorted(
        row[0] for row in quarantine_df.select("rule_no").collect()
    ) == sorted(filter(None, expected_rules))


def test_running_stream_ingests_new_monthly_files(inputs, lake):
    stream = trips.land_trips(inputs, lake, Pace(interval="100 milliseconds"))
    try:
        for fleet, month in ((YELLOW, "2025-02"), (GREEN, "2025-01")):
            write_monthly_file(inputs.folder.path, fleet, month, [trip()])
            stream.query.processAllAvailable()
    finally:
        stream.stop()
    landed_df = stream.read().selectExpr(
        "taxi_type", "string(file_month)", "passenger_count"
    )
    assert sorted(landed_df.collect()) == [
        ("green", "2025-01-01", 1),
        ("yellow", "2025-02-01", 1),
    ]


def test_stream_raises_schema_error_on_missing_column(inputs, lake):
    write_monthly_file(
        inputs.folder.path, YELLOW, "2025-01", [trip()], without=["fare_amount"]
    )
    with pytest.raises(SchemaError, match="fare_amount"):
        trips.clean_trips(inputs, lake)


@pytest.mark.parametrize("max_files", [None, 1])
def test_stream_reads_integer_and_float_counts_from_all_input_paths(
    inputs, lake, max_files
):
    float_kwargs = {"trips": [trip(passenger_count=2.5)], "count_type": pa.float64()}
    write_trips(inputs.folder / "yellow_trips.parquet", YELLOW, [trip()])
    write_monthly_file(inputs.folder.path, YELLOW, "2025-01", [trip(passenger_count=3)])
    write_monthly_file(inputs.folder.path, YELLOW, "2025-02", **float_kwargs)
    write_monthly_file(inputs.folder / "yellow", YELLOW, "2025-10", **float_kwargs)
    landed_df = trips.land_trips(
        inputs, lake, Pace(max_files_per_batch=max_files)
    ).finish()
    actual = landed_df.selectExpr("month(file_month)", "passenger_count").collect()
    assert sorted(actual) == [(1, 3), (2, 2.5), (3, 1), (10, 2.5)]


def test_late_arriving_file_updates_drift_for_next_month(inputs, lake):
    def collect_drift():
        drift_df = (
            trips.start_delivery_drift_stream(inputs, lake)
            .finish()
            .filter("field = 'passenger_count'")
        )
        columns = [
            "month(file_month)",
            "missing_rows",
            "month(previous_month)",
            "drift",
        ]
        return sorted(drift_df.selectExpr(*columns).collect())

    def make_trips(*passenger_counts):
        return [trip("2025-02-03", passenger_count=count) for count in passenger_counts]

    write_monthly_file(inputs.folder.path, YELLOW, "2025-01", make_trips(0, 2, 2, None))
    write_monthly_file(inputs.folder.path, YELLOW, "2025-03", make_trips(2, 3))
    assert collect_drift() == [(1, 1, None, None), (3, 0, 1, 0.5)]
    late_trips = make_trips(-0.0, 2.5, float("nan"), float("inf"))
    write_monthly_file(
        inputs.folder.path, YELLOW, "2025-02", late_trips, count_type=pa.float64()
    )
    os.utime(inputs.folder / "yellow_tripdata_2025-02.parquet", (0, 0))
    assert collect_drift() == [(1, 1, None, None), (2, 2, 1, 0.5), (3, 0, 2, 1.0)]
