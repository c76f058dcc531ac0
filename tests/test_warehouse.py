"""Tests for star schema builds, incremental loads and failure recovery."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from meterhouse import Inputs, Lake
from meterhouse.analytics import marts
from meterhouse.analytics.star import InputStarSchema, StoredStar
from meterhouse.config import GREEN, YELLOW
from meterhouse.errors import MissingInputError
from meterhouse.operators.fact import FACT_COLUMNS
from meterhouse.plans import cleaning, end_to_end, revisions, warehouse
from meterhouse.plans.fact import append_to_fact
from meterhouse.plans.marts import DAILY_MART, build_marts
from meterhouse.queries import warehouse as queries
from meterhouse.sources.lake import FACT
from meterhouse.sources.zones import read_zones_or_fallback
from tests.builders import write_monthly_file, trip, write_inputs
from tests.checks import (
    assert_same_rows,
    collect_by_key,
    crash_before_publishing,
    run_reference_sql,
    select_columns,
    collect_records,
    data_file_mtimes,
)


@pytest.mark.parametrize("inputs", ["city_dir", "awkward_dir", "empty_dir"])
def test_fact_table_contains_all_cleaned_trips_with_consecutive_ids(
    spark, request, inputs
):
    input_dir = request.getfixturevalue(inputs)
    actual = collect_records(queries.fact_trips(spark, input_dir))
    expected = [
        {
            **row,
            "duration_minutes": float(row["duration_minutes"]),
            "payment_type": (
                None if row["payment_type"] is None else str(row["payment_type"])
            ),
        }
        for row in run_reference_sql("clean_trips", input_dir)
    ]
    assert sorted(row["trip_id"] for row in actual) == list(range(1, len(expected) + 1))
    assert_same_rows(
        select_columns(actual, *FACT_COLUMNS[1:]),
        select_columns(expected, *FACT_COLUMNS[1:]),
    )


def test_second_load_continues_id_sequence_after_crash(spark, awkward_dir, lake):
    cleaning.store_clean_trips(Inputs(spark, awkward_dir), lake)
    first_count = append_to_fact(lake, before=queries.LAST_QUARTER)
    first_load_rows = collect_records(lake.table(FACT).read())
    with crash_before_publishing(FACT), pytest.raises(OSError):
        append_to_fact(lake)
    second_count = append_to_fact(lake)

    assert append_to_fact(lake) == 0
    fact_df = lake.table(FACT).read().orderBy("trip_id")
    assert min(first_count, second_count) > 0
    assert first_count + second_count == len(
        run_reference_sql("clean_trips", awkward_dir)
    )
    load_numbers = [1] * first_count + [2] * second_count
    assert fact_df.select("trip_id", "load_no").collect() == list(
        enumerate(load_numbers, start=1)
    )
    assert_same_rows(collect_records(fact_df.filter("load_no = 1")), first_load_rows)


def test_late_trips_get_load_number_of_source_file(spark, tmp_path):
    late_trip = trip("2025-03-05", file_month=date(2025, 11, 1))
    fact_df = queries.append_fact_month(
        spark, write_inputs(tmp_path, green=[late_trip])
    )
    assert fact_df.select("trip_id", "load_no", "trip_date").collect() == [
        (1, 2, date(2025, 3, 5))
    ]


def test_warehouse_reports_table_metadata_and_join_match_counts(
    spark, awkward_dir, lake
):
    tables = collect_by_key(
        queries.build_warehouse(spark, awkward_dir, lake.root), "table_name"
    )
    row_counts = {
        row["dataset"]: row["row_count"]
        for row in run_reference_sql("run_end_to_end", awkward_dir)
    }
    validation = run_reference_sql("join_validation", awkward_dir)
    match_counts = {row["dimension"]: row["matched_rows"] for row in validation}
    assert len(tables) == 5
    for name, table in tables.items():
        assert (table["row_count"], table["matched_trips"]) == (
            row_counts[name],
            match_counts.get(name),
        )
        assert table["column_names"] == spark.table(name).columns
    lookup_path = Inputs(spark, awkward_dir).zone_lookup_path
    assert (
        collect_by_key(warehouse.build_warehouse(lake, lookup_path), "table_name")
        == tables
    )

    columns = warehouse.describe_warehouse(lake).collect()
    assert len(columns) == sum(len(table["column_names"]) for table in tables.values())
    assert ("dim_location", 2, "borough", "string", 7, 2) in columns


def test_warehouse_reports_all_missing_inputs_before_writing(spark, awkward_dir, lake):
    cleaning.store_clean_weather(Inputs(spark, awkward_dir), lake)
    with pytest.raises(MissingInputError, match="yellow, .*green, [^,]*holidays"):
        warehouse.build_warehouse(lake, "unused.csv")
    assert not data_file_mtimes(lake.path("warehouse"))


def test_csv_lookup_columns_are_read_by_position(spark, tmp_path):
    text = (
        'ID,Area,"Zone Name",kind\n1, Nörth ,"Mill, ""Old""",\n300,N/A,"two\nlines",x\n'
    )
    (tmp_path / "zone_lookup.csv").write_text(text, encoding="utf-8")
    assert sorted(queries.dim_location(spark, str(tmp_path)).collect()) == [
        (1, " Nörth ", 'Mill, "Old"', None),
        (300, "N/A", "two\nlines", "x"),
    ]


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("broken.parquet", "not Parquet"),
        ("narrow.csv", "id,name\n1,Docks\n"),
        ("bad_row.csv", "a,b,c,d\n1,x,y,z\nsecond,x,y,z\n"),
    ],
)
def test_unreadable_lookup_returns_fallback_zones(
    spark, tmp_path, caplog, name, content
):
    # The malformed files are synthetic test data.
    (tmp_path / name).write_text(content)
    zones = read_zones_or_fallback(spark, str(tmp_path / name)).collect()
    assert (len(zones), zones[6]) == (263, (7, "Unknown", "Zone 7", "Unknown"))
    assert "could not be read" in caplog.text


def test_valid_lookup_is_used_when_checkpointing_is_unavailable(
    spark, awkward_dir, monkeypatch
):
    def fail_checkpoint(*args, **kwargs):
        raise PySparkException("made-up outage of the shared folder")

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", fail_checkpoint)
    zones_df = read_zones_or_fallback(
        spark, Inputs(spark, awkward_dir).zone_lookup_path
    )
    assert zones_df.first().zone_name == "Docks"


def test_holiday_update_changes_only_flags_and_is_idempotent(spark, awkward_dir, lake):
    original_rows = collect_records(
        queries.dim_time(spark, awkward_dir, lake.root).drop("is_holiday")
    )
    inputs = Inputs(spark, awkward_dir)
    flag_changed = "was_holiday != is_holiday"
    assert (
        revisions.update_holiday_flags(inputs, lake).filter(flag_changed).count() == 2
    )
    assert (
        revisions.update_holiday_flags(inputs, lake).filter(flag_changed).count() == 0
    )
    assert_same_rows(
        collect_records(lake.table("dim_time").read().drop("is_holiday")), original_rows
    )


def test_rerun_recovers_from_crash_at_any_stage(spark, awkward_dir, lake):
    inputs = Inputs(spark, awkward_dir)
    for dataset, next_stage in [("raw/green", "clean"), ("clean/green", "warehouse")]:
        with crash_before_publishing(dataset), pytest.raises(OSError):
            end_to_end.run_end_to_end(inputs, lake)
        assert not data_file_mtimes(lake.path(next_stage))
    with crash_before_publishing("dim_time"), pytest.raises(OSError):
        end_to_end.run_end_to_end(inputs, lake)
    row_counts = collect_records(end_to_end.run_end_to_end(inputs, lake))
    assert_same_rows(row_counts, run_reference_sql("run_end_to_end", awkward_dir))


def test_incremental_load_appends_without_rewriting_existing_files(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", yellow=None, green=None)
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, tmp_path / "lake")
    write_monthly_file(
        input_dir, YELLOW, "2025-01", [trip("2025-01-05", passenger_count=3)]
    )
    write_monthly_file(input_dir, GREEN, "2025-01", [trip("2025-01-06")])
    end_to_end.run_end_to_end(inputs, lake)
    build_marts(lake)
    datasets = [lake.clean("yellow"), lake.table(FACT), lake.summary()]
    original_folders = [set(dataset.manifest().folders) for dataset in datasets]

    new_trips = [
        trip("2025-01-05"),
        trip("2025-02-01", passenger_count=None),
        trip(seconds=0),
    ]
    write_monthly_file(input_dir, YELLOW, "2025-02", new_trips)
    with crash_before_publishing(FACT), pytest.raises(OSError):
        end_to_end.run_increment(inputs, lake)
    end_to_end.run_increment(inputs, lake)

    fact_df = lake.table(FACT).read().orderBy("trip_id")
    assert [row.trip_id for row in fact_df.collect()] == [1, 2, 3, 4]
    assert fact_df.filter("trip_date = DATE'2025-02-01'").first().passenger_count == 3
    assert lake.table("dim_time").read().count() == 3
    input_star = InputStarSchema(spark, input_dir)
    daily_df = lake.mart(DAILY_MART).read().select(*marts.DAILY_COLUMNS)
    assert_same_rows(
        collect_records(daily_df), collect_records(marts.agg_revenue_daily(input_star))
    )

    assert StoredStar(lake).totals().groupBy().sum("trips").first()[0] == 4
    build_marts(lake)
    assert (
        spark.sql("SELECT sum(total_trips) FROM agg_heatmap_hour_day").first()[0] == 4
    )
    for dataset, folders in zip(datasets, original_folders, strict=True):
        assert folders < set(dataset.manifest().folders)


def test_backfill_plus_incremental_load_matches_full_load_row_counts(spark, city_dir):
    row_counts = collect_records(queries.run_increment(spark, city_dir))
    assert_same_rows(row_counts, run_reference_sql("run_end_to_end", city_dir))
