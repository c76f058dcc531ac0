"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest

from meterhouse import Lake, Selection
from meterhouse.analytics import marts, reports, zones
from meterhouse.analytics.star import InputStarSchema, StoredStar
from meterhouse.functions.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_under_byte_limit,
    broadcast_if_under_row_limit,
)
from meterhouse.models.features import fare_features
from meterhouse.operators.fact import assign_row_ids
from meterhouse.plans.marts import build_marts
from meterhouse.queries.warehouse import build_warehouse
from meterhouse.sources.ledger import Ledger

SHUFFLE_PATTERN = re.compile(r"\) Exchange\b")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    lake = Lake(spark)
    build_warehouse(spark, awkward_dir, lake.root)
    return lake


@pytest.mark.parametrize("analysis", [*marts.MARTS, *reports.REPORTS])
def test_raw_trips_are_scanned_once_with_pushdown_and_pruning(
    spark, city_dir, plan_of, analysis
):
    plan = plan_of(analysis(InputStarSchema(spark, city_dir)))
    assert len(re.findall(r"ReadSchema: .*pep_pickup_datetime", plan)) == 2
    assert (
        len(re.findall(r"PushedFilters: .*LessThanOrEqual\(fare_amount,500", plan)) == 2
    )
    assert not re.search("vendorid|payment_type|Cartesian|NestedLoop|Python", plan)


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_fare_features_plan_has_no_shuffle(spark, city_dir, plan_of):
    assert not SHUFFLE_PATTERN.search(
        plan_of(fare_features(InputStarSchema(spark, city_dir)))
    )


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_assign_row_ids_shuffles_and_sorts_only_file_metadata(warehouse, plan_of):
    with_ids_df, _ = assign_row_ids([warehouse.cleaned_trips("yellow")], "trip_id")
    operator_inputs = re.findall(
        r"\) (?:Exchange|Sort|Window)\nInput \[\d+\]: (.*)", plan_of(with_ids_df)
    )
    assert operator_inputs
    assert all(
        "bucket" in columns and "position" not in columns for columns in operator_inputs
    )


@pytest.mark.parametrize(
    "analysis", [zones.borough_flows, zones.zone_balance, zones.zone_peak_hours]
)
def test_zone_analyses_avoid_windows_partitioned_by_taxi_type(
    spark, city_dir, plan_of, analysis
):
    assert "windowspecdefinition(taxi_type" not in plan_of(
        analysis(InputStarSchema(spark, city_dir))
    )


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize(("letters", "fits"), [(1_000, True), (1_000_000, False)])
def test_broadcast_depends_on_byte_size_not_row_count(spark, plan_of, letters, fits):
    right_df = spark.range(40).selectExpr(
        "id", f"array(struct(repeat(string(id), {letters}))) AS text"
    )
    assert (
        "Broadcast"
        in plan_of(spark.range(9).join(broadcast_if_under_byte_limit(right_df), "id"))
    ) == fits


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_broadcast_is_skipped_when_row_limit_may_be_exceeded(spark, plan_of):
    right_df = broadcast_if_under_row_limit(
        spark.range(5).repartition(2), MAX_BROADCAST_ROWS + 1
    )
    assert "Broadcast" not in plan_of(spark.range(9).join(right_df, "id"))


def test_partition_pruning_skips_loaded_files(warehouse, plan_of):
    is_new = Ledger().including([("yellow", date(2025, 1, 1))]).is_new()
    plan = plan_of(warehouse.cleaned_trips("yellow").filter(is_new))
    assert re.search(r"PartitionFilters: .*file_month.* >= 2025-02-01", plan)


def test_reports_prune_fact_partitions_and_use_summary_when_available(
    warehouse, plan_of
):
    def get_report_plan():
        return plan_of(
            reports.revenue_by_borough(StoredStar(warehouse), Selection.of("green"))
        )

    for partition_filter in (r"trip_year\S* = 2025", r"taxi_type\S* = green"):
        assert re.search(f"PartitionFilters: .*{partition_filter}", get_report_plan())
    build_marts(warehouse)
    assert "total_amount" not in get_report_plan()
