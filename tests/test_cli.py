"""Tests for the command-line interface."""

import pytest

from meterhouse.cli import main
from meterhouse.queries.catalog import QUERIES

pytestmark = pytest.mark.usefixtures("spark")


def test_stages_run_individually_and_lake_is_queryable_with_sql(
    awkward_dir, lake, capsys
):
    input_args = ["--input", awkward_dir]
    lake_args = ["--lake", lake.root]
    for command in (
        ["ingest", *input_args],
        ["clean"],
        ["quarantine"],
        ["warehouse", *input_args],
        ["revise", *input_args],
        ["coordinates", *input_args],
        ["reports", "--taxi-types", "GREEN CAB"],
        ["withdraw", "yellow/2025-01"],
        ["stream", "quality", *input_args],
    ):
        assert main([*command, *lake_args]) == 0
    capsys.readouterr()

    assert (
        main(["sql", "SELECT concat('only ', selection) FROM kpi_overview", *lake_args])
        == 0
    )
    assert capsys.readouterr().out.count("only green") == 1
    assert main(["unused", *lake_args]) == 0
    assert lake.path("warehouse", "dim_time", "commit=1") in capsys.readouterr().out


def test_lists_all_queries_and_runs_query_by_name(awkward_dir, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert main(["query", "market_share", "--input", awkward_dir]) == 0
    assert "Yellow Cab" in capsys.readouterr().out


def test_rejects_unknown_taxi_type(lake, capsys):
    with pytest.raises(SystemExit):
        main(["reports", "--lake", lake.root, "--taxi-types", "Blue Cab"])
    assert "Blue Cab" in capsys.readouterr().err


def test_missing_upstream_stage_logs_hint_and_exits_nonzero(lake, caplog):
    assert main(["marts", "--lake", lake.root]) == 1
    assert "build the warehouse first" in caplog.text
