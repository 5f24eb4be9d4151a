"""CLI tests, run in-process on the shared test SparkSession."""

from __future__ import annotations

import pytest

from haulhouse.cli import main
from haulhouse.plans.normalize.extracts import load_route
from haulhouse.plans.normalize.job import NORMALIZED
from haulhouse.plans.normalize.tables import ROUTE
from haulhouse.sources.layer import Layer
from tests.builders import make_trip_row, write_tables


@pytest.fixture
def haulhouse(spark, capsys):
    def run_cli(*args) -> tuple[int, str]:
        exit_code = main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_job_reads_catalog_tables_written_by_previous_job(
    haulhouse, odd_tables, tmp_path
):
    haulhouse(
        "run",
        "colocate_tables",
        "--data",
        odd_tables,
        "--warehouse",
        tmp_path,
        "--database",
        "cli",
    )
    exit_code, output = haulhouse(
        "run", "period_accounts", "--catalog", "cli", "--periods", "year = 2021"
    )
    assert exit_code == 0 and {
        line[1:5] for line in output.splitlines() if line.startswith("|")
    } == {"year", "2021"}
    exit_code, output = haulhouse("run", "trip_margin", "--merged", tmp_path)
    assert exit_code == 1 and "holds no trips table" in output


def test_strict_failure_exits_nonzero_and_appears_in_audit_log(haulhouse, tmp_path):
    input_dir = write_tables(tmp_path / "in", fleet_master=[make_trip_row(plate=None)])
    warehouse = tmp_path / "warehouse"
    exit_code, output = haulhouse(
        "run",
        "normalize_master",
        "--strict",
        "--data",
        input_dir,
        "--warehouse",
        warehouse,
    )
    assert exit_code == 1 and "Load truck failed: plate is missing" in output
    _, audit_output = haulhouse("audit", "--warehouse", warehouse)
    assert "Load truck failed" in audit_output and "truck_model" in audit_output
    assert haulhouse("verify", "--warehouse", warehouse)[0] == 0
    exit_code, output = haulhouse("run", "trip_margin", "--normalized", warehouse)
    assert exit_code == 1 and "no finished trip table" in output


@pytest.mark.parametrize("job", [["normalize_master_strict"]])
def test_strict_jobs_exit_nonzero_on_invalid_input(haulhouse, tmp_path, job):
    exit_code, output = haulhouse(
        "run",
        *job,
        "--data",
        write_tables(tmp_path, fleet_master=[make_trip_row(plate=None)]),
    )
    assert exit_code == 1 and "Load truck failed" in output


def test_verify_fails_on_constraint_violation(spark, haulhouse, tmp_path):
    load_route(
        spark, write_tables(tmp_path / "in", fleet_master=[make_trip_row()]), tmp_path
    )
    layer = Layer(spark, tmp_path, NORMALIZED)
    layer.replace(ROUTE, layer.read(ROUTE).union(layer.read(ROUTE)))
    exit_code, output = haulhouse("verify", "--warehouse", tmp_path)
    assert exit_code == 1 and "route: route_id is not unique (2 rows)" in output


@pytest.mark.parametrize("job", ["trip_margin", "stream_route_traffic"])
def test_missing_input_exits_nonzero(haulhouse, tmp_path, job):
    exit_code, output = haulhouse("run", job, "--data", tmp_path / "nowhere")
    assert exit_code == 1 and "nowhere/trips.parquet" in output


def test_rejects_unsupported_job_option(haulhouse, tmp_path):
    exit_code, output = haulhouse("run", "trip_margin", "--strict", "--data", tmp_path)
    assert exit_code == 1 and "strict" in output
