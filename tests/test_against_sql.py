"""Every job expressible in plain SQL matches its reference query exactly and has a scalable plan."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from haulhouse.crosscheck import render_sql, has_sql_statement
from haulhouse.jobs import JOBS
from haulhouse.operators import skew
from tests.builders import write_tables
from tests.compare import assert_same_table, to_multiset, run_sql

# Each job's generated surrogate key, followed by any columns that scope its uniqueness.
GENERATED_IDS = {
    "load_labels": ["label_id", "kind"],
    "load_route": ["route_id"],
    "load_package_type": ["package_type_id"],
    "load_material": ["material_id"],
    "load_truck_model": ["model_id"],
    "load_truck": ["truck_id"],
    "load_workshop": ["workshop_id"],
    "load_task_material": ["task_material_id"],
    "load_trip": ["trip_id"],
    "load_trip_package": ["trip_package_id"],
    "load_work_order": ["order_id"],
    "load_order_task": ["order_task_id"],
    "upsert_trucks": ["truck_id"],
}

# Matches cross joins, Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Window .*\n.*Sort .*\n.*SinglePartition"
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(request, odd_tables, tmp_path_factory):
    if request.param == "sample":
        yield request.getfixturevalue("data_root") / "sf0.01"
    elif request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"))
    else:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "MIN_HOT_ROWS", 0)
            yield odd_tables


@pytest.fixture(scope="module")
def results(request, spark, tables, write_plans):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on tables this small."""

    def run_job(name: str):
        spark.sparkContext.setLocalProperty("haulhouse.testedJob", name)
        result_df = JOBS[name](spark, str(tables))
        return result_df, result_df.toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_statement(name)])
def test_job_matches_reference_sql(results, write_plans, tables, name, capsys):
    result_df, actual = results[name].result()
    if key_columns := GENERATED_IDS.get(name):
        assert actual[key_columns[0]].null_count == 0
        assert len(to_multiset(actual.select(key_columns))) == actual.num_rows
        actual = actual.drop_columns(key_columns[0])
    assert_same_table(actual, run_sql(tables, render_sql(name)))
    result_df.explain()
    plans = [
        capsys.readouterr().out,
        *(plan for job, plan in write_plans if job == name),
    ]
    assert not any(map(UNSCALABLE_PLAN_PATTERN.search, plans))
    assert len(plans) > 1 or not name.startswith(("load_", "fact_", "upsert_"))
