"""Physical plans stay on the JVM and never pair rows blindly."""

import os

import pytest

from shelfwise import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(autouse=True)
def whole_plans(monkeypatch):
    """Leave extracts unwritten, so that a job's plan shows how they are made."""
    monkeypatch.setattr(jobs, "_stored", lambda extract, name: extract)


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["sales_extract", "stock_extract", "best_supplier", "forecast_all_methods", "fit_packs",
     "replenishment_plan", "forecast_backtest", "sales_csv_load", "purchases_csv_load"],
)
def test_no_python_and_no_pairing(spark, data_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001"))
    text = _plan_text(df)
    assert not any(node in text for node in PYTHON_NODES), text
    assert not any(node in text for node in PAIRING_NODES), text


def test_filters_reach_the_scan(spark, data_dir):
    df = jobs.stock_extract_job(spark, os.path.join(data_dir, "sf0.001"))
    text = _plan_text(df)
    assert "PushedFilters" in text and "warehouse_id" in text


def test_void_invoices_are_left_out_by_the_scan(spark, data_dir):
    text = _plan_text(jobs.sales_extract_job(spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(voided,0)" in text
