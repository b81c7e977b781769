"""Check every deterministic job against its reference SQL definition."""

import pkgutil
from importlib import import_module

import pytest

from cabstand import definitions, ml, plans, streaming
from tests.comparing import assert_matches_reference_sql, get_physical_plan

JOBS = {
    name: job
    for package in (plans, ml, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    for name, job in vars(import_module(module.name)).items()
}


@pytest.fixture
def plans_written(spark, monkeypatch):
    """Capture each write's physical plan, since many jobs return only a scan of their output."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write_spy(df):
        captured_plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return captured_plans


@pytest.mark.parametrize("name", definitions.names())
def test_job_matches_reference(spark, name, any_data, plans_written):
    result_df = JOBS[name](spark, any_data)
    plan_text = "\n".join([*plans_written, get_physical_plan(result_df)])
    assert_matches_reference_sql(result_df, name, any_data)
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan_text


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "conflicting_trip_ids",
        "feature_correlations",
        "longest_trips",
        "merge_trip_deliveries",
        "route_median_eta",
        "speed_percentiles_by_hour",
    ],
)
def test_job_matches_reference_without_broadcast_joins(spark, name, odd_data):
    assert_matches_reference_sql(JOBS[name](spark, odd_data), name, odd_data)
