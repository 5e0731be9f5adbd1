"""Physical-plan properties that matter at scale."""

import pytest

from skyledger import jobs
from skyledger.operators import flatten
from skyledger.plans import loads
from skyledger.plans.store import WeatherStore
from skyledger.tables import read_table

NO_PAIRS = ["CartesianProduct", "NestedLoopJoin"]
PYTHON = ["ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "lookup_city", "new_facts_anti_join", "forecast_vs_observed", "coverage_gaps",
    "constraint_violations", "training_pairs", "top_hottest_cities_per_day",
])
def test_no_pairwise_joins(spark, sf01, name):
    plan = plan_of(getattr(jobs, name)(spark, sf01))
    assert not any(op in plan for op in NO_PAIRS), plan


@pytest.mark.parametrize("name", [
    "stage_current", "stage_history", "validate_documents", "lookup_city", "dedup_fact_keys",
    "hourly_city_means", "rolling_7day_temperature", "city_climate_summary", "forecast_vs_observed",
    "training_text", "daily_report", "coverage_gaps", "schema_drift_keys",
])
def test_stays_in_the_jvm(spark, sf01, name):
    plan = plan_of(getattr(jobs, name)(spark, sf01))
    assert not any(op in plan for op in PYTHON), plan


def test_scans_are_pruned_and_filtered(spark, sf01):
    plan = plan_of(jobs.hourly_city_means(spark, sf01))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,current)]" in plan
    assert "source" not in plan.split("ReadSchema:")[1].split("\n")[0]
    staged = plan_of(flatten.stage_current(read_table(spark, sf01, "current_docs")))
    read = staged.split("ReadSchema:")[1].split("\n")[0]
    assert "file_name" not in read and "city" not in read


def test_each_body_is_parsed_once(spark, sf01):
    """A series has three parts that are parsed once each: the body, its header and its elements."""
    current, series = (read_table(spark, sf01, f"{kind}_docs") for kind in ("current", "series"))
    for rows, parses in ((flatten.stage_current(current), 1), (flatten.stage_history(series), 3), (jobs.latest_forecast_asof(spark, sf01), 3)):
        assert rows._jdf.queryExecution().sparkPlan().toString().count("from_json(") == parses


def test_staging_quarantines_failing_documents(spark, sf01, tmp_path):
    store = WeatherStore(spark, str(tmp_path))
    loads.stage_current(store, read_table(spark, sf01, "current_docs"))
    loads.stage_history(store, read_table(spark, sf01, "series_docs"))
    history = read_table(spark, sf01, "series_docs").where("kind = 'init'").select("doc_id")
    failing = jobs.validate_documents(spark, sf01).where("reason <> 'empty_series'")
    failing = failing.where("source_table = 'current_docs'").union(failing.where("source_table = 'series_docs'").join(history, "doc_id", "left_semi").select(failing.columns))
    refused = store.read_quarantine().select("source_table", "doc_id", "reason").collect()
    assert refused and sorted(refused) == sorted(failing.select("source_table", "doc_id", "reason").collect())
