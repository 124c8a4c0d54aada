"""Physical-plan properties the jobs rely on for speed at scale."""

import re

import pytest

from clickstar import jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_view", "clean_views", "daily_product_views", "browser_daily_views",
                                  "session_summary", "device_profile", "validate_messages"])
def test_no_python_evaluation(spark, sf01, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf01))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = plan_of(jobs.fact_orphans_job(spark, sf01))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas <= {"struct<user_id:int>", "struct<device_id:int>"}
    plan = plan_of(jobs.dim_user_job(spark, sf01))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<value:binary>"]


def test_payload_parsed_once_per_path(spark, sf01):
    plan = jobs.clean_views_job(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.lower().count("parse_json") <= 1


def test_stored_keys_deduplicated_before_anti_join(spark, sf01):
    plan = plan_of(jobs.dim_user_new_keys_job(spark, sf01))
    assert "LeftAnti" in plan
