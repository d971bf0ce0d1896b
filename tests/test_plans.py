"""Plan shape and invariance checks of the main queries."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from passcast.operators.flatten import passes_flatten
from passcast.operators.responses import valid_responses
from passcast.plans import feeds

from builders import GOLDEN_PASS, frame, pass_body, response
from helpers import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_an_equi_join_without_python(spark, sf001):
    plan = _plan(feeds.pass_weather_table(spark, sf001, run_date=dt.date(2026, 5, 11)))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "LessThanOrEqual(run_date,2026-05-11)" in plan and "EqualTo(run_date,2026-05-11)" in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(feeds.run_day_filter(spark, sf001, run_date=dt.date(2026, 5, 11)).select("response_id"))
    assert "ReadSchema: struct<response_id:bigint,run_date:date>" in plan or "struct<response_id:bigint,run_date:date>" in plan


def test_flagship_does_not_depend_on_the_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = rows_of(feeds.pass_weather_table(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        b = rows_of(feeds.pass_weather_table(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b and sum(a.values()) > 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4), min_size=1, max_size=6))
def test_flattened_rows_are_max_one_or_passes(spark, counts):
    rows = [response(i, pass_body([dict(GOLDEN_PASS, startUTC=GOLDEN_PASS["startUTC"] + j) for j in range(n)]))
            for i, n in enumerate(counts)]
    out = passes_flatten(valid_responses(frame(spark, rows), "passes"))
    assert out.count() == sum(max(1, n) for n in counts)
