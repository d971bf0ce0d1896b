"""Daily checks and reports compared with their SQL statements in DuckDB at sf0.01."""

import pytest

from passcast.plans import checks, checks_sql, reports, reports_sql

from passcast.sources.tables import InputTables

from helpers import assert_same_rows, rows_of, rows_of_duck

CASES = [(checks, checks_sql, n) for n in [
    "location_coverage_check", "passes_duplicate_check", "weather_duplicate_check", "final_duplicate_check",
    "passes_null_check", "weather_null_check"]] + [(reports, reports_sql, n) for n in [
        "fetch_health_daily", "pass_count_consistency", "weather_condition_gaps", "coordinate_drift",
        "repeated_pass_fetches", "forecast_horizon_coverage", "forecast_revision_drift",
        "condition_at_pass_summary", "best_pass_per_location", "pass_visibility_local_hour",
        "pass_outlook", "period_pass_report", "location_run_trace"]]


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_matches_sql(spark, duck, sf001, module, sql_module, name):
    df = getattr(module, name)(spark, sf001)
    assert_same_rows(rows_of(df), rows_of_duck(duck, getattr(sql_module, name.upper() + "_SQL"), df.columns))


def test_column_profile_of_every_table_and_day(spark, sf001):
    found = reports.column_profile_daily(spark, sf001).collect()
    passes, weather, final = (rows.toPandas() for rows in reports._all_table_rows(InputTables(spark, sf001)))
    tables = {"passes": passes, "weather": weather, "final": final}
    assert len({(r["table_name"], r["run_date"], r["column_name"]) for r in found}) == len(found) > 500
    for r in found:
        rows = tables[r["table_name"]]
        own = rows.loc[rows["run_date"] == r["run_date"], r["column_name"]]
        if r["column_name"] in ("rain", "snow"):
            own = own.map(lambda v: None if v is None else v[0]).astype(float)
        numbers = own.dropna() if own.dtype != object else own.dropna()[:0]
        want = (len(own), own.isna().sum(), own.nunique(), *((numbers.min(), numbers.max()) if len(numbers) else (None, None)))
        assert tuple(r)[3:] == want, r
