"""Feed queries compared with their SQL statements in DuckDB at sf0.01."""

import pytest

from passcast.plans import feeds, feeds_sql

from helpers import assert_same_rows, rows_of, rows_of_duck

CASES = ["passes_flatten", "weather_flatten", "latest_responses", "response_dead_letters",
         "local_time_columns", "hour_bucket_join", "pass_weather_table"]


@pytest.mark.parametrize("name", CASES)
def test_feed_query_matches_its_sql(spark, duck, sf001, name):
    df = getattr(feeds, name)(spark, sf001)
    sql = getattr(feeds_sql, name.upper() + "_SQL")
    assert_same_rows(rows_of(df), rows_of_duck(duck, sql, df.columns))
