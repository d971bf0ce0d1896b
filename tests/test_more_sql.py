"""Location list, message, key, alarm-state and JSON type queries compared with
their SQL statements in DuckDB at sf0.01."""

import pytest

from passcast.plans import feeds, logs, more_sql, queue, reports

from helpers import assert_same_rows, rows_of, rows_of_duck

CASES = [(queue, "coordinate_cast"), (queue, "city_list_validation"), (queue, "location_message_decode"),
         (queue, "message_dead_letters"), (feeds, "landing_key"), (feeds, "run_day_filter"),
         (logs, "alarm_state_changes"), (reports, "coverage_set_diff"), (reports, "json_type_drift")]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, duck, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    assert_same_rows(rows_of(df), rows_of_duck(duck, getattr(more_sql, name.upper() + "_SQL"), df.columns))
