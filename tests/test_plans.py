"""Plan shape: column pruning, pushed filters, shuffle counts and where Python runs."""

import re

from helpers import data_dir
from wicketline.plans import analytics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan):
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_match_state_shuffles_twice_without_python(spark):
    plan = _plan(analytics.match_analytics(spark, data_dir("sf0.01")))
    # One shuffle to collapse repeated landings, one to combine partial per-match states.
    assert _exchanges(plan) == 2
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<file_name:string,landed_at:timestamp,line:string>" in plan
