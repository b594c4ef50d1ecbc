"""Every plan that has answer SQL returns what the SQL returns."""

import inspect

import pytest

from commitlens.plans import analysis, lookup, pages, raw, records, roundtrip, views
from commitlens.plans import sql as answer_sql
from tests.compare import assert_same

MODULES = [analysis, records, pages, raw, views, roundtrip, lookup]


def plan_for(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and inspect.isfunction(fn) and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", answer_sql.names())
def test_plan_matches_answer_sql(spark, sf001, name):
    df = plan_for(name)(spark, sf001)
    assert_same(df, sf001, answer_sql.load(name))


@pytest.mark.parametrize("name", answer_sql.names())
def test_plan_matches_answer_sql_on_odd_rows(spark, odd, name):
    df = plan_for(name)(spark, odd)
    assert_same(df, odd, answer_sql.load(name))
