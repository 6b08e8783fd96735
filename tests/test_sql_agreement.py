"""Compare query results with their brute-force SQL reference implementations."""

import pytest

from swimshed.cli import QUERIES
from swimshed.queries.statements import list_statement_names
from tests import shapes
from tests.support import assert_same_table


@pytest.fixture(autouse=True)
def no_nested_loops(spark, monkeypatch):
    """Fail if a Parquet write or `toArrow` call uses a Cartesian product, nested loop join or non-Arrow Python UDF."""

    def patch_action(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def check_plan_and_run(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().sparkPlan().toString()
            assert (
                "CartesianProduct" not in plan
                and "NestedLoopJoin" not in plan
                and "BatchEvalPython" not in plan
            )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, check_plan_and_run)

    patch_action(type(spark.range(1).write), "parquet", lambda writer: writer._df)
    patch_action(type(spark.range(1)), "toArrow", lambda df: df)


@pytest.mark.parametrize("name", sorted(list_statement_names() & set(QUERIES)))
def test_query_matches_reference_sql(spark, data_dir, sql, name):
    expected = sql(f"FROM ${name}")
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, data_dir).toArrow(), expected)
