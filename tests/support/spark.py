"""Test helpers for evaluating expressions, overriding Spark config and injecting job failures."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    """Evaluate the expression over a column ``x`` of the given values, preserving input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"n int, x {data_type}"
    ).coalesce(1)
    return [result for _, result in sorted(df.select("n", expression).collect())]


def pick(df, *columns) -> list[tuple]:
    """Collect the selected columns as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(
    owner, method: str, *, call: int = 1, after: bool = False, when=lambda *args: True
):
    """Inject a failure just before or after the n-th matching method call and assert that the block raises it."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if not when(*args) or next(call_counter) != call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with mock.patch.object(owner, method, inject_failure):
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield
