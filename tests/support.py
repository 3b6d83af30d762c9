"""Test helpers for building DataFrames, querying snapshots with DuckDB and comparing results."""

import math
import re
import uuid
from collections import Counter
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from lodgelens.operators.joins import MAX_BROADCAST_BYTES_OPTION
from lodgelens.session import create_small_dataframe

# Force large-data code paths on small inputs: many partitions, and salted joins with no broadcast.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_BROADCAST_BYTES_OPTION: "-1",
}


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    column_names = StructType.fromDDL(schema).names
    tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    return create_small_dataframe(
        spark, (dict(zip(column_names, row, strict=True)) for row in tuples), schema
    )


def evaluate_expression(spark, expression, data_type, values):
    """Evaluate ``expression`` for each value, supplied in a column named ``x``."""
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", values)
        .select(expression)
        .collect()
    ]


def query_duckdb(folder, sql):
    """Run a DuckDB query against a snapshot's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            table = connection.sql(f"FROM read_parquet('{files}', can_have_nan = true)")
            table.create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def close(expected, rel=1e-9):
    """Wrap ``pytest.approx`` with no absolute tolerance, so tiny p-values don't match trivially."""
    if isinstance(expected, list):
        return [None if item is None else close(item, rel) for item in expected]
    return pytest.approx(expected, rel=rel, abs=0)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def without_cross_joins_or_python(spark):
    """Assert that no query in the block uses a cross join, nested loop join or Python operator.

    Checkpoints and writes are checked too.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        newest_first = status_store.executionsList().reverseIterator()
        while newest_first.hasNext():
            yield newest_first.next()

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    yield
    operators = set()
    for execution in takewhile(
        lambda e: e.executionId() > baseline_id, iter_executions()
    ):
        operators.update(
            re.findall(r"^\(\d+\) (\w+)", execution.physicalPlanDescription(), re.M)
        )
    assert "Project" in operators
    assert (
        list(
            filter(
                re.compile("NestedLoop|Cartesian|Python|Pandas|Arrow").search, operators
            )
        )
        == []
    )


@contextmanager
def stage_totals(spark):
    """Sum input rows and shuffle write rows and bytes for the jobs run within the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session, skipped stages are evicted from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            totals["rows_read"] += stage.inputRecords()
            totals["rows_shuffled"] += stage.shuffleWriteRecords()
            totals["bytes_shuffled"] += stage.shuffleWriteBytes()


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, folder, sql):
    assert_same_tables(df.toArrow(), query_duckdb(folder, sql))


def assert_same_tables(actual, expected):
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and isinstance(a, bool) == isinstance(b, bool)
