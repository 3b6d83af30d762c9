"""Tests for checkpoint directory setup and Spark action helpers."""

from unittest.mock import Mock

import pytest

from lodgelens import session


def make_fake_session(master, conf):
    """Return a mock SparkSession, since no cluster is available in tests."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    configured = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert session.ensure_checkpoint_dir(configured) == "hdfs:///shared"
    configured.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(make_fake_session("yarn", {}))


def test_cloned_session_inherits_conf_and_isolates_overrides(spark, as_if_large):
    clone = session.clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert clone.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (clone, spark)] == [
        "3",
        "8",
    ]


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(session.collect_small(spark.range(3), max_rows=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        session.collect_small(spark.range(4), max_rows=3)


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "caller")
    results = session.map_concurrently(
        spark, lambda number: (number, context.getLocalProperty("owner")), [2, 1]
    )
    assert results == [(2, "caller"), (1, "caller")]
