from types import SimpleNamespace

import pytest

from cohortspark.runtime import collect_bounded, map_concurrently, get_shared_folder


def make_stub_session(conf: dict) -> SimpleNamespace:
    """Create a SparkSession stub with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_checkpoint_dir_with_warehouse_fallback():
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    assert (
        get_shared_folder(
            make_stub_session(conf | {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert (
        get_shared_folder(make_stub_session(conf))
        == "hdfs:///warehouse/cohortspark-checkpoints"
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(10), 10, "rows")) == 10
    with pytest.raises(ValueError, match="at most 10 rows"):
        collect_bounded(spark.range(11), 10, "rows")


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])
