from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from cohortlens import runtime, storage


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = Mock(master=master)
    context.getCheckpointDir.return_value = None
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        storage.get_shared_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(make_stub_session("yarn", {}))


def test_scratch_folder_removes_only_its_own_dir_on_failure(spark):
    sibling_dir = storage.create_unique_dir(spark, "test")
    with pytest.raises(ZeroDivisionError), storage.scratch_folder(
        spark, "test"
    ) as scratch_dir:
        assert storage.materialize(spark.range(3), scratch_dir).count() == 3
        raise ZeroDivisionError
    assert not storage.exists(spark, scratch_dir)
    assert storage.exists(spark, sibling_dir)


def test_settings_are_restored(spark):
    with runtime.settings(
        spark, {"spark.sql.shuffle.partitions": "3", "cohortlens.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("cohortlens.test", None) is None


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0, lambda: 2)
