"""Tests for the shared directory, checkpointing and concurrent step execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from coinstrata import session


def session_without_shared_folder(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_checkpoints_and_work_dirs_use_configured_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = session.checkpoint(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(session.new_work_dir(spark)).parent == shared_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(session_without_shared_folder(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = session_without_shared_folder("local[2]")
    shared_dir = session.get_shared_dir(spark)
    assert Path(shared_dir).parent == tmp_path
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_run_concurrently_raises_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
