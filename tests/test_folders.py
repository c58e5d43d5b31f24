from unittest.mock import Mock

import pytest

from formcheck.sources.folders import ensure_checkpoint_dir, new_run_folder


def fake_session(master, checkpoint_dir):
    """Return a mock SparkSession, since the real test session is local and can be set up only once."""
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_each_run_gets_unique_folder_under_checkpoint_dir():
    spark = fake_session("yarn", "hdfs:///shared/")
    first_dir = new_run_folder(spark, "intake")
    second_dir = new_run_folder(spark, "intake")
    assert first_dir != second_dir
    assert first_dir.startswith("hdfs:///shared/intake-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_spark = fake_session("local[2]", None)
    checkpoint_dir = ensure_checkpoint_dir(local_spark)
    local_spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(fake_session("yarn", None))
