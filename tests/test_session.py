from __future__ import annotations

from unittest import mock

import pytest
from pyspark import SparkContext
from pyspark.sql.conf import RuntimeConfig

from tablefeed import session
from tablefeed.plans import materialize


def mock_checkpoint_dir(path):
    """Pretend that the session was started with this spark.checkpoint.dir, which cannot be changed later."""
    original_get = RuntimeConfig.get

    def patched_get(conf, name, *default):
        return (
            path
            if name == "spark.checkpoint.dir"
            else original_get(conf, name, *default)
        )

    return mock.patch.object(RuntimeConfig, "get", patched_get)


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with mock_checkpoint_dir(str(tmp_path)):
        materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_checkpoint_dir_is_optional_only_in_local_mode(spark):
    with mock_checkpoint_dir(None), mock.patch.object(
        SparkContext, "getCheckpointDir", return_value=None
    ):
        assert materialize(spark.range(3)).count() == 3
        with mock.patch.object(spark.sparkContext, "master", "yarn"):
            with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
                session.new_scratch_path(spark, "stage")


def test_default_settings_respect_user_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session.use_default_settings(spark, {configured_key: "3", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None
