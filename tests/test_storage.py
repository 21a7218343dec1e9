"""Tests for scratch directories and table storage."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tillstream.session import session_settings
from tillstream.storage import (
    SHARED_DIR_SETTING,
    save_table,
    create_scratch_dir,
    shared_dir,
    materialize_to_parquet,
)


def override_shared_dir(spark, path):
    """Temporarily override the shared directory. It is normally set at launch, so this needs a legacy Spark flag."""
    return session_settings(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            SHARED_DIR_SETTING: path,
        },
    )


def test_intermediate_tables_are_written_to_configured_shared_dir(spark, tmp_path):
    with override_shared_dir(spark, tmp_path.as_uri()):
        staged_df = materialize_to_parquet(spark.range(3))
        assert create_scratch_dir(spark) != create_scratch_dir(spark)

    assert staged_df.count() == 3
    assert all(path.startswith(tmp_path.as_uri()) for path in staged_df.inputFiles())


def test_missing_shared_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)

    with override_shared_dir(spark, ""), pytest.raises(
        RuntimeError, match=SHARED_DIR_SETTING
    ):
        shared_dir(spark)


def test_save_table_does_not_overwrite_existing_data(spark, tmp_path):
    Path(tmp_path, "keep.txt").write_text("keep")

    with pytest.raises(AnalysisException):
        save_table(spark.range(1), str(tmp_path))
    assert Path(tmp_path, "keep.txt").exists()
