"""Tests for resolving a job's output folder when none is specified."""

from types import SimpleNamespace

import pytest

from signalwatch.workspace import SHARED_FOLDER_SETTING, resolve_output_folder


def mock_cluster_session(**settings: str) -> SimpleNamespace:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_each_run_gets_unique_subfolder_of_shared_folder():
    spark = mock_cluster_session(**{SHARED_FOLDER_SETTING: "hdfs:///shared"})
    first_path = resolve_output_folder(spark)
    second_path = resolve_output_folder(spark)
    assert first_path.startswith("hdfs:///shared/")
    assert first_path != second_path


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        resolve_output_folder(mock_cluster_session())
