"""Tests that intermediate tables are written to the session's configured shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starledger.folders import Location
from starledger.scratch import materialize, passing_folder, create_scratch_folder


def make_stub_session(spark, master: str, settings: dict):
    """Return a stub of ``spark`` with the given master and settings."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=settings, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_folders_are_created_under_checkpoint_dir(spark, tmp_path):
    cluster_session = make_stub_session(
        spark, "yarn", {"spark.checkpoint.dir": str(tmp_path)}
    )
    first, second = (
        Path(create_scratch_folder(cluster_session, "work")) for _ in range(2)
    )
    assert first != second and first.parent == tmp_path and first.is_dir()


def test_cluster_session_does_not_fall_back_to_local_folder(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_stub_session(spark, "yarn", {}), "work")


def test_materialize_returns_rows_and_metrics(spark):
    materialized = materialize(spark.range(5), "numbers", total=F.sum("id"))
    assert (
        materialized.row_count,
        materialized.measures["total"],
        materialized.rows.count(),
    ) == (5, 10, 5)
    materialized.discard()
    assert not materialized.folder.exists()


def test_temporary_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), passing_folder(spark, "work") as folder:
        assert Location(spark, folder).exists()
        raise ZeroDivisionError
    assert not Location(spark, folder).exists()
