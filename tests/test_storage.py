"""Tests for scratch storage and folder operations."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from windlass.storage import Folder, materialize, scratch_scope, shared_folder, staged


def session_without_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in name for name in files
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_folder("yarn"))


def test_local_session_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_folder("local[2]")
    shared_folder(session)
    [checkpoint_dir] = tmp_path.iterdir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(str(checkpoint_dir))


def test_staged_data_is_cleaned_up_on_error(spark):
    def list_staged_dirs() -> list[Path]:
        return list(Path(shared_folder(spark)).glob("bulky-*"))

    with pytest.raises(ZeroDivisionError), staged(spark.range(3), "bulky") as staged_df:
        assert staged_df.count() == 3 and list_staged_dirs()
        raise ZeroDivisionError
    assert not list_staged_dirs()


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = materialize(spark.range(2), "scoped")
    with scratch_scope():
        assert materialize(spark.range(3), "scoped").count() == 3
    assert (
        len(list(Path(shared_folder(spark)).glob("scoped-*"))) == 1
        and outer_df.count() == 2
    )


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_folder_supports_local_and_hadoop_io(
    spark, tmp_path, monkeypatch, through_hadoop
):
    if through_hadoop:
        monkeypatch.setattr(Folder, "_mounted", None)
    folder = Folder(spark, f"file:{tmp_path}/a b%20é")
    assert folder.names() == folder.names("missing") == []
    folder.publish_text("first", "1")
    folder.write_text("inner/second", "2")
    folder.publish_bytes("inner/third", b"3")
    folder.write_text("first", "longer")
    assert folder.names() == ["first", "inner"] and folder.names("inner") == [
        "second",
        "third",
    ]
    assert [folder.read_text(name) for name in ("first", "inner/third")] == [
        "longer",
        "3",
    ]
