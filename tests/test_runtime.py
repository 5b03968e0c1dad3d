import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from farehouse.runtime import (
    checkpoint_dataframe,
    get_session,
    run_concurrently,
    create_scratch_folder,
    clone_session,
    get_shared_folder,
)


def create_stub_session(
    master: str, conf: dict[str, str]
) -> tuple[SimpleNamespace, list[str]]:
    """Return a stub session with no checkpoint directory and a log of setCheckpointDir calls."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = create_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_requires_configured_checkpoint_dir():
    session, checkpoint_dirs = create_stub_session("yarn", {})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    assert checkpoint_dirs == []


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session, checkpoint_dirs = create_stub_session("local[2]", {})
    assert (
        Path(get_shared_folder(session)).parent == tmp_path
        and len(checkpoint_dirs) == 1
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second and first.startswith(get_shared_folder(spark).rstrip("/"))


def test_checkpoint_writes_files_to_checkpoint_dir(spark):
    df = checkpoint_dataframe(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert df.count() == 3 and any(checkpoint_dir.rglob("part-*"))


def test_steps_run_concurrently_and_preserve_result_order_and_job_group(spark):
    barrier = threading.Barrier(2, timeout=30)

    def run_step(name: str) -> tuple[str, str]:
        barrier.wait()
        return name, spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark, [lambda: run_step("a"), lambda: run_step("b")]
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert results == [("a", "nightly"), ("b", "nightly")]


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    timezone_key = "spark.sql.session.timeZone"
    partitions_key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    clone = clone_session(
        clone_session(spark, {timezone_key: "Asia/Tokyo"}), {partitions_key: "3"}
    )
    assert clone.conf.getAll == {
        **original_conf,
        timezone_key: "Asia/Tokyo",
        partitions_key: "3",
    }
    assert clone.range(3).count() == 3
    assert spark.conf.getAll == get_session().conf.getAll == original_conf
