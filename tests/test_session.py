import threading
from types import SimpleNamespace

import pytest

from tallyhouse.session import run_concurrently, new_shared_path


def make_stub_session(conf):
    """Return a stub SparkSession with only the attributes needed to resolve the checkpoint directory."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_shared_path(session, "stage")
    second = new_shared_path(session, "stage")
    assert first != second and first.startswith("hdfs:///shared/tallyhouse/stage_")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    failed, finished = threading.Event(), []

    def fail():
        failed.set()
        raise OSError("broken")

    with pytest.raises(OSError, match="broken"):
        run_concurrently(spark, fail, lambda: finished.append(failed.wait(10)))
    assert finished == [True]
