"""Intermediate results are written to the shared checkpoint directory, and cleanup leaves unrelated files intact."""

import threading

import pytest

from sellthrough.workspace import run_concurrently, materialize, short_lived_results
from tests.support import data_file_mtimes


@pytest.fixture
def session(spark, tmp_path):
    """Return a Spark session that uses the test's temporary directory as its checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_cleanup_removes_only_short_lived_results(session, tmp_path):
    (tmp_path / "part-of-another-job").touch()
    retained_df = materialize(session.range(3))
    mtimes_before = data_file_mtimes(tmp_path)
    with short_lived_results(session):
        (temp_df,) = run_concurrently(session, lambda: materialize(session.range(5)))
        assert (
            temp_df.count() == 5
            and len(data_file_mtimes(tmp_path)) > len(mtimes_before) > 1
        )
    assert data_file_mtimes(tmp_path) == mtimes_before and retained_df.count() == 3


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = threading.Event()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.wait(0.3) or finished.set()
        )
    assert finished.is_set()
