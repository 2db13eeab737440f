from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from corater.scratch import materialize, scratch_scope, get_shared_folder
from corater.session import run_in_parallel


def make_fake_session(master, settings):
    """Return a mock SparkSession. The URLs used with it are placeholders."""
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs://store/shared/"})
        )
        == "hdfs://store/shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {}))


def test_local_session_sets_default_checkpoint_dir():
    session = make_fake_session("local[2]", {})
    checkpoint_dir = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    outer_path = create_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            create_scratch_file(),
            *run_in_parallel(spark, create_scratch_file, create_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert outer_path.exists() and not any(path.exists() for path in scoped_paths)
