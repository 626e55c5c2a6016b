"""Tests for the CLI and the Spark session utilities it uses."""

from types import SimpleNamespace

import pytest

from plumecast import runtime


def make_fake_cluster_session(conf):
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_default_output_dir_on_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.resolve_output_dir(make_fake_cluster_session({}), None)
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.resolve_output_dir(configured_session, None).startswith(
        "hdfs:///shared/plumecast-"
    )
