"""Tests that cluster jobs need a shared checkpoint directory but no executor or session setup."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from barmill.session import preferring, get_checkpoint_dir
from barmill.similarity.sector_peers import shared_day_correlations


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    def make_session(conf):
        return SimpleNamespace(conf=conf, sparkContext=cluster_context)

    assert (
        get_checkpoint_dir(make_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session({}))


def test_preferred_config_is_temporary_and_does_not_override_session_value(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(InterruptedError), preferring(session, conf_key, 7):
        assert session.conf.get(conf_key) == "7"
        raise InterruptedError
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, 3)
    with preferring(session, conf_key, 7):
        assert session.conf.get(conf_key) == "3"
    assert session.conf.get(conf_key) == "3"


def test_worker_code_unpickles_without_importing_package():
    worker_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'barmill' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(shared_day_correlations),
        check=True,
    )
