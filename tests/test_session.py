"""Where intermediate tables go: the session's checkpoint folder, or an error on a cluster."""

import os

import pyarrow.parquet as pq
import pytest

from estrela.session import checkpoint_dir


class FakeConf:
    def __init__(self, value):
        self.value = value

    def get(self, key):
        return self.value if key == "spark.checkpoint.dir" else None


class FakeContext:
    def __init__(self, master, configured=None, current=None):
        self.master = master
        self._conf = FakeConf(configured)
        self._current = current

    def getCheckpointDir(self):
        return self._current

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self._current = path


class FakeSession:
    def __init__(self, context, warehouse="/data/warehouse"):
        self.sparkContext = context
        self.conf = {"spark.sql.warehouse.dir": warehouse}


def test_uses_the_folder_already_set():
    ctx = FakeContext("yarn", current="hdfs:///shared/ckpt")
    assert checkpoint_dir(FakeSession(ctx)) == "hdfs:///shared/ckpt"


def test_uses_the_configured_folder():
    ctx = FakeContext("yarn", configured="hdfs:///shared/ckpt")
    assert checkpoint_dir(FakeSession(ctx)) == "hdfs:///shared/ckpt"


def test_a_cluster_without_a_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(FakeSession(FakeContext("yarn")))


def test_a_local_session_uses_its_warehouse_directory():
    assert checkpoint_dir(FakeSession(FakeContext("local[4]"))) == "/data/warehouse/_intermediate"
