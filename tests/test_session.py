"""Where jobs keep checkpoints: the session's setting, a temporary folder only locally."""

from __future__ import annotations

import pytest

from panelkit.session import ensure_checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """Stands in for a session: only the calls the checkpoint helper makes."""

    def __init__(self, master, conf=()):
        self.sparkContext = _Context(master)
        self.conf = _Conf(conf)


def test_configured_folder_is_used_as_is():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://shared/checkpoints"})
    assert ensure_checkpoint_dir(session) == "hdfs://shared/checkpoints"


def test_cluster_session_without_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_Session("yarn"))


def test_local_session_without_folder_gets_a_temporary_one():
    session = _Session("local[2]")
    folder = ensure_checkpoint_dir(session)
    assert folder and session.conf.get("spark.checkpoint.dir") == folder
