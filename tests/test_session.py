"""Where jobs write: the configured shared folder, or a local temporary one."""

import os

import pytest

from voltledger.session import work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master, self.applicationId, self.checkpoint = master, f"app-{master}", None

    def getConf(self):
        return _Conf({})

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in for a session: only what the work folder needs."""

    def __init__(self, values, master):
        self.conf, self.sparkContext = _Conf(values), _Context(master)


def test_configured_folder_is_used():
    assert work_root(_Session({"spark.checkpoint.dir": "s3a://shared/ckpt/"}, "yarn")) == "s3a://shared/ckpt/voltledger"


def test_local_session_without_a_folder_gets_its_own():
    session = _Session({}, "local[2]")
    root = work_root(session)
    assert root == work_root(session) and os.path.isdir(os.path.dirname(root))
    assert session.sparkContext.checkpoint.startswith(os.path.dirname(root))


def test_cluster_without_a_folder_is_an_error():
    with pytest.raises(RuntimeError):
        work_root(_Session({}, "yarn"))
