from types import SimpleNamespace

import pytest

from eventlens.session import get_shared_dir


def session_stub(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_get_shared_dir_uses_configured_checkpoint_dir():
    spark = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(spark) == "hdfs:///shared"


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_stub("yarn", {}))
