"""Where jobs write: the work-folder setting, else the checkpoint folder, else
the table warehouse; never a default local folder."""

from __future__ import annotations

import pytest

from clickstats.session import shared_root


class _Conf:
    def __init__(self, values: dict):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, checkpoint):
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint


class _Session:
    """A stand-in exposing only the settings shared_root reads."""

    def __init__(self, values: dict, checkpoint=None):
        self.conf = _Conf(values)
        self.sparkContext = _Context(checkpoint)


def test_work_dir_setting_wins():
    s = _Session({"clickstats.workDir": "hdfs:///w/", "spark.checkpoint.dir": "hdfs:///c"})
    assert shared_root(s) == "hdfs:///w"


def test_checkpoint_setting_then_context():
    assert shared_root(_Session({"spark.checkpoint.dir": "s3a://b/c"})) == "s3a://b/c"
    assert shared_root(_Session({}, checkpoint="hdfs:///ctx")) == "hdfs:///ctx"


def test_warehouse_is_the_last_resort():
    s = _Session({"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    assert shared_root(s) == "hdfs:///warehouse/_clickstats_work"
    with pytest.raises(RuntimeError):
        shared_root(_Session({}))
