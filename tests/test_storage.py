"""Scratch space: the session's checkpoint folder, or a fresh one for local sessions without it."""

import os
import subprocess
import sys

from holdmark.sources.storage import new_work_path, shared_folder

PROBE = """
import sys
from pyspark.sql import SparkSession
from holdmark.sources.storage import shared_folder, new_work_path
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
folder = shared_folder(spark)
assert folder and spark.sparkContext.getCheckpointDir() == folder
assert new_work_path(spark, "x").startswith(folder)
print("OK", folder)
spark.stop()
"""


def test_uses_the_session_checkpoint_folder(spark):
    folder = shared_folder(spark)
    assert folder
    a, b = new_work_path(spark, "job"), new_work_path(spark, "job")
    assert a != b and a.startswith(folder) and b.startswith(folder)


def test_local_session_without_checkpoint_folder_gets_a_fresh_one(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    empty_conf = tmp_path / "conf"
    empty_conf.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(empty_conf), PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", PROBE], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "OK" in done.stdout
