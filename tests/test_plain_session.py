"""Jobs in a Spark session without any settings of its own."""

import os
import subprocess
import sys

from tests.compare import data_dir

JOBS = """
import sys
from pyspark.sql import SparkSession
from shopstream.plans import activity, behavior
from shopstream.streaming import jobs
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").getOrCreate()
for job in (activity.daily_active, jobs.read_topic, behavior.device_account_rings):
    assert job(spark, sys.argv[1]).count() > 0
"""


def test_jobs_run_without_settings(tmp_path):
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    run = subprocess.run([sys.executable, "-c", JOBS, data_dir("sf0.001")], capture_output=True, text=True,
                         env=env | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)})
    assert run.returncode == 0, run.stderr[-2000:]
