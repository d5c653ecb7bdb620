"""Streaming jobs chosen by name, on an interval and started again."""

import pytest
from shopstream.plans.orders import read_orders
from shopstream.session import work_dir
from shopstream.streaming import jobs
from tests.compare import data_dir


def test_unknown_jobs_are_refused(spark):
    with pytest.raises(KeyError):
        jobs.run_job(spark, data_dir("sf0.001"), work_dir(spark, "jobs"), "unknown")
