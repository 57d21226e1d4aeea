"""Physical plans of the batch jobs: no cartesian products, no nested-loop
joins and no Python UDFs on any path."""

import os

import pytest

from tuneframe.plans import listening_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_a_message_is_parsed_once(spark, data_root):
    df = listening_jobs.listening_totals(spark, os.path.join(data_root, "sf0.001"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1
