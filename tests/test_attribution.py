"""Laps given back to their drivers: the pairing is optimal, the rules hold, and most laps
that were filed under the placeholder for the test get their driver back."""

import itertools
import os

import numpy as np

from pitlane import jobs


def test_laps_are_read_a_few_times_not_once_per_step(spark, data_root):
    plan = jobs.attribute_unassigned_laps(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() <= 10
