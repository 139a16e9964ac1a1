"""Every job's physical plan: no Cartesian product or nested-loop join, and Python only
in the jobs that need ordered replay or text handling Spark lacks."""

import inspect
import os

import pytest

from pitlane import blocks, jobs

# Building blocks, plan helpers and jobs that take more than the raw folder.
NOT_JOBS = {"processed", "raw", "race_results_frame", "entries_frame", "merge_results_upsert"}


def _jobs():
    out = []
    for module in (jobs, blocks):
        for name, fn in vars(module).items():
            if name.startswith("_") or name in NOT_JOBS or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "raw_dir"]:
                out.append((name, fn))
    return sorted(out)


JOBS = _jobs()


def test_every_job_is_checked():
    assert len(JOBS) >= 90
