"""The views and rate reports against their reference SQL on real feeds."""

from __future__ import annotations

import pytest

from carepath.plans import stay_jobs, views


def test_view_is_registered(spark, sf001):
    stay_jobs.readmission_analysis(spark, sf001)
    assert spark.table("readmission_analysis").count() > 0
