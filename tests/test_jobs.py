"""Jobs that write: what they store, and what they refuse."""

import os
import time

import pytest

from conftest import data_dir
from vigilo.config import ModelParams
from vigilo.plans import inventory

FEW_TREES = ModelParams(n_estimators=5)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    root = data_dir("sf0.001")
    expected = inventory.scan_metric_lookback(spark, root).count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert inventory.scan_metric_lookback(spark, root).count() == expected
