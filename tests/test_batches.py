"""Jobs over all batches equal running each batch alone with its own parameters."""

import datetime as dt

import pytest

from conftest import data_dir
from vigilo.config import all_params
from vigilo.plans import alerting
from vigilo.plans.defaults import WEB_ALERT
from vigilo.sources.tables import read_table

AS_OF = dt.datetime(2026, 12, 1)


def _norm(x):
    if isinstance(x, float) and x != x:
        return "nan"
    if isinstance(x, list):
        return tuple(_norm(v) for v in x)
    return x


def _rows(df, cols):
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def test_single_batch_job_uses_the_configuration_of_its_batch(spark):
    root = data_dir("sf0.001")
    configured = {p.name: p.alert for p in all_params(read_table(spark, root, "batch_config"))}
    assert configured["infra_5m"] != WEB_ALERT
    cols = ["metric_name", "metric_timestamp", "metric_value", "prob_anomaly_smooth", "alert_status"]
    own = _rows(alerting.alert_flags(spark, root, batch="infra_5m"), cols)
    assert own == _rows(alerting.alert_flags(spark, root, "infra_5m", configured["infra_5m"]), cols)
    assert own != _rows(alerting.alert_flags(spark, root, "infra_5m", WEB_ALERT), cols)
