"""Money amounts: white space, very large and very small values."""

import datetime as dt

import pytest

from vigilo.operators import ingest

DAY = dt.datetime(2024, 1, 1, 12)


@pytest.mark.parametrize("texts, total", [
    (["\t12.5\n"], 12.5), (["1e30", "1"], 1e30), (["1e-15"], 1e-15), (["0.1", "0.2", "-0.3"], 0.0), (["n/a", "2"], 2.0),
    (["9e25", "9e25", "-9e25"], 9e25),
])
def test_daily_sums_keep_every_readable_amount(spark, texts, total):
    rows = [(i, DAY, DAY, "purchase", "billing", 7, text) for i, text in enumerate(texts)]
    events = spark.createDataFrame(rows, "event_id long, event_ts timestamp, received_at timestamp, event_name string, source string, "
                                         "user_id long, amount string")
    found = ingest.daily_user_amounts(events).collect()
    assert [r["metric_value"] for r in found] == [pytest.approx(total, abs=1e-18)]
