"""Run settings of the standard jobs.

Each job function takes ``(spark, root)`` plus keyword parameters; these are
the values used when a caller passes none. ``REPORT_HOUR`` is the run time the
standard reports are produced for (logical time and wall clock alike, so
results do not depend on when a job happens to run).
"""

from __future__ import annotations

import datetime as dt

from vigilo.config import AlertParams, FeatureParams, ModelParams

REPORT_HOUR = dt.datetime(2026, 12, 1, 0, 0, 0)
REPORT_DAY = dt.date(2026, 11, 30)

WEB_BATCH = "web_hourly"
INFRA_BATCH = "infra_5m"
APP_HOURLY = "app_hourly"
APP_DAILY = "app_daily"

# Alert settings of the hourly web batch.
WEB_ALERT = AlertParams(smooth_n=3, threshold=0.8, max_n=72, days=7, last_n=1, max_age_h=24, min_obs=14, debug=False)

# Feature settings of the hourly web batch for training and for scoring.
WEB_TRAIN = FeatureParams(n_lags=3, max_n=720, days=30, max_age_h=72)
WEB_SCORE = FeatureParams(n_lags=3, max_n=1, days=7, max_age_h=48)

# Forest settings: 250 trees, contamination 0.05, fixed seed for reproducible refits.
FOREST = ModelParams(n_estimators=250, contamination=0.05, seed=42)

# Split between training and test period for backfills and quality checks.
BACKFILL_SPLIT = dt.datetime(2026, 11, 24, 0, 0, 0)
