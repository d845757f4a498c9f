"""Batch parameters: defaults, per-batch overrides and their resolution.

A metric batch is a named group of metrics that share one configuration.
Each parameter a batch leaves null takes the default. ``model_params`` is
replaced whole: a batch that sets it replaces both fields, and a null field
inside it means "the model's own default".
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default parameter values, applied where a batch sets none.
DEFAULTS = {
    "train_max_n": 720,
    "train_max_n_days_ago": 30,
    "train_metric_last_updated_hours_ago_max": 72,
    "preprocess_n_lags": 2,
    "preprocess_feature_hour_of_day": True,
    "preprocess_feature_is_am": True,
    "preprocess_feature_is_weekday": True,
    "model_type": "iforest",
    "model_params": {"contamination": 0.05, "n_estimators": 250},
    "score_max_n": 1,
    "score_max_n_days_ago": 7,
    "score_metric_last_updated_hours_ago_max": 48,
    "alert_smooth_n": 3,
    "alert_status_threshold": 0.9,
    "alert_max_n": 72,
    "alert_max_n_days_ago": 7,
    "alert_window_last_n": 1,
    "alert_metric_last_updated_hours_ago_max": 48,
    "alert_metric_name_n_observations_min": 14,
    "debug_alert_always": False,
}

# Spark SQL types of the resolved parameter columns, in output order.
PARAM_TYPES = {
    "train_max_n": "int",
    "train_max_n_days_ago": "int",
    "train_metric_last_updated_hours_ago_max": "int",
    "preprocess_n_lags": "int",
    "preprocess_feature_hour_of_day": "boolean",
    "preprocess_feature_is_am": "boolean",
    "preprocess_feature_is_weekday": "boolean",
    "model_type": "string",
    "model_params": "struct<contamination:double,n_estimators:int>",
    "score_max_n": "int",
    "score_max_n_days_ago": "int",
    "score_metric_last_updated_hours_ago_max": "int",
    "alert_smooth_n": "int",
    "alert_status_threshold": "double",
    "alert_max_n": "int",
    "alert_max_n_days_ago": "int",
    "alert_window_last_n": "int",
    "alert_metric_last_updated_hours_ago_max": "int",
    "alert_metric_name_n_observations_min": "int",
    "debug_alert_always": "boolean",
}


@dataclass(frozen=True)
class FeatureParams:
    """How feature rows are built for training or scoring; ``None`` lifts a limit."""

    n_lags: int = 2
    max_n: int | None = 720
    days: int | None = 30
    max_age_h: int | None = 72
    hour_of_day: bool = True
    is_am: bool = True
    is_weekday: bool = True


@dataclass(frozen=True)
class ModelParams:
    """Isolation forest parameters; ``None`` fields take the model's own default.

    ``max_features`` is the share of the features that each tree may use;
    ``bootstrap`` draws a tree's rows with repetition.
    """

    n_estimators: int | None = 250
    contamination: float | None = 0.05
    max_samples: int | None = None
    seed: int = 0
    max_features: float = 1.0
    bootstrap: bool = False

    def __post_init__(self):
        if not 0 < self.max_features <= 1:
            raise ValueError(f"max_features must lie above 0 and be at most 1, not {self.max_features}")

    @staticmethod
    def of(values: dict) -> "ModelParams":
        """Build from named values; unknown names are an error."""
        unknown = sorted(set(values) - {f.name for f in dataclasses.fields(ModelParams)})
        if unknown:
            raise ValueError(f"unknown model parameters: {', '.join(unknown)}")
        return ModelParams(**values)


@dataclass(frozen=True)
class AlertParams:
    """How scored history is smoothed, flagged and gated."""

    smooth_n: int = 3
    threshold: float = 0.9
    max_n: int = 72
    days: int = 7
    last_n: int = 1
    max_age_h: int = 48
    min_obs: int = 14
    debug: bool = False


@dataclass(frozen=True)
class BatchParams:
    """Effective parameters of one metric batch."""

    name: str
    train: FeatureParams = field(default_factory=FeatureParams)
    score: FeatureParams = field(default_factory=lambda: FeatureParams(max_n=1, days=7, max_age_h=48))
    model_type: str = "iforest"
    model: ModelParams = field(default_factory=ModelParams)
    alert: AlertParams = field(default_factory=AlertParams)
    emails_to: str | None = None

    @staticmethod
    def from_row(row: dict) -> "BatchParams":
        """Build from one resolved parameter row (see ``resolve_batch_params``)."""
        mp = row.get("model_params") or {}
        if not isinstance(mp, dict):
            mp = mp.asDict()
        cal = dict(hour_of_day=row["preprocess_feature_hour_of_day"],
                   is_am=row["preprocess_feature_is_am"],
                   is_weekday=row["preprocess_feature_is_weekday"])
        return BatchParams(
            name=row["metric_batch_name"],
            train=FeatureParams(n_lags=row["preprocess_n_lags"], max_n=row["train_max_n"],
                                days=row["train_max_n_days_ago"],
                                max_age_h=row["train_metric_last_updated_hours_ago_max"], **cal),
            score=FeatureParams(n_lags=row["preprocess_n_lags"], max_n=row["score_max_n"],
                                days=row["score_max_n_days_ago"],
                                max_age_h=row["score_metric_last_updated_hours_ago_max"], **cal),
            model_type=row["model_type"],
            model=ModelParams(n_estimators=mp.get("n_estimators"), contamination=mp.get("contamination")),
            alert=AlertParams(smooth_n=row["alert_smooth_n"], threshold=row["alert_status_threshold"],
                              max_n=row["alert_max_n"], days=row["alert_max_n_days_ago"],
                              last_n=row["alert_window_last_n"],
                              max_age_h=row["alert_metric_last_updated_hours_ago_max"],
                              min_obs=row["alert_metric_name_n_observations_min"],
                              debug=row["debug_alert_always"]),
            emails_to=row.get("alert_emails_to"),
        )

    def replace(self, **kw) -> "BatchParams":
        return dataclasses.replace(self, **kw)


def default_params(name: str) -> BatchParams:
    """Parameters of a batch that has no configuration row."""
    row = dict(DEFAULTS)
    row["metric_batch_name"] = name
    return BatchParams.from_row(row)


def _default_literal(key: str) -> Column:
    value = DEFAULTS[key]
    if key == "model_params":
        return F.struct(F.lit(value["contamination"]).cast("double").alias("contamination"),
                        F.lit(value["n_estimators"]).cast("int").alias("n_estimators"))
    return F.lit(value).cast(PARAM_TYPES[key])


def resolve_batch_params(batch_config: DataFrame) -> DataFrame:
    """Overlay each batch's own settings on the defaults; one row per batch.

    A null parameter takes its default; ``model_params`` is taken whole, so a
    struct with a null field keeps that null. Columns missing from the input
    take their default too. ``alert_emails_to`` is carried along unchanged.
    """
    present = set(batch_config.columns)
    if "model_params" in present:
        unknown = sorted(set(batch_config.schema["model_params"].dataType.fieldNames()) - set(DEFAULTS["model_params"]))
        if unknown:
            raise ValueError(f"unknown model parameters in the batch configuration: {', '.join(unknown)}")
    cols = [F.col("metric_batch_name")]
    for key, typ in PARAM_TYPES.items():
        if key in present:
            cols.append(F.coalesce(F.col(key).cast(typ), _default_literal(key)).alias(key))
        else:
            cols.append(_default_literal(key).alias(key))
    emails = F.col("alert_emails_to") if "alert_emails_to" in present else F.lit(None).cast("string")
    cols.append(emails.alias("alert_emails_to"))
    return batch_config.select(*cols)


def params_for(batch_config: DataFrame | None, batch: str) -> BatchParams:
    """Effective parameters of one batch, read from the (tiny) configuration table.

    The configuration table has one row per batch, so fetching one row to the
    Spark driver is bounded.
    """
    if batch_config is None:
        return default_params(batch)
    rows = resolve_batch_params(batch_config.where(F.col("metric_batch_name") == batch)).take(2)
    if not rows:
        return default_params(batch)
    return BatchParams.from_row(rows[0].asDict(recursive=True))


def all_params(batch_config: DataFrame) -> list[BatchParams]:
    """Effective parameters of every configured batch; the table has one row for each."""
    rows = resolve_batch_params(batch_config).collect()
    return [BatchParams.from_row(r.asDict(recursive=True)) for r in rows]
