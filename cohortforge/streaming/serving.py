"""Streaming queries that score prognosis requests and monitor deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortforge.functions.dates import utc_month
from cohortforge.functions.probability import squared_error
from cohortforge.models.prognosis import score_requests
from cohortforge.models.storage import Model
from cohortforge.operators.calibration import with_stored_calibration
from cohortforge.operators.decisions import TOLERANCE
from cohortforge.operators.forms import Form
from cohortforge.operators.metrics import filter_valid_scores
from cohortforge.sources.store import Store
from cohortforge.streaming.sinks import append_rows, read_appended, replace_totals
from cohortforge.streaming.state import deduplicate_stream

_RESPONSE_SCHEMA = (
    "request_id bigint, requested_at timestamp, model_id bigint, "
    "proba_good double, proba_poor double, site_conflict boolean"
)


def serve_requests(
    requests: DataFrame,
    form: Form,
    model: Model,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one response per distinct request. Fails before the first batch if the form lacks a model feature."""
    responses = score_requests(deduplicate_stream(requests, "request_id"), form, model)
    return append_rows(
        responses.drop("proba_raw", "n_missing"), store, "answers", interval
    )


def read_served_responses(store: Store) -> DataFrame:
    """Read the responses served so far."""
    return read_appended(store, "answers", _RESPONSE_SCHEMA)


def monitor_models(
    predictions: DataFrame, models: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_performance``: confusion matrix and calibration metrics for each model's test predictions."""
    deduplicated = deduplicate_stream(
        filter_valid_scores(predictions)
        .filter("dataset = 'test'")
        .drop("dataset", "record_id"),
        "prediction_id",
    )
    probability = F.col("proba_good")
    label = F.col("y_true")
    predicted_positive = probability >= 0.5 - TOLERANCE
    actual_positive = label == 1
    month = utc_month(F.col("scored_at")).alias("score_month")
    by_model_month = with_stored_calibration(deduplicated, models).groupBy(
        "model_id", month
    )
    metrics = by_model_month.agg(
        F.count("*").alias("n"),
        F.count_if(predicted_positive & actual_positive).alias("tp"),
        F.count_if(predicted_positive & ~actual_positive).alias("fp"),
        F.count_if(~predicted_positive & ~actual_positive).alias("tn"),
        F.count_if(~predicted_positive & actual_positive).alias("fn"),
        F.avg(label).alias("event_rate"),
        F.avg(probability).alias("mean_predicted"),
        F.avg(squared_error(probability, label)).alias("brier"),
    )
    return replace_totals(metrics, store, "monthly_performance", interval)
