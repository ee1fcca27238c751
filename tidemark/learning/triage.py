"""Triage classifier trained on investigators' review outcomes, so likely suspicious cases are reviewed first."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    datediff,
    greatest,
    least,
    lit,
    log,
    log1p,
    try_divide,
    unix_date,
    when,
)

from tidemark.functions.labels import CORPORATE
from tidemark.functions.money import finite_or_null
from tidemark.operators.frames import build_report_keys, union_all
from tidemark.operators.joins import lookup
from tidemark.plans.monitor import Monitor
from tidemark.settings import DEFAULTS, HOLDING, Settings
from tidemark.sources.scratch import materialize, scratch_folder

# Length of the recent window, which ends on the reviewed activity date. Earlier trades form the "usual" baseline.
RECENT_DAYS = 30
DORMANT_DAYS = 180

# Cap increases at this many log units so that a mistyped amount cannot dominate the other features.
_MAX_INCREASE = 4.0
_SCORE_EPSILON = 1e-6
_FEATURE_PREFIX = "feature_"


def add_case_features(
    reviews: DataFrame,
    activity: DataFrame,
    holder_ratings: DataFrame,
    risk_tiers: Mapping[str, float],
) -> DataFrame:
    """Add feature columns to each dated review, using holder attributes and trades up to its ``activity_date``."""
    log_amount = log(finite_or_null("amount_usd"))
    daily_activity = (
        activity.dropna(subset="holder_id")
        .groupBy(*HOLDING, col("trade_date").alias("activity_date"))
        .agg(
            count("*").alias("trades"),
            count(log_amount).alias("sized"),
            F.sum(log_amount).alias("sizes"),
            F.max(log_amount).alias("peak"),
        )
    )
    daily_activity = materialize(daily_activity, "days")
    known_rating = when(col("risk_rating").isin(*risk_tiers), col("risk_rating"))
    holders = holder_ratings.groupBy("holder_id", "qual_segment").agg(
        collect_set(known_rating).alias("ratings")
    )

    dated_reviews = reviews.dropna(subset="activity_date")
    cases = lookup(
        dated_reviews,
        daily_activity.select(*HOLDING, "activity_date", "peak"),
        [*HOLDING, "activity_date"],
    )
    cases = lookup(
        cases,
        _build_holder_histories(daily_activity, dated_reviews),
        ["holder_id", "activity_date"],
    )
    cases = lookup(cases, holders, ["holder_id"])
    features = [
        value.cast("double").alias(_FEATURE_PREFIX + name)
        for name, value in _build_feature_columns(risk_tiers).items()
    ]
    return _fill_missing_features(cases.select(*reviews.columns, *features))


def _build_feature_columns(ratings: Iterable[str]) -> dict[str, Column]:
    def clip_increase(size_col: str) -> Column:
        return least(
            greatest(col(size_col) - col("usual_size"), lit(0.0)), lit(_MAX_INCREASE)
        )

    baseline_rate = (
        col("usual_trades")
        * RECENT_DAYS
        / greatest(col("age") - RECENT_DAYS, lit(RECENT_DAYS))
    )
    return {
        **{
            f"tier_{index}": array_contains("ratings", rating)
            for index, rating in enumerate(ratings)
        },
        "corporate": col("qual_segment") == CORPORATE,
        "peak_size": col("peak"),
        "no_valued_trade": col("peak").isNull(),
        "no_history": col("usual_size").isNull(),
        "peak_rise": clip_increase("peak"),
        "recent_rise": clip_increase("recent_size"),
        "pace_change": log1p("recent_trades") - log1p(baseline_rate),
        "pause": log1p("pause"),
        "dormant": col("pause") > DORMANT_DAYS,
    }


def _get_feature_names(cases: DataFrame) -> list[str]:
    return [name for name in cases.columns if name.startswith(_FEATURE_PREFIX)]


def _fill_missing_features(cases: DataFrame) -> DataFrame:
    return cases.fillna(0.0, _get_feature_names(cases))


def _build_holder_histories(days: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute point-in-time holder statistics for each reviewed day, using windows over one row per holder and day."""
    review_dates = reviews.select(
        "holder_id", "activity_date", lit(True).alias("reviewed")
    )
    timeline = (
        union_all([days, review_dates])
        .groupBy("holder_id", "activity_date")
        .agg(
            F.max("reviewed").alias("reviewed"),
            *[F.sum(name).alias(name) for name in ("trades", "sized", "sizes")],
        )
    )
    holder_window = Window.partitionBy("holder_id").orderBy(unix_date("activity_date"))
    windows = {
        "recent": holder_window.rangeBetween(1 - RECENT_DAYS, 0),
        "usual": holder_window.rangeBetween(Window.unboundedPreceding, -RECENT_DAYS),
    }
    preceding_window = holder_window.rangeBetween(Window.unboundedPreceding, -1)
    trade_date = when(col("trades") > 0, col("activity_date"))
    histories = timeline.select(
        "holder_id",
        "activity_date",
        "reviewed",
        *[
            F.sum("trades").over(window).alias(f"{name}_trades")
            for name, window in windows.items()
        ],
        *[
            try_divide(F.sum("sizes").over(window), F.sum("sized").over(window)).alias(
                f"{name}_size"
            )
            for name, window in windows.items()
        ],
        datediff("activity_date", F.max(trade_date).over(preceding_window)).alias(
            "pause"
        ),
        datediff("activity_date", F.min(trade_date).over(preceding_window)).alias(
            "age"
        ),
    )
    return histories.filter("reviewed").drop("reviewed")


def train_triage(cases: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labelled cases and save it. An existing model is never overwritten."""
    # Add one all-zero example per class as a weak prior. This keeps the fit well defined and the scores away
    # from 0 and 1 when all labels are the same.
    prior = build_report_keys(cases.sparkSession, suspicious=(0, 1))
    training = _fill_missing_features(
        union_all([cases.filter(col("suspicious").isin(0, 1)), prior])
    )
    stages = [
        VectorAssembler(inputCols=_get_feature_names(cases), outputCol="features"),
        LogisticRegression(labelCol="suspicious", regParam=0.01, tol=1e-5),
    ]
    Pipeline(stages=stages).fit(training).save(model_path)


def score_cases(cases: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's probability that each case is suspicious, as a ``score`` strictly between 0 and 1."""
    score = (
        vector_to_array("probability")[1] * (1 - 2 * _SCORE_EPSILON) + _SCORE_EPSILON
    )
    predictions = PipelineModel.load(model_path).transform(cases)
    return predictions.select(
        "review_id", *HOLDING, "activity_date", score.alias("score")
    )


def review_triage_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scored_from: date = date(2017, 1, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train on reviews of activity before ``scored_from``, save the model and use it to score all later reviews."""
    monitor = Monitor.from_folder(spark, data_dir, settings)
    model_path = model_path or f"{scratch_folder(spark, 'triage')}/model"
    activity = monitor.activity(settings.segmentation_scenario, monitor.whole_period)
    cases = add_case_features(
        monitor.register["case_reviews"],
        activity,
        monitor.holder_ratings(),
        settings.risk_tiers,
    )
    cases = materialize(cases, "cases")
    train_triage(cases.filter(col("activity_date") < scored_from), model_path)
    return score_cases(
        cases.filter(col("activity_date") >= scored_from).drop("suspicious"), model_path
    )
