"""Test the ML models on held-out data or against a reference computation."""

import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from tests.builders import day, trade, write_register
from tests.comparing import assert_same_rows, run_sql
from tidemark import ALL, Monitor
from tidemark.learning import anomalies, clusters, tailoring, triage
from tidemark.plans import monitor_sql as m
from tidemark.settings import HOLDING, RISK_TIERS, SEGMENT_KEYS, shift_months


@pytest.fixture(scope="module")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_clusters_are_tighter_than_quadrants_and_assign_nearest_centroid(
    spark, awkward_dir
):
    quadrants = run_sql(f"SELECT * FROM {m.segments()}", awkward_dir).to_pandas()
    actual = clusters.clustered_segments(spark, awkward_dir).toPandas()
    assert sorted(actual.holder_id) == sorted(quadrants.holder_id)

    feature_cols = ["log_amount", "log_count"]
    centroid_cols = ["centre_amount", "centre_count"]
    for _, holders in actual.merge(quadrants).groupby("qual_segment"):
        assert np.allclose(
            holders.log_amount, np.log1p(holders.avg_daily_amount.clip(lower=0))
        )
        assert np.allclose(holders.log_count, np.log(holders.avg_daily_count))
        centroids = (
            holders[["cluster_id", *centroid_cols]]
            .drop_duplicates()
            .sort_values(centroid_cols)
        )
        assert (
            list(centroids.cluster_id) == list(range(1, len(centroids) + 1))
            and len(centroids) <= 4
        )

        points = holders[feature_cols].to_numpy()
        scale = holders[feature_cols].std(ddof=0).to_numpy()
        distances = (
            ((points[:, None] - centroids[centroid_cols].to_numpy()) / scale) ** 2
        ).sum(axis=2)
        assert list(distances.argmin(axis=1) + 1) == list(holders.cluster_id)
        quadrant_means = (
            holders.groupby("quant_segment")[feature_cols].transform("mean").to_numpy()
        )
        assert (
            distances.min(axis=1).sum()
            <= (((points - quadrant_means) / scale) ** 2).sum()
        )


def test_identical_holders_form_one_cluster(spark, tmp_path):
    data_dir = write_register(
        tmp_path,
        ledger=[trade(holder_id=holder) for holder in "abc"],
        holders=[(holder,) for holder in "abc"],
    )
    actual = clusters.clustered_segments(spark, data_dir).select(
        "cluster_id", "centre_amount", "centre_count"
    )
    assert_same_rows(actual, [(1, np.log(101.0).item(), 0.0)] * 3)


def test_tailored_thresholds_are_calibrated_and_generalise_to_next_year(
    spark, large_dir
):
    tailored = tailoring.tailored_thresholds(spark, large_dir).toPandas()
    monitor = Monitor.from_folder(spark, large_dir)
    baseline = monitor.thresholds.toPandas().rename(columns={"threshold": "baseline"})

    def pinball_loss(points: pd.DataFrame, threshold_col: str) -> float:
        error = np.log(points.increase / points[threshold_col])
        return np.maximum(
            points.percentile * error, (points.percentile - 1) * error
        ).mean()

    for period in (
        monitor.settings.calibration_period,
        monitor.settings.monitored_year,
    ):
        eval_data = (
            monitor.points(period).toPandas().merge(tailored, on=["metric", *HOLDING])
        )
        eval_data = eval_data.merge(
            baseline, on=["metric", *SEGMENT_KEYS, "percentile"]
        ).groupby(["metric", "percentile"])
        assert eval_data.ngroups == 6
        for (_, percentile), points in eval_data:
            if period == monitor.settings.calibration_period:
                assert (
                    abs((points.increase > points.threshold).mean() - (1 - percentile))
                    <= 0.02
                )
                assert pinball_loss(points, "threshold") < pinball_loss(
                    points, "baseline"
                )
            else:
                assert pinball_loss(points, "threshold") <= 1.02 * pinball_loss(
                    points, "baseline"
                )


def test_every_monitored_holding_has_positive_non_decreasing_thresholds(
    spark, awkward_dir
):
    holdings = run_sql(
        f"{m.WITH_SEGMENTS} SELECT DISTINCT {m.HOLDING_KEYS} FROM {m.monitored_trades(m.YEAR_2016)}",
        awkward_dir,
    )
    actual = tailoring.tailored_thresholds(spark, awkward_dir).toPandas()
    wide = actual.pivot(
        index=["metric", *HOLDING], columns="percentile", values="threshold"
    ).to_numpy()
    assert wide.shape == (2 * holdings.num_rows, 3)
    assert np.isfinite(wide).all() and (wide > 0).all() and (np.diff(wide) >= 0).all()


def test_triage_beats_base_rate_on_holdout_reviews(spark, large_dir):
    reviews = (
        pq.read_table(f"{large_dir}/case_reviews.parquet")
        .to_pandas()
        .dropna(subset="activity_date")
    )
    is_holdout = reviews.activity_date >= date(2017, 1, 1)
    scores = triage.review_triage_model(spark, large_dir).toPandas()
    assert sorted(scores.review_id) == sorted(reviews.review_id[is_holdout])

    labelled = scores.merge(reviews[["review_id", "suspicious"]]).dropna(
        subset="suspicious"
    )

    def log_loss(score) -> float:
        return -np.log(np.where(labelled.suspicious == 1, score, 1 - score)).mean()

    assert compute_roc_auc(labelled.score, labelled.suspicious) >= 0.65
    assert log_loss(labelled.score) < log_loss(reviews.suspicious[~is_holdout].mean())


def test_triage_features_do_not_leak_future_trades(spark, awkward_dir):
    monitor = Monitor.from_folder(spark, awkward_dir)
    cutoff = day("2016-12-31")
    reviews = monitor.register["case_reviews"].where(col("activity_date") <= cutoff)
    activity = monitor.activity(ALL, monitor.whole_period)
    with_future_trades, without_future_trades = (
        triage.add_case_features(reviews, trades, monitor.holder_ratings(), RISK_TIERS)
        for trades in (activity, activity.where(col("trade_date") <= cutoff))
    )
    assert_same_rows(with_future_trades, without_future_trades)


def test_triage_handles_unknown_holders_and_single_class_training_without_label_leakage(
    spark, tmp_path
):
    holdout_reviews = [
        (2, "H", "F", day("2017-01-10"), 0),
        (3, "H", "F", day("2017-01-10"), 1),
        (4, None, None, day("2017-02-01")),
    ]
    reviews = [
        (1, "H", "F", day("2016-05-01"), 0),
        *holdout_reviews,
        (5, "H", "F", None, 1),
    ]
    data_dir = write_register(
        tmp_path,
        ledger=[trade("2016-05-01"), trade("2017-01-10")],
        case_reviews=reviews,
    )
    scores = dict(
        triage.review_triage_model(spark, data_dir)
        .select("review_id", "score")
        .collect()
    )
    assert set(scores) == {2, 3, 4} and all(0 < score < 1 for score in scores.values())
    assert scores[2] == scores[3]


def test_injected_anomalies_in_each_trait_get_highest_scores(spark, tmp_path):
    rng = random.Random(0)
    injectors = {
        "size": lambda trades: [
            {**row, "settlement_amount": row["settlement_amount"] * 40}
            for row in trades
        ],
        "frequency": lambda trades: trades * 15,
        "funds": lambda trades: [
            {**row, "fund_id": str(i)} for i, row in enumerate(trades)
        ],
        "currencies": lambda trades: [
            trades[0],
            *[{**row, "txn_currency": str(i)} for i, row in enumerate(trades)],
        ],
        "redemptions": lambda trades: [{**row, "txn_type": "03"} for row in trades],
    }
    holders = [*injectors, *map(str, range(60))]
    ledger = []
    for holder in holders:
        scale = 10 ** rng.uniform(2, 6)
        for month in range(10):
            trade_date = shift_months(date(2016, 1, 1), month) + timedelta(
                days=rng.randrange(28)
            )
            baseline = [
                trade(trade_date, scale * rng.lognormvariate(0, 0.3), holder_id=holder)
                for _ in range(rng.randint(4, 6))
            ]
            ledger += (
                injectors[holder](baseline)
                if holder in injectors and month == 9
                else baseline
            )

    data_dir = write_register(
        tmp_path, ledger=ledger, holders=[(holder,) for holder in holders]
    )
    top_scores = (
        anomalies.behaviour_anomaly_scores(spark, data_dir)
        .orderBy(desc("score"))
        .limit(len(injectors))
    )
    assert_same_rows(
        top_scores.select("holder_id", "trade_month", "leading_trait"),
        [(name, "2016-10", name) for name in injectors],
    )


def test_every_active_month_of_registered_holder_has_finite_anomaly_score(
    spark, awkward_dir
):
    active_months_sql = f"""SELECT DISTINCT holder_id, strftime(trade_date, '%Y-%m')
                 FROM {m.eligible_trades("CIB", m.WHOLE_LEDGER)} JOIN holders USING (holder_id)"""
    scores = anomalies.behaviour_anomaly_scores(spark, awkward_dir).where(
        col("score").between(0, 1e6)
    )
    assert_same_rows(
        scores.select("holder_id", "trade_month"),
        run_sql(active_months_sql, awkward_dir),
    )
