"""Compare predictions on held-out requests with simple baselines and check for data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from starmart.plans.forecasting import queries
from starmart.plans.forecasting.credibility import CredibilityModel
from tests.support import (
    collect_multiset,
    create_dataframe,
    parametrize_queries,
    read_table,
    collect_tuples,
)

CUTOFF = datetime(2025, 10, 1)
OUTCOME_QUERIES = (
    queries.predict_cancellation,
    queries.predict_late_service,
    queries.predict_duration,
)
VOLUME_QUERIES = (queries.predict_customer_return, queries.forecast_zone_demand)


@pytest.fixture(scope="module")
def requests(folders) -> pd.DataFrame:
    df = pd.DataFrame(read_table(folders["medium"], "fact_requests"))
    df["cancelled"], df["late"] = df.status == "annullata", df.status == "in ritardo"
    return df


@pytest.fixture(scope="module")
def staffed(folders, requests) -> pd.DataFrame:
    return requests.merge(pd.DataFrame(read_table(folders["medium"], "dim_operators")))


def split(df: pd.DataFrame, predictions) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split at CUTOFF into a training set and a test set joined with its predictions."""
    test_df = df[df.requested_at >= CUTOFF]
    predictions = predictions.to_pandas()
    assert sorted(predictions.request_id) == sorted(test_df.request_id)
    return df[df.requested_at < CUTOFF], test_df.merge(predictions)


def log_loss(y_true, y_prob) -> float:
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    return (y_score.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()


@parametrize_queries(queries.predict_cancellation, on=["medium"])
def test_cancellation_model_beats_service_rate_baseline(result, staffed):
    train_df, test_df = split(staffed, result)
    baseline = test_df.service_category.map(
        train_df.groupby("service_category").cancelled.mean()
    )
    assert log_loss(test_df.cancelled, test_df.p_cancelled) < log_loss(
        test_df.cancelled, baseline
    )


@parametrize_queries(queries.predict_late_service, on=["medium"])
def test_late_service_model_beats_smoothed_operator_rate_baseline(result, staffed):
    splits = split(staffed, result)
    train_df, test_df = (df[~df.cancelled] for df in splits)
    late_by_operator = train_df.groupby("operator_id").late
    overall_rate = train_df.late.mean()
    smoothed_rates = (late_by_operator.sum() + 10 * overall_rate) / (
        late_by_operator.count() + 10
    )
    baseline = test_df.operator_id.map(smoothed_rates).fillna(overall_rate)
    assert log_loss(test_df.late, test_df.p_late) < log_loss(test_df.late, baseline)


@parametrize_queries(queries.predict_duration, on=["medium"])
def test_duration_model_beats_service_mean_baseline(result, staffed):
    splits = split(staffed, result)
    train_df, test_df = (df[~df.cancelled & df.duration_min.notna()] for df in splits)
    baseline = test_df.service_category.map(
        train_df.groupby("service_category").duration_min.mean()
    )
    mae = (test_df.duration_min - test_df.predicted_min).abs().mean()
    assert mae < (test_df.duration_min - baseline).abs().mean()


@parametrize_queries(queries.predict_customer_return, on=["medium"])
def test_customer_return_model_beats_recency_baseline(result, requests):
    predictions = result.to_pandas()
    predictions = predictions.set_index("customer_id").sort_index()
    history = (
        requests[requests.requested_at < CUTOFF].groupby("customer_id").requested_at
    )
    assert predictions.past_requests.to_dict() == history.count().to_dict()
    assert (
        predictions.idle_days.to_dict()
        == (CUTOFF - history.max().dt.normalize()).dt.days.to_dict()
    )

    test_customer_ids = requests[requests.requested_at >= CUTOFF].customer_id
    has_returned = predictions.index.to_series().isin(test_customer_ids)
    assert roc_auc(has_returned, predictions.p_return) > roc_auc(
        has_returned, -predictions.idle_days
    )


@parametrize_queries(queries.forecast_zone_demand, on=["medium"])
def test_demand_forecast_beats_four_week_mean_baseline(result, staffed):
    actual = staffed.groupby(["zone", staffed.requested_at.dt.date]).size()
    forecasts = collect_tuples(result)
    days = [date(2025, 12, 4) + timedelta(offset) for offset in range(-28, 28)]
    assert {row[:2] for row in forecasts} == {
        (z, d) for z in set(staffed.zone) for d in days[28:]
    }

    errors = []
    for zone, day, forecast in forecasts:
        same_weekday_counts = [
            actual.get((zone, d), 0) for d in days[:28] if d.weekday() == day.weekday()
        ]
        errors.append(
            np.array([forecast, np.mean(same_weekday_counts)])
            - actual.get((zone, day), 0)
        )
    mse, baseline_mse = np.square(errors).mean(axis=0)
    assert mse < baseline_mse


@parametrize_queries(*OUTCOME_QUERIES, on=["other_outcomes"])
def test_future_outcomes_do_not_leak_into_predictions(result, result_on):
    assert collect_multiset(result) == collect_multiset(result_on("small"))


@parametrize_queries(queries.predict_customer_return, on=["other_customers"])
def test_future_requests_do_not_leak_into_return_probabilities(result, result_on):
    assert collect_multiset(result) == collect_multiset(result_on("small"))


@parametrize_queries(queries.forecast_zone_demand, on=["other_operators"])
def test_future_requests_do_not_leak_into_demand_forecast(result, result_on):
    assert collect_multiset(result) == collect_multiset(result_on("small"))


@parametrize_queries(
    *OUTCOME_QUERIES, *VOLUME_QUERIES, on=["small", "awkward", "scant"]
)
def test_predictions_stay_in_range(result):
    values = result.columns[-1].to_pylist()
    is_probability = result.column_names[-1].startswith("p_")
    assert values and all(
        0 < v < 1 if is_probability else 0 <= v < np.inf for v in values
    )


def test_credibility_model_fits_signal_and_shrinks_noise(spark):
    rng = np.random.default_rng(0)
    means = {"slow": 20, "quick": 10}
    train_rows = [
        (crew, f"day {rng.integers(40)}", rng.normal(mean, 3))
        for crew, mean in means.items()
        for _ in range(1_000)
    ]
    train_df = create_dataframe(
        spark, train_rows, "crew string, noise string, minutes double"
    )
    model = CredibilityModel.fit(train_df, "minutes", [["crew"], ["noise"]], default=0)

    test_rows = [(crew, f"day {n}") for crew in (*means, "unseen") for n in range(40)]
    for crew, _, minutes in collect_tuples(
        model.predict(create_dataframe(spark, test_rows, "crew string, noise string"))
    ):
        assert minutes == pytest.approx(means.get(crew, 15), abs=0.6)
