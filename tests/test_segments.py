"""Tests that verify the defining properties of customer segments using NumPy."""

import numpy as np
import pandas as pd
import pytest

from starmart.plans.customers import segments
from starmart.plans.customers.queries import customer_segments
from tests.support import make_request, parametrize_queries, read_table, write_folder


def check_segments(folder: str, result) -> None:
    actual_pdf = (
        result.to_pandas()
        .sort_values(["idle_days", "customer_id"])
        .set_index("customer_id")
    )

    requests_pdf = pd.DataFrame(read_table(folder, "fact_requests"))
    requests_pdf["day"] = requests_pdf.requested_at.dt.normalize()
    requests_pdf["earned"] = requests_pdf.amount.where(
        (requests_pdf.status != "annullata") & requests_pdf.amount.notna(), 0
    )
    by_customer = requests_pdf.groupby("customer_id")
    assert actual_pdf.requests.to_dict() == by_customer.size().to_dict()
    assert (
        actual_pdf.idle_days.to_dict()
        == (requests_pdf.day.max() - by_customer.day.max()).dt.days.to_dict()
    )
    assert actual_pdf.revenue.to_dict() == by_customer.earned.sum().to_dict()

    log_features = np.log1p(
        actual_pdf[["requests", "idle_days", "revenue"]].astype(float).clip(lower=0)
    )
    points = (
        ((log_features - log_features.mean()) / log_features.std(ddof=0))
        .loc[:, log_features.nunique() > 1]
        .assign(flat=0.0)
    )
    segment_labels = actual_pdf.segment.to_numpy()
    assert set(segment_labels) == set(range(min(5, len(points.drop_duplicates()))))

    centroids = points.groupby(segment_labels).mean().to_numpy()
    nearest_centroid = (
        np.square(points.to_numpy()[:, None] - centroids).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == segment_labels).mean() >= 0.97

    def compute_inertia(labels) -> float:
        return (
            np.square(points - points.groupby(labels).transform("mean"))
            .to_numpy()
            .sum()
        )

    assert (
        compute_inertia(segment_labels)
        <= compute_inertia(np.arange(len(points)) * 5 // len(points)) + 1e-9
    )


@parametrize_queries(customer_segments)
def test_segments_converge_with_inertia_no_higher_than_recency_buckets(folder, result):
    check_segments(folder, result)


@pytest.mark.parametrize("others", [0, 2, 4])
def test_segments_handle_mostly_identical_customers(spark, tmp_path, others):
    amounts = ["0.10"] * 60 + [str(10**power) for power in range(others)]
    rows = [
        make_request(n, customer=f"CL{n}", amount=amount)
        for n, amount in enumerate(amounts)
    ]
    folder = write_folder(tmp_path, fact_requests=rows)
    check_segments(folder, customer_segments(spark, folder).toArrow())


def test_raises_when_clustering_does_not_converge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "MAX_STEPS", 1)
    rows = [make_request(n, customer=f"CL{n}", amount=str(3**n)) for n in range(12)]
    with pytest.raises(RuntimeError, match="not settled"):
        customer_segments(spark, write_folder(tmp_path, fact_requests=rows))
