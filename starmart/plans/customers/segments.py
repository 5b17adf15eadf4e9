"""Customer segmentation by recency, frequency and revenue (RFM), using k-means.

Centroids are initialised from equal-sized recency buckets, the usual manual segmentation, and each
iteration can only improve on that baseline. Unlike MLlib's random initialisation, this also makes
the result independent of partitioning. Each iteration is a single aggregation that returns one row
per segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from starmart.functions.dates import request_day
from starmart.functions.measures import request_count, revenue
from starmart.operators.ordering import running_count, with_running_aggregates
from starmart.sources.scratch import materialize

Point = tuple[float, ...]

SEGMENTS = 5
MAX_STEPS = 1_000
# Stop once another iteration would reassign at most this fraction of customers.
CONVERGENCE_THRESHOLD = 0.02

_FEATURES = ("requests", "idle_days", "revenue")
_SCALED_FEATURES = tuple(f"{name}_score" for name in _FEATURES)


def segment_customers(requests: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Return ``requests``, ``idle_days``, ``revenue`` and ``segment`` for each active customer.

    Raises:
        RuntimeError: If k-means does not converge within ``MAX_STEPS`` iterations.
    """
    customers, count = _standardize_features(requests)
    segment = (
        _nearest_centroid(_fit_centroids(customers, count, k)).segment
        if count
        else lit(0)
    )
    return customers.select("customer_id", *_FEATURES, segment.alias("segment"))


def _standardize_features(requests: DataFrame) -> tuple[DataFrame, int]:
    """Return customers with log-transformed, standardised features, and the customer count."""
    totals = materialize(
        requests.groupBy("customer_id").agg(
            request_count(),
            revenue(),
            unix_date(F.max(request_day())).alias("last_day"),
        ),
        "customer-totals",
    )
    (latest_day,) = totals.agg(F.max("last_day")).first()
    customers = totals.withColumn("idle_days", (latest_day or 0) - F.col("last_day"))

    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0))) for name in _FEATURES
    ]
    moments = (
        struct(avg(col), stddev_pop(col), F.max(col) > F.min(col)) for col in log_cols
    )
    count, *stats = customers.agg(F.count("*"), *moments).first()
    z_scores = {
        feature: (col - mean) / stddev if has_variance else lit(0.0)
        for feature, col, (mean, stddev, has_variance) in zip(
            _SCALED_FEATURES, log_cols, stats
        )
    }
    return materialize(customers.withColumns(z_scores), "customer-scores"), count


def _fit_centroids(customers: DataFrame, count: int, k: int) -> list[Point]:
    ranked = with_running_aggregates(
        customers, [], ["idle_days", "customer_id"], count, rank=running_count()
    )
    centroids, _ = _update_centroids(
        ranked, floor(F.col("rank") * k / count), lit(True)
    )

    # The previous iteration's centroids, or None if a centroid was dropped or added.
    previous = None
    for _ in range(MAX_STEPS):
        segment = _nearest_centroid(centroids).segment
        is_reassigned = (
            segment != _nearest_centroid(previous).segment if previous else lit(True)
        )
        means, num_reassigned = _update_centroids(customers, segment, is_reassigned)
        if num_reassigned <= CONVERGENCE_THRESHOLD * count:
            return previous
        # Reseed an empty cluster at the customer farthest from their nearest centroid.
        reseeded = _find_farthest_point(customers, means) if len(means) < k else []
        previous = centroids if len(means) == len(centroids) and not reseeded else None
        centroids = means + reseeded
    raise RuntimeError(f"The segments have not settled after {MAX_STEPS} steps")


def _update_centroids(
    customers: DataFrame, segment: Column, is_reassigned: Column
) -> tuple[list[Point], int]:
    """Return the centroid of each non-empty segment and the number of reassigned customers."""
    # Clamp to [min, max] so that the mean of identical points is exact despite rounding errors.
    means = (
        least(greatest(avg(col), F.min(col)), F.max(col)) for col in _SCALED_FEATURES
    )
    rows = sorted(
        customers.groupBy(segment)
        .agg(array(*means).alias("mean"), count_if(is_reassigned).alias("moved"))
        .collect()
    )
    return [tuple(row.mean) for row in rows], sum(row.moved for row in rows)


def _find_farthest_point(customers: DataFrame, centroids: list[Point]) -> list[Point]:
    """Return the point farthest from its nearest centroid, or ``[]`` if all distances are zero."""
    distance = _nearest_centroid(centroids).distance
    ranked = (
        customers.filter(distance > 0)
        .orderBy(distance.desc(), *_SCALED_FEATURES)
        .select(*_SCALED_FEATURES)
    )
    return [tuple(point) for point in ranked.take(1)]


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        diffs = (
            f"({col} - ({value!r}D))" for col, value in zip(_SCALED_FEATURES, centroid)
        )
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
    return expr(f"array_min(array({', '.join(candidates)}))")
