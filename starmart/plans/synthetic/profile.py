"""Distributions for synthetic requests, configured manually or measured from real requests."""

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, weekday, when

from starmart.functions.dates import request_day
from starmart.functions.measures import request_count, served_amount
from starmart.operators.ordering import total, with_running_aggregates
from starmart.schema import CANCELLED, COMPLETED, LATE, STATUSES
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize_with_metric, scratch_scope

log = logging.getLogger(__name__)

# Relative demand by weekday (starting on Monday) and by hour of day (07:00 to 21:00).
WEEKDAY_WEIGHTS = dict(enumerate((3, 3, 3, 3, 3, 1, 0)))
HOUR_WEIGHTS = dict(enumerate((4, 5, 4, 3, 3, 3, 3, 3, 4, 5, 5, 4, 3, 2, 2), start=7))
# The percentage of requests with each status.
STATUS_WEIGHTS = {COMPLETED: 75, CANCELLED: 15, LATE: 10}

# The measured amount range trims 1 / _TAIL_PARTS of the values from each tail.
_TAIL_PARTS = 20


@dataclass(frozen=True)
class RequestProfile:
    """Integer sampling weights by weekday (0 is Monday), hour and status, plus the amount range.

    Raises:
        ValueError: A weight mapping has an unknown key, a negative weight or no positive weight,
            or ``min_amount`` exceeds ``max_amount``.
    """

    weekdays: Mapping[int, int] = field(default_factory=WEEKDAY_WEIGHTS.copy)
    hours: Mapping[int, int] = field(default_factory=HOUR_WEIGHTS.copy)
    statuses: Mapping[str, int] = field(default_factory=STATUS_WEIGHTS.copy)
    min_amount: Decimal = Decimal(20)
    max_amount: Decimal = Decimal(500)

    def __post_init__(self):
        domains = (
            (self.weekdays, range(7)),
            (self.hours, range(24)),
            (self.statuses, STATUSES),
        )
        for weights, domain in domains:
            is_valid = all(
                key in domain and weight >= 0 for key, weight in weights.items()
            )
            if not is_valid or not any(weights.values()):
                raise ValueError(f"{weights} are no weights for {domain}")
        if self.min_amount > self.max_amount:
            raise ValueError(
                f"No amount lies from {self.min_amount} to {self.max_amount}"
            )


@scratch_scope()
def measure_profile(requests: DataFrame) -> RequestProfile:
    """Measure counts by weekday, hour and status, and the exact 5th and 95th percentile amounts.

    Profile fields with no data in ``requests`` keep their defaults.
    """
    jobs = [lambda: _compute_weights(requests), lambda: _amount_bounds(requests)]
    weights, bounds = run_concurrently(requests.sparkSession, jobs)
    profile = RequestProfile(**weights, **bounds)
    log.info("Measured %s", profile)
    return profile


def _compute_weights(requests: DataFrame) -> dict[str, dict]:
    status = when(col("status").isin(*STATUSES), col("status"))
    group_counts = requests.groupBy(
        weekday(request_day()), hour("requested_at"), status
    ).count()
    weights = {"weekdays": Counter(), "hours": Counter(), "statuses": Counter()}
    for *values, count in group_counts.collect():
        for counts, value in zip(weights.values(), values):
            if value is not None:
                counts[value] += count
    return {
        name: dict(sorted(counts.items())) for name, counts in weights.items() if counts
    }


def _amount_bounds(requests: DataFrame) -> dict[str, Decimal]:
    by_amount = (
        requests.groupBy(served_amount().alias("amount")).agg(request_count()).dropna()
    )
    amount_counts, total_count = materialize_with_metric(
        by_amount, "amounts", F.sum("requests")
    )
    if not total_count:
        return {}
    ranked = with_running_aggregates(
        amount_counts, [], ["amount"], smaller=total(col("requests"))
    )
    bounds = (
        F.max(
            when(
                col("smaller") * _TAIL_PARTS < total_count * quantile_index,
                col("amount"),
            )
        ).alias(name)
        for name, quantile_index in (("min_amount", 1), ("max_amount", _TAIL_PARTS - 1))
    )
    return ranked.agg(*bounds).first().asDict()
