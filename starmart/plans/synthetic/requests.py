"""Generate synthetic requests with realistic timestamps and outcomes."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    expr,
    isnotnull,
    least,
    pmod,
    weekday,
    when,
)

from starmart.functions.dates import date_literal, add_minutes
from starmart.functions.draws import SeededRandom
from starmart.operators.assignment import SamplingPool, SupplierPool
from starmart.operators.frames import observe_metrics
from starmart.plans.synthetic.dimensions import NumberedCustomers, Period, sequence_ids
from starmart.plans.synthetic.profile import RequestProfile
from starmart.schema import AMOUNT_TYPE, CANCELLED, COMPLETED, LATE, REQUESTS
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize


def sample_request_time(
    rng: SeededRandom, period: Period, profile: RequestProfile = RequestProfile()
) -> Column:
    """Sample a timestamp using the profile's weekday and hour weights.

    A uniformly sampled date is shifted forward to the sampled weekday, capped at the period's end.
    """
    base_date = rng.day("day", period.start, period.end)
    offset_days = pmod(
        rng.weighted("weekday", profile.weekdays) - weekday(base_date), 7
    )
    day = least(date_add(base_date, offset_days), date_literal(period.end))
    return add_minutes(
        day, rng.weighted("hour", profile.hours) * 60 + rng.below("minute", 60)
    )


def sample_outcomes(
    df: DataFrame, rng: SeededRandom, profile: RequestProfile = RequestProfile()
) -> DataFrame:
    """Sample a status, duration and amount for rows with ``min_minutes`` and ``max_minutes``.

    Completed requests stay within those bounds, and late ones take up to twice the upper bound.
    Cancelled requests have a null duration and a zero amount.
    """
    status = col("status")
    max_minutes = col("max_minutes").cast("bigint")
    on_time_minutes = rng.between("duration", col("min_minutes"), max_minutes)
    late_minutes = rng.between("duration", max_minutes + 1, max_minutes * 2)
    minutes = when(status == COMPLETED, on_time_minutes).when(
        status == LATE, late_minutes
    )
    cents = rng.between(
        "amount", round(profile.min_amount * 100), round(profile.max_amount * 100)
    )
    amount = when(status == CANCELLED, 0).otherwise(cents).cast("bigint") * expr(
        "0.01BD"
    )
    return df.withColumn(
        "status", rng.weighted("status", profile.statuses)
    ).withColumns(
        {"duration_min": minutes.cast("int"), "amount": amount.cast(AMOUNT_TYPE)}
    )


def resample_outcomes(
    requests: DataFrame,
    operators: DataFrame,
    service_types: DataFrame,
    seed: int,
    report: Observation | None = None,
) -> DataFrame:
    """Sample new outcomes for existing requests.

    Requests whose service has no duration bounds are dropped. They are counted in the same pass
    and exposed as the ``left_out`` metric of ``report``.
    """
    df = requests.join(
        operators.join(service_types, "service_category"), "operator_id", "left"
    )
    has_bounds = isnotnull("service_category")
    observed_df = observe_metrics(df, report, left_out=count_if(~has_bounds))
    return sample_outcomes(
        observed_df.filter(has_bounds), SeededRandom(REQUESTS.key, seed)
    )


def make_requests(
    count: int,
    customers: DataFrame | NumberedCustomers,
    suppliers: DataFrame,
    operators: DataFrame,
    service_types: DataFrame,
    period: Period,
    seed: int,
    profile: RequestProfile = RequestProfile(),
    supplier_count: int | None = None,
    operator_count: int | None = None,
) -> DataFrame:
    """Generate requests whose customer, operator and supplier share a zone.

    Customers are sampled uniformly from those in zones with both an operator and a supplier.
    Operators are sampled uniformly within the zone, excluding those whose service has no duration
    bounds. Suppliers in the zone are weighted towards the service's preferred categories.

    The result includes ``zone`` and the operator's ``service_category``, and is empty if no
    customer is eligible. ``NumberedCustomers`` are not filtered, so they must all be in served
    zones. Passing ``supplier_count`` or ``operator_count`` saves a scan.
    """
    spark = suppliers.sparkSession
    rng = SeededRandom(REQUESTS.key, seed)
    operators_df = operators.join(
        service_types.drop("preferred_supplies"), "service_category"
    )
    suppliers_df = suppliers.select("supplier_id", "supply_category", "zone")

    def build_customer_pool() -> SamplingPool | NumberedCustomers:
        if isinstance(customers, NumberedCustomers):
            return customers
        zones = (
            operators_df.select("zone")
            .distinct()
            .intersect(suppliers_df.select("zone").distinct())
        )
        eligible_df = customers.join(
            materialize(zones, "served-zones"), "zone", "left_semi"
        )
        return SamplingPool(eligible_df.select("customer_id", "zone"), ["customer_id"])

    pools = run_concurrently(
        spark,
        [
            build_customer_pool,
            lambda: SamplingPool(
                operators_df, ["operator_id"], ["zone"], operator_count
            ),
            lambda: SupplierPool(
                suppliers_df, service_types, known_rows=supplier_count
            ),
        ],
    )
    df = sequence_ids(spark, REQUESTS, count if pools[0].size else 0)
    for pool in pools:
        df = pool.draw(df, rng)
    requests = df.withColumn("requested_at", sample_request_time(rng, period, profile))
    return sample_outcomes(requests, rng, profile).select(
        *REQUESTS.columns, "zone", "service_category"
    )
