"""Business rule checks for the stored tables. These rules are not enforced at load time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from starmart.functions.measures import is_served, request_count, revenue, zero_if_null
from starmart.operators.frames import stack, union_all
from starmart.schema import (
    COMPLETED,
    CUSTOMERS,
    DIMENSIONS,
    LATE,
    OPERATORS,
    SUPPLIERS,
    TableSpec,
)
from starmart.sources.tables import Tables


def zone_coherence(tables: Tables) -> DataFrame:
    """Aggregate requests and revenue by customer, operator and supplier zone, which should match.

    A zone is null if the request has no matching row in that dimension.
    """
    requests = tables.table("requests")
    zone_columns = []
    for spec in (CUSTOMERS, OPERATORS, SUPPLIERS):
        zone_columns.append(f"{spec.entity}_zone")
        zone_lookup = tables.table(spec.name).select(
            spec.key, col("zone").alias(zone_columns[-1])
        )
        requests = requests.join(zone_lookup, spec.key, "left")
    customer_zone, operator_zone, supplier_zone = map(col, zone_columns)
    zones_match = coalesce(
        (customer_zone == operator_zone) & (operator_zone == supplier_zone), lit(False)
    )
    return requests.groupBy(*zone_columns).agg(
        zones_match.alias("coherent"), request_count(), revenue()
    )


def outcome_rule_violations(
    requests: DataFrame, operators: DataFrame, service_types: DataFrame
) -> DataFrame:
    """Check duration and amount against status; return one row per request and violated ``rule``.

    A completed request's duration must be within its category's bounds. A late request's must be
    above the upper bound and at most twice that. A cancelled request must have no duration and a
    zero or null amount.
    """
    status = col("status")
    duration = col("duration_min")
    min_minutes = col("min_minutes")
    max_minutes = col("max_minutes").cast("bigint")
    rules = {
        "no_bounds": min_minutes.isNull(),
        "cancelled_with_duration": ~is_served() & duration.isNotNull(),
        "cancelled_with_amount": ~is_served() & (col("amount") != 0),
        "missing_duration": is_served() & duration.isNull(),
        "completed_out_of_range": (status == COMPLETED)
        & ~duration.between(min_minutes, max_minutes),
        "late_out_of_range": (status == LATE)
        & ~duration.between(max_minutes + 1, max_minutes * 2),
    }
    violated_rule = explode(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    detail_columns = ("status", "amount", "duration_min", "min_minutes", "max_minutes")
    return (
        requests.join(operators, "operator_id", "left")
        .join(service_types, "service_category", "left")
        .select("request_id", violated_rule.alias("rule"), *detail_columns)
        .filter(isnotnull("rule"))
    )


def coverage_gaps(tables: Tables, service_zones: DataFrame) -> DataFrame:
    """Return service zones ``lacking`` a supplier or operator, with their ``customers`` count."""
    entity_zones = union_all(
        tables.table(spec.name).select("zone", lit(spec.name).alias("source"))
        for spec in DIMENSIONS
    )
    zone_counts = entity_zones.groupBy("zone").agg(
        *(count_if(col("source") == spec.name).alias(spec.name) for spec in DIMENSIONS)
    )
    coverage_exprs = {
        spec.entity: [zero_if_null(spec.name).alias("present")]
        for spec in (SUPPLIERS, OPERATORS)
    }
    return (
        service_zones.join(zone_counts, "zone", "left")
        .select(
            "zone",
            stack("lacking", coverage_exprs),
            zero_if_null("customers").alias("customers"),
        )
        .filter(col("present") == 0)
        .drop("present")
    )


def find_inactive_rows(tables: Tables, spec: TableSpec) -> DataFrame:
    """Return dimension rows with no served requests, with their ``cancelled_requests`` count."""
    request_counts = (
        tables.table("requests")
        .groupBy(spec.key)
        .agg(request_count(), count_if(is_served()).alias("served"))
    )
    return (
        tables.table(spec.name)
        .join(request_counts, spec.key, "left")
        .filter(zero_if_null("served") == 0)
        .select(
            lit(spec.entity).alias("entity"),
            col(spec.key).alias("entity_id"),
            "zone",
            zero_if_null("requests").alias("cancelled_requests"),
        )
    )
