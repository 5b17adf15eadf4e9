"""Supply usage by service category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, lit

from starmart.functions.measures import request_count
from starmart.sources.scratch import materialize


def compute_affinity(view: DataFrame, service_types: DataFrame) -> DataFrame:
    """Compute each supply category's ``share`` of a service's requests and its ``lift``.

    A lift above 1 means that the service uses the category more often than services do overall.
    ``is_preferred`` flags categories listed in the service's preferred supplies.
    """
    pair_counts = materialize(
        view.groupBy("service_category", "supply_category").agg(request_count()),
        "supply-pairs",
    )
    service_totals = pair_counts.groupBy("service_category").agg(
        F.sum("requests").alias("of_service")
    )
    supply_totals = pair_counts.groupBy("supply_category").agg(
        F.sum("requests").alias("of_supply")
    )
    share = col("requests") / col("of_service")
    baseline_share = col("of_supply") / pair_counts.agg(F.sum("requests")).scalar()
    is_preferred = array_contains("preferred_supplies", col("supply_category"))
    return (
        pair_counts.join(service_totals, "service_category")
        .join(supply_totals, "supply_category")
        .join(service_types, "service_category", "left")
        .select(
            *pair_counts.columns,
            share.alias("share"),
            (share / baseline_share).alias("lift"),
            coalesce(is_preferred, lit(False)).alias("is_preferred"),
        )
    )
