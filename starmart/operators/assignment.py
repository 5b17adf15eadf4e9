"""Assign each row a random member of another table, sampling with replacement.

Members are indexed, each row samples an index, and the two are equi-joined. Each row therefore
matches only one member regardless of zone size, and the join key is evenly distributed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
    struct,
)

from starmart.functions.draws import SeededRandom
from starmart.functions.measures import zero_if_null
from starmart.operators.ordering import running_count, with_running_aggregates
from starmart.sources.scratch import materialize, materialize_with_metric

PREFERRED_WEIGHT = 5


class SamplingPool:
    """A table to sample from, with its members indexed from 0 within each group.

    Args:
        members: The table to sample from. ``draw`` adds all of its columns to the input rows.
        order: The sort columns that determine the indices. The last one is the table's key.
        group: The columns on which a row and its sampled member must match.
        known_rows: An upper bound on the number of members, if known without counting.

    Attributes:
        size: The total number of members across all groups.
    """

    def __init__(
        self,
        members: DataFrame,
        order: Sequence[str],
        group: Sequence[str] = (),
        known_rows: int | None = None,
    ):
        self._key = order[-1]
        self._group = list(group)
        indexed = with_running_aggregates(
            members, group, order, known_rows, slot=running_count()
        )
        self._members, self.size = materialize_with_metric(indexed, "pool", count("*"))
        if group:
            sizes = self._members.groupBy(*group).agg(count("*").alias("pool_size"))
            self._sizes = materialize(sizes, "pool-sizes")

    def draw(self, df: DataFrame, rng: SeededRandom) -> DataFrame:
        """Add a uniformly sampled member of each row's group, or nulls if the group is empty."""
        slot = rng.below(self._key, col("pool_size"))
        return self._fetch(self._with_pool_size(df), slot, rng)

    def _with_pool_size(self, df: DataFrame) -> DataFrame:
        if not self._group:
            return df.withColumn("pool_size", lit(self.size or None).cast("long"))
        return df.join(self._sizes, self._group, "left")

    def _fetch(self, df: DataFrame, slot: Column, rng: SeededRandom) -> DataFrame:
        # Salt null slots with negative values that never match, to avoid skew on a null join key.
        unmatched_slot = -1 - rng.below(self._key, 2**31)
        with_slot = df.withColumn("slot", coalesce(slot, unmatched_slot)).drop(
            "pool_size"
        )
        return with_slot.join(self._members, [*self._group, "slot"], "left").drop(
            "slot"
        )


class SupplierPool(SamplingPool):
    """Per-zone supplier pool, weighted toward the suppliers preferred for a row's service.

    Args:
        suppliers: Must include ``supplier_id``, ``supply_category`` and ``zone``.
        service_types: Maps each ``service_category`` to its ``preferred_supplies``.
        weight: The sampling weight of a preferred supplier. All others have weight 1.
    """

    def __init__(
        self,
        suppliers: DataFrame,
        service_types: DataFrame,
        weight: int = PREFERRED_WEIGHT,
        known_rows: int | None = None,
    ):
        if weight < 1:
            raise ValueError("The weight of a suitable supplier must be at least 1")
        super().__init__(
            suppliers, ["supply_category", "supplier_id"], ["zone"], known_rows
        )
        self._bonuses = materialize(
            self._bonus_tickets(service_types, weight - 1), "bonuses"
        )

    def draw(self, df: DataFrame, rng: SeededRandom) -> DataFrame:
        """Add a sampled supplier to each row, based on its ``zone`` and ``service_category``.

        Each row samples an integer below the total weight. The lowest values cover the extra
        weight of preferred suppliers (``bonus_tickets``), followed by one value per supplier.
        """
        weighted = self._with_pool_size(df).join(
            self._bonuses, ["zone", "service_category"], "left"
        )
        extra_weight = zero_if_null("bonus_tickets")
        sample = rng.below(self._key, col("pool_size") + extra_weight)
        selected = get(
            F.filter("categories", lambda category: sample < category.tickets_until), 0
        )
        slot = coalesce(
            selected.first_slot + sample % selected.suppliers, sample - extra_weight
        )
        return self._fetch(weighted, slot, rng).drop("bonus_tickets", "categories")

    def _bonus_tickets(self, service_types: DataFrame, extra_weight: int) -> DataFrame:
        """Compute the cumulative extra weight of the few preferred categories per zone and service.

        ``extra_weight`` applies per supplier. Suppliers are indexed in category order, so each
        category occupies a contiguous range of slots.
        """
        preferences = service_types.select(
            "service_category",
            explode(array_distinct("preferred_supplies")).alias("supply_category"),
        )
        slot_ranges = self._members.groupBy("zone", "supply_category").agg(
            F.min("slot").alias("first_slot"), count("*").alias("suppliers")
        )
        running_window = Window.partitionBy("zone", "service_category").orderBy(
            "first_slot"
        )
        category = struct("tickets_until", "first_slot", "suppliers")
        return (
            slot_ranges.join(preferences, "supply_category")
            .withColumn(
                "tickets_until", F.sum("suppliers").over(running_window) * extra_weight
            )
            .groupBy("zone", "service_category")
            .agg(
                F.max("tickets_until").alias("bonus_tickets"),
                sort_array(collect_list(category)).alias("categories"),
            )
        )
