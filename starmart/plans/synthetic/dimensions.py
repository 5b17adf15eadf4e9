"""Synthetic customer, supplier and operator dimensions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    min_by,
    replace,
    struct,
    when,
)

from starmart.functions.draws import SeededRandom
from starmart.operators.frames import literal
from starmart.plans.synthetic.vocabulary import Vocabulary
from starmart.schema import CUSTOMERS, OPERATORS, REQUESTS, SUPPLIERS, TableSpec

log = logging.getLogger(__name__)

# ID prefix for each table.
ID_PREFIXES = {CUSTOMERS: "CL", SUPPLIERS: "FR", OPERATORS: "OP", REQUESTS: "RQ"}

MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Period:
    """Date range for test data, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date = date(2026, 1, 1)
    end: date = date(2026, 9, 30)

    def __post_init__(self):
        if self.end <= self.start:
            raise ValueError(f"The period must end after it starts, on {self.start}")


@dataclass(frozen=True)
class CoveragePlan:
    """Zone reassignments that aim to give every zone at least one row of a dimension.

    Attributes:
        zone: Expression for each row's zone after reassignment.
        uncovered: Zones left empty because there were too few rows to reassign.
    """

    zone: Column
    uncovered: list[str]


@dataclass(frozen=True)
class NumberedCustomers:
    """Samples the customers of ``make_customers``, deriving ID and zone from a sequence number."""

    size: int
    words: Vocabulary
    seed: int

    def draw(self, df: DataFrame, rng: SeededRandom) -> DataFrame:
        """Add a uniformly sampled ``customer_id`` and that customer's ``zone``."""
        number = rng.between(CUSTOMERS.key, 1, max(self.size, 1))
        zone = _random_choice(
            SeededRandom(CUSTOMERS.key, self.seed), "zone", self.words.zones
        )
        with_customer = df.withColumn(CUSTOMERS.key, _format_id(CUSTOMERS, number))
        return with_customer.withColumn("zone", zone)


def sequence_ids(spark: SparkSession, spec: TableSpec, count: int) -> DataFrame:
    """Generate IDs 1 to ``count`` with the table's prefix, zero-padded to at least four digits."""
    parallelism = spark.sparkContext.defaultParallelism
    rows_per_task = min(max(count / parallelism, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK)
    numbers = spark.range(
        1, count + 1, numPartitions=max(ceil(count / rows_per_task), 1)
    )
    return numbers.select(_format_id(spec, col("id")).alias(spec.key))


def make_customers(
    spark: SparkSession, count: int, words: Vocabulary, period: Period, seed: int
) -> DataFrame:
    """Generate customers with a uniformly sampled zone and signup date."""
    rng = SeededRandom(CUSTOMERS.key, seed)
    return sequence_ids(spark, CUSTOMERS, count).withColumns(
        {
            "zone": _random_choice(rng, "zone", words.zones),
            "signup_date": rng.day("signup_date", period.start, period.end),
        }
    )


def make_suppliers(
    spark: SparkSession, count: int, words: Vocabulary, seed: int
) -> DataFrame:
    """Generate suppliers across all zones, named with a category prefix, surname and legal form."""
    rng = SeededRandom(SUPPLIERS.key, seed)
    prefixes = literal(words.prefixes, "map<string, array<string>>")[
        col("supply_category")
    ]
    name = concat_ws(
        " ",
        rng.one_of("prefix", prefixes),
        _random_choice(rng, "surname", words.surnames),
        _random_choice(rng, "legal_form", words.legal_forms),
    )
    return (
        _assign_zones(sequence_ids(spark, SUPPLIERS, count), words.zones, rng)
        .withColumn(
            "supply_category",
            _random_choice(rng, "supply_category", list(words.prefixes)),
        )
        .withColumn("supplier_name", replace(name, lit('"')))
        .select(*SUPPLIERS.columns)
    )


def make_operators(
    spark: SparkSession, count: int, words: Vocabulary, seed: int
) -> DataFrame:
    """Generate operators across all zones, each with a uniformly sampled service category."""
    rng = SeededRandom(OPERATORS.key, seed)
    with_zone = _assign_zones(sequence_ids(spark, OPERATORS, count), words.zones, rng)
    return with_zone.withColumn(
        "service_category", _random_choice(rng, "service_category", words.services)
    )


def plan_coverage(
    df: DataFrame, zones: Sequence[str], rng: SeededRandom
) -> CoveragePlan:
    """Plan to reassign one random row to each empty zone in ``zones``, leaving the rest unchanged.

    One row per covered zone is reserved, so no reassignment empties a listed zone. At most one ID
    per listed zone is collected to the driver, and the reassignments are applied as a column
    expression, so the table is never shuffled.
    """
    key, zone = col(rng.key), col("zone")
    reserved_id = min_by(key, struct(rng.bits("stay"), key))
    reserved_by_zone = dict(
        df.filter(zone.isin(*zones)).groupBy(zone).agg(reserved_id).collect()
    )
    empty_zones = sorted(set(zones) - set(reserved_by_zone))

    candidates = (
        df.filter(~key.isin(*reserved_by_zone.values()))
        .orderBy(rng.bits("move"), key)
        .select(key)
    )
    reassignments = (
        {
            row[0]: target
            for row, target in zip(candidates.take(len(empty_zones)), empty_zones)
        }
        if empty_zones
        else {}
    )
    uncovered = empty_zones[len(reassignments) :]
    if uncovered:
        log.warning("Too few rows with a %s to cover the zones %s", rng.key, uncovered)
    return CoveragePlan(
        coalesce(literal(reassignments, "map<string, string>")[key], zone), uncovered
    )


def _format_id(spec: TableSpec, number: Column) -> Column:
    digits = number.cast("string")
    padded = when(number < 1_000, lpad(digits, 4, "0")).otherwise(digits)
    return concat(lit(ID_PREFIXES[spec]), padded)


def _assign_zones(ids: DataFrame, zones: Sequence[str], rng: SeededRandom) -> DataFrame:
    with_zone = ids.withColumn("zone", _random_choice(rng, "zone", zones))
    return with_zone.withColumn("zone", plan_coverage(with_zone, zones, rng).zone)


def _random_choice(rng: SeededRandom, salt: str, values: Sequence[str]) -> Column:
    return rng.one_of(salt, literal(values, "array<string>"))
