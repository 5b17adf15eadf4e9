"""Synthetic data jobs that take their input rows, table sizes and vocabulary from a data folder."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from starmart.functions.draws import DEFAULT_SEED, SeededRandom
from starmart.functions.measures import zero_if_null
from starmart.operators.assignment import SamplingPool, SupplierPool
from starmart.operators.cleaning import passes_cleaning
from starmart.operators.frames import collect_lookup, union_all
from starmart.operators.sampling import sample_exact
from starmart.operators.validation import is_accepted
from starmart.plans.loading.rebuild import validate_exports
from starmart.plans.synthetic.dataset import Recipe, make_dimensions, write_dataset
from starmart.plans.synthetic.defects import DefectCounts, spoil
from starmart.plans.synthetic.dimensions import Period, plan_coverage
from starmart.plans.synthetic.profile import RequestProfile, measure_profile
from starmart.plans.synthetic.requests import (
    sample_request_time,
    make_requests,
    resample_outcomes,
)
from starmart.plans.synthetic.vocabulary import Vocabulary
from starmart.schema import DIMENSIONS, EXPORTED_TABLES, REQUESTS, TableSpec
from starmart.session import run_concurrently
from starmart.sources.csv_files import ExportFolder
from starmart.sources.scratch import materialize, create_scratch_folder
from starmart.sources.tables import DataFolder


def generate_dataset(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a dirty export sized like the source tables and return validation counts per table."""
    data = DataFolder(spark, data_dir)
    export_dir = create_scratch_folder(spark, "generated")
    write_dataset(
        spark, export_dir, data, _infer_dataset_config(data, EXPORTED_TABLES, seed)
    )
    return union_all(
        validated.labelled.agg(
            lit(spec.name).alias("table_name"),
            zero_if_null(F.sum("copies")).alias("records"),
            count_distinct(spec.key).alias("distinct_ids"),
            count_if(passes_cleaning(spec)).alias("cleaned_rows"),
            count_if(passes_cleaning(spec) & ~is_accepted()).alias("rejected_rows"),
        )
        for spec, validated in validate_exports(
            ExportFolder(spark, export_dir).exports()
        ).items()
    )


def generate_dimensions(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate and union customers, suppliers and operators, matching the source row counts."""
    data = DataFolder(spark, data_dir)
    config = _infer_dataset_config(data, DIMENSIONS, seed)
    tables = make_dimensions(spark, Vocabulary.from_lookups(data), config)
    category_renames = {"supply_category": "category", "service_category": "category"}
    entity_dfs = (
        df.withColumnsRenamed({spec.key: "entity_id", **category_renames}).withColumn(
            "entity", lit(spec.entity)
        )
        for spec, df in zip(DIMENSIONS, tables)
    )
    return union_all(entity_dfs, fill_missing=True).select(
        "entity_id", "entity", "zone", "signup_date", "category", "supplier_name"
    )


def generate_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    profile: RequestProfile = RequestProfile(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate requests that reference the source dimensions, matching the source request count."""
    data = DataFolder(spark, data_dir)
    tables = map(data.table, ("customers", "suppliers", "operators", "service_types"))
    return make_requests(
        data.table("requests").count(), *tables, Period(), seed, profile
    )


def generate_lookalike_requests(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate requests using the weekday, hour, status and amount profile of the source data."""
    profile = measure_profile(DataFolder(spark, data_dir).table("requests"))
    return generate_requests(spark, data_dir, profile=profile, seed=seed)


def assign_random_customer(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each request a uniformly sampled customer and that customer's zone."""
    data = DataFolder(spark, data_dir)
    pool = SamplingPool(
        data.table("customers").select("customer_id", "zone"), ["customer_id"]
    )
    return pool.draw(
        data.table("requests").select("request_id"), SeededRandom(REQUESTS.key, seed)
    )


def assign_operator_in_zone(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each request a uniformly sampled operator from its customer's zone."""
    data = DataFolder(spark, data_dir)
    joined_df = data.table("requests").join(
        data.table("customers"), "customer_id", "left"
    )
    pool = SamplingPool(data.table("operators"), ["operator_id"], ["zone"])
    result_df = pool.draw(
        joined_df.select("request_id", "zone"), SeededRandom(REQUESTS.key, seed)
    )
    return result_df.select("request_id", "zone", "operator_id", "service_category")


def assign_supplier_weighted(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each request a supplier in its operator's zone, favouring preferred categories."""
    data = DataFolder(spark, data_dir)
    base_cols = ("request_id", "zone", "service_category")
    joined_df = data.table("requests").join(
        data.table("operators"), "operator_id", "left"
    )
    pool = SupplierPool(
        data.table("suppliers").drop("supplier_name"), data.table("service_types")
    )
    result_df = pool.draw(
        joined_df.select(*base_cols), SeededRandom(REQUESTS.key, seed)
    )
    return result_df.select(*base_cols, "supplier_id", "supply_category")


def draw_request_times(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a new timestamp for each request, weighted by weekday and hour."""
    timestamp = sample_request_time(SeededRandom(REQUESTS.key, seed), Period()).alias(
        "requested_at"
    )
    return DataFolder(spark, data_dir).table("requests").select("request_id", timestamp)


def draw_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    report: Observation | None = None,
) -> DataFrame:
    """Resample request statuses, durations and amounts, using each service's duration bounds."""
    data = DataFolder(spark, data_dir)
    requests = data.table("requests").select("request_id", "operator_id")
    bounds = data.table("service_types").drop("preferred_supplies")
    result_df = resample_outcomes(
        requests, data.table("operators").drop("zone"), bounds, seed, report
    )
    return result_df.select(
        "request_id", "service_category", "status", "duration_min", "amount"
    )


def ensure_zone_coverage(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reassign as few suppliers as possible so that every service zone has at least one."""
    data = DataFolder(spark, data_dir)
    suppliers = data.table("suppliers")
    zones = [row.zone for row in collect_lookup(data.table("service_zones"))]
    old = col("zone")
    new = plan_coverage(suppliers, zones, SeededRandom("supplier_id", seed)).zone
    return suppliers.select(
        "supplier_id",
        old.alias("old_zone"),
        new.alias("zone"),
        (new != old).alias("moved"),
    )


def sample_requests_exact(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly 10% of the requests, rounded down."""
    requests = DataFolder(spark, data_dir).table("requests")
    return sample_exact(
        requests, requests.count() // 10, SeededRandom(REQUESTS.key, seed)
    )


def inject_defects(
    spark: SparkSession,
    data_dir: str,
    *,
    defects: DefectCounts = DefectCounts(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Materialize the requests as strings with injected defects and count each row's ``copies``."""
    requests = DataFolder(spark, data_dir).table("requests")
    dirty_df = materialize(spoil(requests, defects, seed), "dirty-requests")
    return dirty_df.groupBy(*dirty_df.columns).agg(F.count("*").alias("copies"))


def _infer_dataset_config(
    data: DataFolder, specs: tuple[TableSpec, ...], seed: int
) -> Recipe:
    """Build a dataset config whose row counts match the source tables."""
    counts = run_concurrently(
        data.spark, [data.table(spec.name).count for spec in specs]
    )
    return Recipe(**{spec.name: count for spec, count in zip(specs, counts)}, seed=seed)
