"""Generate a complete, consistent test export with deliberate data quality defects."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.draws import DEFAULT_SEED
from starmart.plans.synthetic import dimensions
from starmart.plans.synthetic.defects import DefectCounts, spoil
from starmart.plans.synthetic.dimensions import NumberedCustomers, Period
from starmart.plans.synthetic.profile import RequestProfile
from starmart.plans.synthetic.requests import make_requests
from starmart.plans.synthetic.vocabulary import Vocabulary
from starmart.schema import EXPORTED_TABLES, REQUESTS
from starmart.session import run_concurrently
from starmart.sources.csv_files import ExportVersion, ExportFolder
from starmart.sources.scratch import scratch_scope
from starmart.sources.tables import Tables


@dataclass(frozen=True)
class Recipe:
    """Row counts, date range, distributions, defects and seed that define a synthetic dataset."""

    customers: int = 500
    suppliers: int = 350
    operators: int = 500
    requests: int = 600
    period: Period = Period()
    profile: RequestProfile = RequestProfile()
    defects: DefectCounts = DefectCounts()
    seed: int = DEFAULT_SEED


def make_dimensions(
    spark: SparkSession, vocabulary: Vocabulary, recipe: Recipe
) -> list[DataFrame]:
    """Generate the customer, supplier and operator dimensions for the given configuration."""
    seed = recipe.seed
    jobs = [
        partial(
            dimensions.make_customers,
            spark,
            recipe.customers,
            vocabulary,
            recipe.period,
            seed,
        ),
        partial(dimensions.make_suppliers, spark, recipe.suppliers, vocabulary, seed),
        partial(dimensions.make_operators, spark, recipe.operators, vocabulary, seed),
    ]
    return run_concurrently(spark, jobs)


@scratch_scope()
def write_dataset(
    spark: SparkSession, folder: str, lookups: Tables, recipe: Recipe
) -> ExportVersion:
    """Overwrite the export in ``folder`` with four generated CSV tables.

    Args:
        lookups: Provides the ``service_zones``, ``service_types`` and ``name_words`` tables.
    """
    vocabulary = Vocabulary.from_lookups(lookups)
    customers, *providers = dimension_tables = make_dimensions(
        spark, vocabulary, recipe
    )
    # With this many suppliers and operators, every zone has at least one of each.
    if vocabulary.services and 0 < len(vocabulary.zones) <= min(
        recipe.suppliers, recipe.operators
    ):
        customers = NumberedCustomers(recipe.customers, vocabulary, recipe.seed)
    requests = make_requests(
        recipe.requests,
        customers,
        *providers,
        lookups.table("service_types"),
        recipe.period,
        recipe.seed,
        recipe.profile,
        recipe.suppliers,
        recipe.operators,
    )
    # Defect sampling depends only on the IDs, which are known without generating the requests.
    request_ids = dimensions.sequence_ids(spark, REQUESTS, recipe.requests)
    tables = [
        *dimension_tables,
        spoil(requests, recipe.defects, recipe.seed, ids=request_ids),
    ]
    return ExportFolder(spark, folder).write(
        {spec.name: df for spec, df in zip(EXPORTED_TABLES, tables)}
    )
