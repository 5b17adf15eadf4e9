"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.customers import queries as customers
from starmart.plans.estimates import queries as estimates
from starmart.plans.forecasting import queries as forecasting
from starmart.plans.incremental import queries as incremental
from starmart.plans.loading import queries as loading
from starmart.plans.operations import queries as operations
from starmart.plans.quality import queries as quality
from starmart.plans.reporting import queries as reporting
from starmart.plans.synthetic import queries as synthetic
from starmart.streaming import queries as streaming

_MODULES = (
    loading,
    incremental,
    quality,
    reporting,
    customers,
    operations,
    estimates,
    forecasting,
    synthetic,
    streaming,
)

# Each query takes a SparkSession and the path to a data directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
