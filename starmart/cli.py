"""Generate an export, load it into a warehouse, and report on it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from starmart.catalog import QUERIES
from starmart.operators.star import SLICE_COLUMNS, Selection
from starmart.plans.incremental.whole_export import merge_export
from starmart.plans.loading.rebuild import LoadRefused, rebuild_from_csv
from starmart.plans.reporting import precomputed
from starmart.plans.reporting.adhoc import run_sql
from starmart.plans.reporting.dashboard import ALL_LABELS, sort_for_display, panels
from starmart.plans.synthetic.dataset import Recipe, write_dataset
from starmart.plans.synthetic.dimensions import Period
from starmart.plans.synthetic.example_lookups import ExampleLookups
from starmart.schema import EXPORTED_TABLES
from starmart.session import build_session
from starmart.sources.csv_files import ExportFolder
from starmart.sources.tables import DataFolder
from starmart.sources.warehouse import Warehouse

log = logging.getLogger("starmart")


def generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a reproducible, deliberately dirty CSV export."""
    lookups = (
        DataFolder(spark, options.lookups) if options.lookups else ExampleLookups(spark)
    )
    row_counts = {spec.name: getattr(options, spec.name) for spec in EXPORTED_TABLES}
    config = Recipe(
        **row_counts, period=Period(options.start, options.end), seed=options.seed
    )
    write_dataset(spark, options.export, lookups, config)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a warehouse from a CSV export."""
    load_options = {"strict": options.strict, "null_tokens": options.null}
    rebuild_from_csv(spark, options.export, options.warehouse, **load_options)


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the new, late and corrected rows of a CSV export into a warehouse."""
    exports = ExportFolder(spark, options.export, options.null).exports()
    merge_export(Warehouse(spark, options.warehouse), exports)


def precompute(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the dashboard of every filter choice, so that showing one needs no scan of the fact."""
    precomputed.publish_panels(Warehouse(spark, options.warehouse))


def dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the dashboard of a warehouse for one choice of the filters."""
    release = Warehouse(spark, options.warehouse).current()
    selection = Selection(
        *(parse_filter_value(name, getattr(options, name)) for name in SLICE_COLUMNS)
    )
    get_panels = (
        precomputed.stored_panels if precomputed.is_up_to_date(release) else panels
    )
    sort_for_display(get_panels(release, selection)).show(options.rows, truncate=False)


def parse_filter_value(name: str, value: str) -> str | None:
    """Return the filter value, or None for the "all" label. A ``=`` prefix marks a literal."""
    return None if value == ALL_LABELS[name] else value.removeprefix("=")


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the answer to a SQL query over a warehouse."""
    result = run_sql(Warehouse(spark, options.warehouse).current(), options.statement)
    result.show(options.rows, truncate=False)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=200, help="how many rows to print at most"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(handler: Callable, *arg_names: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name)
        return subparser

    generate_parser = add_command(generate, "export")
    generate_parser.add_argument(
        "--lookups", help="a data folder with your zones, services and words"
    )
    for name in (*(spec.name for spec in EXPORTED_TABLES), "seed"):
        generate_parser.add_argument(
            f"--{name}", type=int, default=getattr(Recipe, name)
        )
    for name in ("start", "end"):
        generate_parser.add_argument(
            f"--{name}", type=date.fromisoformat, default=getattr(Period, name)
        )

    load_parser = add_command(load, "export", "warehouse")
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse to load if any row is bad"
    )
    for ingest_parser in (load_parser, add_command(merge, "export", "warehouse")):
        ingest_parser.add_argument(
            "--null", action="append", default=[], help="a value to read as null"
        )
    add_command(precompute, "warehouse")

    dashboard_parser = add_command(dashboard, "warehouse")
    for name, label in ALL_LABELS.items():
        help_text = f"{label} for all; write ={label} for a value of that name"
        dashboard_parser.add_argument(
            f"--{name.replace('_', '-')}", default=label, help=help_text
        )

    add_command(sql, "warehouse", "statement")

    query_parser = add_command(query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument("data")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if a strict load fails validation."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except LoadRefused as error:
        log.error("%s", error)
        return 1
    return 0
