"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. Every
stage but the last filters rows without changing the schema. See the underlying operators for how
nulls, duplicates and ties are handled. Empty input produces no sequences.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import benchmark_overlaps, drop_contaminated
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.quality import fit_quality_model, select_by_quality
from starmart.llm.queries import (
    CLEAN,
    read_corpus_table,
    labels_to_ratings,
    build_packing_plan,
)
from starmart.session import default_settings
from starmart.sources.scratch import stores_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Each Arrow batch is held off-heap by the JVM and again by the Python worker, whose arrays are many
# times larger. Both processes outlive the stage and are slow to release memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Decorate ``stage`` so that the jobs it triggers use small Arrow batches.

    The setting does not apply to lazy work that the caller evaluates later, so a stage that ends
    in a Python UDF must materialize its result.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with default_settings(spark, SMALL_BATCHES):
            return stage(spark, docs, sf_dir)

    return run_stage


@_with_small_arrow_batches
@stores_result
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those a model trained on the corpus labels rates junk or toxic."""
    ratings = labels_to_ratings(read_corpus_table(spark, sf_dir, "labels"))
    model = fit_quality_model(read_corpus_table(spark, sf_dir, "documents"), ratings)
    return select_by_quality(docs, model, min_grade=CLEAN)


@_with_small_arrow_batches
def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document ID in each cluster."""
    return drop_near_duplicates(docs)


@_with_small_arrow_batches
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    overlaps = benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, overlaps)


@_with_small_arrow_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document token a position in a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory.

    Each stage's output is materialized as Parquet in the session's shared directory and deleted
    once the next stage's output has been written.
    """

    @stores_result
    def compute_stage_output(stage_number: int) -> DataFrame:
        docs = (
            compute_stage_output(stage_number - 1)
            if stage_number > 1
            else read_corpus_table(spark, sf_dir, "documents")
        )
        _, stage = STAGES[stage_number - 1]
        return stage(spark, docs, sf_dir)

    return compute_stage_output(len(STAGES))
