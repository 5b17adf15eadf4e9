"""Inject the kinds of data quality defects that the cleaning step must fix."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, lit, translate, when

from starmart.functions.draws import SeededRandom
from starmart.functions.text import upper_case
from starmart.operators.sampling import chosen
from starmart.schema import REQUESTS
from starmart.session import run_concurrently
from starmart.sources.csv_files import to_text


@dataclass(frozen=True)
class DefectCounts:
    """Number of requests affected by each defect. If the table has fewer rows, all are affected."""

    upper_case: int = 12
    decimal_comma: int = 8
    duplicates: int = 4


def spoil(
    requests: DataFrame, defects: DefectCounts, seed: int, ids: DataFrame | None = None
) -> DataFrame:
    """Convert requests to text and inject each defect into an independent, uniform sample of rows.

    Rows are duplicated last, so a duplicate has the same defects as its original.

    Args:
        ids: The IDs of ``requests``, if they are cheaper to compute than the full rows.
    """
    rng, ids = SeededRandom(REQUESTS.key, seed), requests if ids is None else ids
    sampling_jobs = [
        partial(chosen, ids, count, rng, defect)
        for defect, count in asdict(defects).items()
    ]
    should_uppercase, should_use_comma, should_duplicate = run_concurrently(
        requests.sparkSession, sampling_jobs
    )

    status, amount = col("status"), col("amount")
    dirty_requests = to_text(requests.select(*REQUESTS.columns)).withColumns(
        {
            "status": when(should_uppercase, upper_case(status)).otherwise(status),
            "amount": when(should_use_comma, translate(amount, ".", ",")).otherwise(
                amount
            ),
        }
    )
    copies = array_repeat(lit(0), when(should_duplicate, 2).otherwise(1))
    return dirty_requests.withColumn("copy", explode(copies)).drop("copy")
