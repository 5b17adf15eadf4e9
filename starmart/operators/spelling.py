"""Fuzzy matching of strings that differ by one insertion, deletion or substitution.

Two such strings match the same single-wildcard pattern: ``verde``, ``varde`` and ``vrde`` all match
``v?rde``, the last with an empty wildcard. Conversely, any two strings that match a pattern are
within one edit of each other. Grouping by pattern therefore avoids pairwise comparisons.

Generating every pattern would be quadratic in string length. Instead, patterns of a given length
are split into windows whose width is about the square root of that length. The text outside a
window is the blocking key (the ``frame`` column), and only strings that share a blocking key are
expanded to every wildcard position inside the window. Blocking keys are hashed with SHA-256 to keep
shuffled rows small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    lit,
    overlay,
    sequence,
    sha2,
    sqrt,
    struct,
    unhex,
)

from starmart.operators.components import link_by_shared_value
from starmart.sources.scratch import materialize


def link_similar_texts(
    df: DataFrame, node_col: str, text_col: str, within: str
) -> DataFrame:
    """Return edges connecting nodes with the same ``within`` value and texts within one edit."""
    blocks = materialize(_wildcard_patterns(df, node_col, text_col, within), "frames")
    shared_keys = (
        blocks.groupBy("frame").count().filter(col("count") > 1).select("frame")
    )
    candidates = blocks.join(
        materialize(shared_keys, "shared-frames"), "frame", "left_semi"
    )

    window_text = col("inside")
    pos = col("place")
    wildcard_len = col("covered")
    positions = explode(sequence(lit(0), F.length(window_text) - wildcard_len))
    pattern = struct(
        "frame", pos, _remove_substring(window_text, pos, wildcard_len).alias("rest")
    )
    patterns = candidates.withColumn("place", positions).select(
        node_col, pattern.alias("pattern")
    )
    return link_by_shared_value(patterns, node_col, "pattern")


def _wildcard_patterns(
    df: DataFrame, node_col: str, text_col: str, within: str
) -> DataFrame:
    """Return each text's blocking keys (``frame``), with the substring ``inside`` each window.

    ``covered`` is the number of characters that the wildcard matches: one or zero.
    """
    text = col(text_col)
    wildcard_len = col("covered")
    pattern_len = col("pattern_length")
    start = col("start")
    width = ceil(sqrt(pattern_len)).cast("int")
    windows = (
        df.withColumn("covered", explode(lit([0, 1])))
        .withColumn("pattern_length", F.length(text) + 1 - wildcard_len)
        .filter(pattern_len > 0)
        .withColumn("start", explode(sequence(lit(0), pattern_len - 1, width)))
    )
    span = width - 1 + wildcard_len
    outside_text = _remove_substring(text, start, span)
    blocking_key = concat_ws(
        ":", pattern_len, start, F.length(within), within, outside_text
    )
    return windows.select(
        node_col,
        unhex(sha2(blocking_key, 256)).alias("frame"),
        text.substr(start + 1, span).alias("inside"),
        wildcard_len,
    )


def _remove_substring(text: Column, start: Column, length: Column) -> Column:
    """Remove ``length`` characters from ``text`` at the zero-based offset ``start``."""
    return overlay(text, lit(""), start + 1, length)
