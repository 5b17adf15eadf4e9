"""Fuzzy detection of duplicate suppliers, whose revenue gets split in rankings by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.functions.text import lower_case
from starmart.operators.components import connected_components, with_component
from starmart.operators.spelling import link_similar_texts
from starmart.sources.scratch import materialize


def duplicate_groups(suppliers: DataFrame) -> DataFrame:
    """Return each supplier's ``group_id`` (the smallest id in its group) and ``group_size``.

    Suppliers in the same zone are linked if their lowercased names are within edit distance 1, and
    each connected component forms a group. Names are deduplicated first, so that even a very
    frequent name is matched only once.
    """
    normalized_df = suppliers.withColumn("name", lower_case(col("supplier_name")))
    distinct_names = materialize(
        normalized_df.groupBy("zone", "name").agg(
            F.min("supplier_id").alias("first_id"), count("*").alias("copies")
        ),
        "spellings",
    )
    edges = link_similar_texts(distinct_names, "first_id", "name", within="zone")
    name_components = with_component(
        distinct_names, "first_id", connected_components(edges)
    )
    groups = name_components.groupBy("component").agg(
        F.min("first_id").alias("group_id"), F.sum("copies").alias("group_size")
    )
    name_groups = name_components.join(
        materialize(groups, "supplier-groups"), "component"
    )
    return normalized_df.join(name_groups, ["zone", "name"]).select(
        "supplier_id", "group_id", "group_size"
    )
