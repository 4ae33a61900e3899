"""Deduplication to one document per near-duplicate group, independent of the method that found the groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimlens.functions.sql import aggregate_by
from claimlens.llm.rows import nest_columns, unnest_columns
from claimlens.operators.skew import (
    HOT_ROWS,
    find_hot_keys_from_counts,
    salted_left_join,
)
from claimlens.storage import materialize_table

# Key that identifies and orders documents: null ids sort last, and a hash of the text breaks ties.
DOC_KEY_EXPR = "struct(doc_id IS NULL AS lacks_id, coalesce(doc_id, 0) AS id, xxhash64(text) AS text_hash)"


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the first document per group, given each row's key (``name``) and its group's smallest (``first_name``).

    The texts are shuffled only if the materialized keys to drop are too large to broadcast. In that case, hot keys are
    salted across tasks, whether their rows are kept or dropped.
    """
    key_stats = aggregate_by(
        groups, ["name"], copies="count(*)", goes="bool_or(name > first_name)"
    )
    flagged_keys = materialize_table(key_stats.filter(f"goes OR copies > {HOT_ROWS}"))
    hot_keys = find_hot_keys_from_counts(flagged_keys, "name", "copies")
    joined = salted_left_join(
        nest_columns(docs, name=expr(DOC_KEY_EXPR)),
        flagged_keys.drop("copies"),
        "name",
        "spark_partition_id()",
        hot_keys,
    )
    return unnest_columns(joined.filter("goes IS NOT TRUE"))
