"""Test keeping the first document per group when the corpus is skewed by heavily duplicated rows."""

from collections import Counter

from pyspark.sql.functions import col, expr, spark_partition_id

from claimlens.llm import survivors


def test_hot_keys_are_kept_or_dropped_without_partition_skew(spark, like_a_cluster):
    # Documents 0 and 1 are each a third of the rows. Every odd document is a near-duplicate of the preceding even one.
    docs_df = spark.range(36_000, numPartitions=32).selectExpr(
        "IF(id % 3 < 2, id % 3, 2 + id div 3) AS doc_id", "'' text"
    )
    keys_df = docs_df.selectExpr(f"{survivors.DOC_KEY_EXPR} AS name")
    groups_df = keys_df.withColumn(
        "first_name", col("name").withField("id", expr("name.id div 2 * 2"))
    )
    deduped_rows = (
        survivors.keep_first_per_group(docs_df, groups_df)
        .select("doc_id", spark_partition_id().alias("task"))
        .collect()
    )
    assert Counter(row.doc_id for row in deduped_rows) == {
        0: 12_000,
        **dict.fromkeys(range(2, 12_002, 2), 1),
    }
    assert (
        max(Counter(row.task for row in deduped_rows if row.doc_id == 0).values())
        < 4000
    )
