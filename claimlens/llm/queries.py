"""Queries that run each operator, with its production settings, on a full table in a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from claimlens.functions.sql import with_columns
from claimlens.llm import (
    context_mixing,
    exact_dedup,
    extraction,
    hard_negatives,
    language,
    minhash,
    mixing,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    unigram,
)
from claimlens.llm.texts import single_blocks, null_to_empty
from claimlens.sources.tables import table_path
from claimlens.storage import materialize_table

NEIGHBOURS, QUERY_EVERY = 20, 20
NUM_SHARDS = 40

# The false negative rate is 3 in 100,000 for pairs at the similarity threshold, and 2 in 10 million at 90 percent.
NEAR_DUPLICATE_CONFIG = minhash.MinHashConfig(
    shingle_words=3, min_percent=85, keys_per_side=15
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size and canonical document of its exact-duplicate group."""
    return exact_dedup.group_duplicates(documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.filter(f"vec_id % {QUERY_EVERY} = 0"),
        NEIGHBOURS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag, learned from heuristics alone."""
    docs = documents(spark, data_dir)
    return quality.with_quality(docs, quality.fit(docs)).select(
        "doc_id", "score", "keep"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    sized_df = mixing.with_size(documents(spark, data_dir))
    sizes_df = materialize_table(
        sized_df.select(
            "doc_id", "source", "size", mixing.sampling_hash().alias("draw")
        )
    )
    plan_df = mixing.with_copy_counts(sizes_df, cycled_rates(sizes_df), col("draw"))
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    content = null_to_empty().cast("binary")
    digests_df = documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("bigint") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    sharded_df = sharding.with_shards(
        with_columns(materialize_table(digests_df), law="'key'"),
        NUM_SHARDS,
        spread_by=["text_crc32"],
    )
    return sharded_df.withColumn(
        "grown_shard", sharding.shard_of("doc_id", NUM_SHARDS + 1)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's token chunks in the packed training sequences."""
    return packing_manifest(documents(spark, data_dir))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = spark.read.parquet(table_path(data_dir, "pages"))
    return with_columns(
        extraction.extract_main_text(pages_df, extraction.build_site_trees(pages_df)),
        n_chars="bigint(length(text))",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context mixing and a unigram baseline, holding a seventh out of training."""
    docs = documents(spark, data_dir).select(
        "doc_id", in_fold(2, of=7).alias("held_out"), "text"
    )
    training_df = docs.filter("NOT held_out")
    with single_blocks(spark):
        model = context_mixing.fit(training_df)
        vocabulary = unigram.count_tokens(training_df)
        # Finalise the context-mixing scores first, because their intermediate columns are larger.
        partial_scores_df = unigram.begin_scores(
            context_mixing.compute_partial_scores(docs, model), vocabulary
        )
        scored_df = unigram.finish_scores(
            context_mixing.finalize_scores(partial_scores_df, model), vocabulary
        )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scored_df.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.group_near_copies(documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training."""
    docs = documents(spark, data_dir).withColumn("held_out", in_fold(1, of=3))
    model = language.fit(docs.filter("NOT held_out"))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its MinHash near-duplicate cluster."""
    return minhash.group_near_duplicates(
        documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return expr(f"crc32(binary(string(doc_id))) % {of} <=> {fold}")


def cycled_rates(sized_df: DataFrame) -> DataFrame:
    """Compute sampling rates that preserve the corpus size, with source weights cycling through 5, 2 and 1."""
    return mixing.with_rates(mixing.with_cycled_weights(mixing.source_sizes(sized_df)))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed chunks, each with a checksum in place of its token ids."""
    columns = ("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens")
    return packing.pack_with_padding_limit(
        packing.tokenize_and_split(docs), columns=columns
    )
