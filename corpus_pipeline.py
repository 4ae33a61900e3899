"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. Its result is materialized as
Parquet in shared storage, so losing an executor recomputes at most part of one stage. Nulls, empty texts and duplicate
rows are handled as described in each operator's docstring, and empty input produces empty output. The first four stages
preserve all columns, regardless of name, and rows with a null id. Very long texts are read in full, one at a time.

Idle Python workers from one stage stay alive alongside those of the next, so the stages use small Arrow batches.
"""

from pyspark.sql import DataFrame, SparkSession

from claimlens.functions.sql import with_columns
from claimlens.llm import exact_dedup, language, mixing, packing, queries, simhash
from claimlens.llm.texts import ARROW_BATCH_BYTES_CONF, limit_arrow_batch_size
from claimlens.storage import materialize_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents with no letters or an unknown language.

    If no documents are labelled, only those with no letters are dropped.
    """
    limit_arrow_batch_size(spark)
    return language.filter_identified(docs, language.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the one with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the document with the smallest id in each cluster."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source so its share of words matches its weight. Upsampled copies keep their id."""
    return mixing.mix(docs, queries.cycled_rates(mixing.with_size(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return each chunk's token ids, checksum and sequence position."""
    limit_arrow_batch_size(spark)
    return with_columns(
        packing.pack_with_padding_limit(packing.tokenize_and_split(docs)),
        ids_crc32="crc32(ids)",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    The session's original Arrow batch size is restored afterwards.
    """
    docs = queries.documents(spark, sf_dir)
    original_batch_bytes = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    try:
        for _, stage in STAGES:
            docs = materialize_table(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, original_batch_bytes)
    return docs
