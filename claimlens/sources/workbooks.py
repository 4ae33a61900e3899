"""Ingestion of XLSX filings as rows of cell text.

XLSX archives aren't splittable, so decoding is parallelized across workbooks, one at a time per task. The format caps
a sheet at about a million rows. All later steps, starting with header detection, are distributed across all executors.
"""

from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from claimlens.operators.skew import filter_by_keys
from claimlens.sources import xlsx
from claimlens.storage import materialize_table

# Pickle the decoder by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

DATA_SHEET = "Ind QHP"
FILE_OPTIONS = {"pathGlobFilter": "*.[xX][lL][sS][xX]", "recursiveFileLookup": "true"}

# The file path in the same format as Spark's file listings.
INPUT_FILE_EXPR = "input_file_name() AS listed_as"


def read_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the XLSX files under a directory into the ``filing_workbooks`` schema, plus a ``shares_id`` flag."""
    files_df = spark.read.format("binaryFile").options(**FILE_OPTIONS).load(input_dir)
    # Build a DataFrame from the scan's file listing inside the JVM, without transferring it to Python.
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    workbooks_df = identify_workbooks(
        with_empty_files(
            files_df.selectExpr("*", INPUT_FILE_EXPR), listing_df.toDF("listed_as")
        )
    )
    return flag_duplicate_ids(
        workbooks_df, materialize_table(find_duplicate_ids(workbooks_df))
    )


def with_empty_files(files_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add rows for the zero-byte files in the listing, which Spark's scan silently skips."""
    skipped_df = listing_df.join(files_df, "listed_as", "left_anti")
    return files_df.select("path", "content").union(
        skipped_df.selectExpr("listed_as AS path", "X'' AS content")
    )


def find_duplicate_ids(files_df: DataFrame) -> DataFrame:
    """Return each duplicated ``file_id``. Files with the same ID would otherwise be read as one sheet."""
    return (
        files_df.groupBy("file_id")
        .count()
        .where("count > 1")
        .selectExpr("file_id", "true AS shares_id")
    )


def flag_duplicate_ids(
    workbooks_df: DataFrame, duplicate_ids_df: DataFrame
) -> DataFrame:
    """Add a ``shares_id`` column that flags workbooks with a duplicate ``file_id``.

    Materialize the result of :func:`find_duplicate_ids` first, so Spark knows it is small enough to broadcast and
    doesn't shuffle the file contents.
    """
    return workbooks_df.join(duplicate_ids_df, "file_id", "left").fillna(
        {"shares_id": False}
    )


def identify_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse the plan year and file ID from names like ``filing_py2024.xlsx`` or ``filing_py2024_id17.xlsx``.

    IDs determine the filing order within a year. If the name has no ID, a hash of the path is used.
    """
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        r"int(regexp_substr(file_name, r'(?i)(?<=py)[0-9]{4}')) AS plan_year",
        r"coalesce(try_cast(regexp_substr(file_name, r'(?i)(?<=_id)-?[0-9]+(?=\.xlsx$)') AS BIGINT), "
        "xxhash64(path)) AS file_id",
        "content AS file_bytes",
    )


def decode_workbooks(
    workbooks_df: DataFrame, sheet_match: str = DATA_SHEET
) -> DataFrame:
    """Decode the first sheet, in tab order, whose name contains ``sheet_match``.

    A single pass produces both the sheet rows and each file's status. Materialize or cache the result, then split it
    with :func:`select_decoded_rows` and :func:`select_file_statuses`. A corrupt file never fails the job.
    """
    # Decoding a file costs far more than shuffling it, and a table may store all its files in one row group.
    num_partitions = max(
        workbooks_df.rdd.getNumPartitions(),
        workbooks_df.sparkSession.sparkContext.defaultParallelism,
    )
    shares_id_expr = (
        "shares_id" if "shares_id" in workbooks_df.columns else "false AS shares_id"
    )
    files_df = workbooks_df.selectExpr(
        "file_id", "file_name", "plan_year", "file_bytes", shares_id_expr
    )
    files_df = files_df.repartition(num_partitions, "file_id", "file_name")
    return files_df.mapInArrow(
        partial(xlsx.decode_batches, sheet_match=sheet_match),
        from_arrow_schema(xlsx.DECODED_SCHEMA),
    )


def select_decoded_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the non-empty sheet rows, with ``cells`` spanning column A through the last non-empty cell.

    All rows from a corrupt file are excluded, including those decoded before the error.
    """
    rows_df = decoded_df.where("row_num IS NOT NULL AND plan_year IS NOT NULL")
    corrupt_ids_df = decoded_df.where("withdraws").select("file_id")
    if corrupt_ids_df.count():
        rows_df = filter_by_keys(rows_df, corrupt_ids_df, "left_anti")
    return rows_df.select("file_id", "row_num", "plan_year", "sheet_name", "cells")


def select_file_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return each workbook's ``status`` (ok, unreadable, no_sheet, no_plan_year, shared_id) and ``reason``."""
    return decoded_df.where("row_num IS NULL").selectExpr(
        "file_id",
        "file_name",
        "plan_year",
        "IF(plan_year IS NULL, 'no_plan_year', status) AS status",
        "IF(plan_year IS NULL, 'The file name gives no plan year', reason) AS reason",
    )
