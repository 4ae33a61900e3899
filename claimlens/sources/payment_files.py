"""Readers for payment CSV files, with columns resolved by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StructType

from claimlens.fields import PAYMENT_FEEDS
from claimlens.functions.cells import decimal_number, whole_number
from claimlens.functions.sql import with_columns, aggregate_by, text
from claimlens.functions.strings import BYTE_ORDER_MARK
from claimlens.sources.formats import CSV_DIALECT
from claimlens.sources.tables import SCHEMAS
from claimlens.storage import materialize_table


def read_payment_csv(spark: SparkSession, path: str, setting: str) -> DataFrame:
    """Read a care setting's payment table from a CSV file or a directory of files with the same header.

    Columns are matched by name, ignoring case and order. Missing optional columns are null, as are numeric values
    that aren't finite decimals. A missing required column or a mismatched header raises an error.
    """
    feed = PAYMENT_FEEDS[setting]
    raw_df = spark.read.options(**CSV_DIALECT, enforceSchema="false").csv(path)
    header = [name.removeprefix(BYTE_ORDER_MARK).lower() for name in raw_df.columns]
    if missing := [column for column in feed.needed_columns if column not in header]:
        raise ValueError(f"{path} lacks the {setting} column(s) {', '.join(missing)}")

    parsers = {DoubleType(): decimal_number, LongType(): whole_number}
    select_exprs = []
    for field in StructType.fromDDL(SCHEMAS[feed.table]):
        source_expr = (
            f"_{header.index(field.name)}" if field.name in header else "string(NULL)"
        )
        select_exprs.append(
            f"{parsers.get(field.dataType, str)(source_expr)} AS {field.name}"
        )
    return raw_df.toDF(*(f"_{index}" for index in range(len(header)))).selectExpr(
        *select_exprs
    )


def read_payment_lines(spark: SparkSession, path: str, setting: str) -> DataFrame:
    """Read CSV files with any column order as numbered raw lines, using the ``payment_csv_lines`` schema.

    Large files are split into blocks and read in parallel. Lines are numbered within each block, then offset by the
    line count of the preceding blocks.
    """
    lines_df = materialize_table(
        spark.read.text(path).selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS seen",
            "value AS line_text",
        )
    )
    blocks_df = aggregate_by(
        lines_df, ["file_id", "block"], first_seen="min(seen)", size="count(*)"
    )
    offsets_df = with_columns(
        blocks_df, earlier="sum(size) OVER (PARTITION BY file_id ORDER BY block) - size"
    )
    return lines_df.join(offsets_df, ["file_id", "block"], "left").selectExpr(
        "file_id",
        f"{text(setting)} AS setting",
        "int(earlier + seen - first_seen + 1) AS line_num",
        "line_text",
    )
