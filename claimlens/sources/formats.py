"""Lossless reads and writes of CSV, JSON and Parquet datasets with an explicit schema."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructType

from claimlens import storage
from claimlens.settings import TemporaryDefaults

# RFC 4180: quotes inside a field are doubled, and a backslash is an ordinary character.
CSV_DIALECT = {"header": "true", "escape": '"'}

# The CSV reader treats empty strings as null by default. A random sentinel won't collide with any stored value.
_NULL_SENTINEL = uuid.uuid4().hex

# An explicit line separator preserves carriage returns inside fields.
_WRITE_OPTIONS = {
    "csv": {
        **CSV_DIALECT,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {
        **CSV_DIALECT,
        "lineSep": "\n",
        "nullValue": _NULL_SENTINEL,
        # By default a NUL character would escape a quote.
        "charToEscapeQuoteEscaping": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

PARTITIONED_WRITES = TemporaryDefaults(
    {
        # Keep one writer open per partition to avoid a sort and spill. Above this limit, a task falls back to sorting.
        "spark.sql.maxConcurrentOutputFileWriters": "12",
        # Whole-stage codegen over a panel's columns exceeds the JVM's method size limit for JIT compilation.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
)
# Limit the row group size, since each open writer buffers one row group in memory.
_PARTITIONED_OPTIONS = {"parquet.block.size": str(32 * 2**20)}


@dataclass(frozen=True)
class Dataset:
    """A table's storage definition: file format, DDL schema and partition columns."""

    format: Literal["csv", "json", "parquet"]
    schema: str
    partition_by: tuple[str, ...] = ()

    @cached_property
    def struct(self) -> StructType:
        """The DDL schema parsed as a ``StructType``."""
        return StructType.fromDDL(self.schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to match the schema, filling missing columns with null."""
        return df.to(self.struct)

    def write(self, df: DataFrame, path: str) -> None:
        """Write the DataFrame to ``path``, overwriting any existing data."""
        options = {
            **_WRITE_OPTIONS[self.format],
            **(_PARTITIONED_OPTIONS if self.partition_by else {}),
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        with (
            PARTITIONED_WRITES.applied(df.sparkSession)
            if self.partition_by
            else nullcontext()
        ):
            self.conform(df).write.save(
                path, self.format, "overwrite", list(self.partition_by), **options
            )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path``."""
        return self.conform(self._reader(spark).load(path))

    def read_partitions(
        self, spark: SparkSession, partitions: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Read and union the given partitions from each base path. Partition pruning still applies."""
        dfs = [
            self.conform(
                self._reader(spark).load(
                    [f"{base_path}/{name}" for name in names], basePath=base_path
                )
            )
            for base_path, names in partitions.items()
        ]
        return reduce(DataFrame.union, dfs) if dfs else self.empty(spark)

    def read_if_present(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if the path doesn't exist."""
        return (
            self.read(spark, path) if storage.exists(spark, path) else self.empty(spark)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema."""
        return self.conform(spark.range(0))

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = (
            spark.read.format(self.format)
            .schema(self.schema)
            .options(**_READ_OPTIONS[self.format])
        )
        if self.format == "csv":
            # Only string columns can contain line breaks. Tables without them, such as the facts, stay splittable.
            has_string_columns = any(
                isinstance(field.dataType, StringType) for field in self.struct
            )
            reader = reader.option("multiLine", has_string_columns)
        return reader
