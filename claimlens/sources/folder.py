"""Access to input datasets stored under conventional names in a directory."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimlens import storage
from claimlens.fields import PAYMENT_FEEDS
from claimlens.sources.defaults import default_column_map, default_taxonomy
from claimlens.sources.payment_files import read_payment_csv, read_payment_lines
from claimlens.sources.tables import read_table, table_path
from claimlens.sources.workbooks import read_workbooks

WORKBOOK_FILES = "workbooks"
PAYMENT_FILES = "payment_files"


@dataclass(frozen=True)
class InputFolder:
    """An input directory. Index by name to read a Parquet table; use the methods for inputs with other sources."""

    spark: SparkSession
    root: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, table)

    def __contains__(self, table: str) -> bool:
        return storage.exists(self.spark, table_path(self.root, table))

    def path(self, name: str) -> str:
        """Return the path of the named file or subdirectory."""
        return f"{self.root}/{name}"

    def locations(self, *names: str) -> list[str]:
        """Return the candidate paths for each named input: subdirectory, Parquet and CSV."""
        return [
            self.path(name + suffix)
            for name in names
            for suffix in ("", ".parquet", ".csv")
        ]

    def has_workbooks(self) -> bool:
        """Return whether workbooks are available, either as files or as a table."""
        return (
            storage.exists(self.spark, self.path(WORKBOOK_FILES))
            or "filing_workbooks" in self
        )

    def workbooks(self) -> DataFrame:
        """Read the XLSX files under ``workbooks/``, falling back to the ``filing_workbooks`` table."""
        directory = self.path(WORKBOOK_FILES)
        return (
            read_workbooks(self.spark, directory)
            if storage.exists(self.spark, directory)
            else self["filing_workbooks"]
        )

    def payment_table(self, setting: str) -> DataFrame:
        """Read the payments for one care setting from ``<table>.parquet``, falling back to ``<table>.csv``."""
        table = PAYMENT_FEEDS[setting].table
        return (
            self[table]
            if table in self
            else read_payment_csv(self.spark, self.path(f"{table}.csv"), setting)
        )

    def payments(self) -> dict[str, DataFrame]:
        """Return the three payment tables, keyed by care setting."""
        return {setting: self.payment_table(setting) for setting in PAYMENT_FEEDS}

    def payment_lines(self) -> DataFrame:
        """Read raw CSV lines from ``payment_files/<setting>/``, falling back to the ``payment_csv_lines`` table."""
        directory = self.path(PAYMENT_FILES)
        settings = [
            name
            for name in storage.list_names(self.spark, directory)
            if name in PAYMENT_FEEDS
        ]
        dfs = [
            read_payment_lines(self.spark, f"{directory}/{setting}", setting)
            for setting in settings
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else self["payment_csv_lines"]

    def column_map(self) -> DataFrame:
        """Read the ``column_map`` table, falling back to the built-in default."""
        return (
            self["column_map"]
            if "column_map" in self
            else default_column_map(self.spark)
        )

    def taxonomy(self) -> DataFrame:
        """Read the ``reason_taxonomy`` table, falling back to the built-in default."""
        return (
            self["reason_taxonomy"]
            if "reason_taxonomy" in self
            else default_taxonomy(self.spark)
        )
