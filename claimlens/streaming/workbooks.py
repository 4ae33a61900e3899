"""Streaming ingestion of XLSX filings, with a ledger that records each file's load status."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.operators import panels
from claimlens.plans import harmonize
from claimlens.plans.outputs import DATASETS, Outputs
from claimlens.sources import workbooks
from claimlens.sources.formats import Dataset
from claimlens.storage import temporary_table
from claimlens.streaming import runtime

_LEDGER_NAME = "workbook_ledger"
_LEDGER = Dataset(
    "parquet",
    """file_id bigint, file_name string, plan_year int, status string, reason string, source_rows bigint,
    kept_rows bigint, reconciling_rows bigint""",
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_workbook_ingest(
    landing_dir: str,
    column_map: DataFrame,
    outputs: Outputs,
    every: str | None = None,
    **options: object,
) -> StreamingQuery:
    """Append each workbook's plan lines to the plan panel and its status row to the ledger, exactly once.

    Workbooks may land anywhere under ``landing_dir`` and must be moved there atomically. ``options`` are passed to the
    file source. A file is rejected as ``shared_id`` if its id duplicates that of another file in the batch or a
    previously loaded file. Temporary tables are removed at the end of each batch.
    """
    reader = outputs.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        **runtime.LANDING_OPTIONS | workbooks.FILE_OPTIONS | options
    )
    stream_df = reader.load(landing_dir).selectExpr("*", workbooks.INPUT_FILE_EXPR)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_paths_df = runtime.list_batch_files(
            batch_df.sparkSession, outputs, _LEDGER_NAME, batch_id
        ).toDF("listed_as")
        identified_df = workbooks.identify_workbooks(
            workbooks.with_empty_files(batch_df, batch_paths_df)
        )
        with ExitStack() as stack:
            files_df = stack.enter_context(
                temporary_table(identified_df, outputs.spark)
            )
            file_ids_df = files_df.select("file_id").union(
                _read_loaded_ids(outputs, files_df, batch_id)
            )
            duplicate_ids_df = stack.enter_context(
                temporary_table(
                    workbooks.find_duplicate_ids(file_ids_df), outputs.spark
                )
            )
            flagged_df = workbooks.flag_duplicate_ids(files_df, duplicate_ids_df)
            _append_workbook_batch(
                outputs,
                stack.enter_context(
                    harmonize.loaded(flagged_df, column_map, outputs.spark)
                ),
                batch_id,
            )

    return (
        runtime.build_stream_writer(stream_df, outputs, _LEDGER_NAME, every)
        .foreachBatch(process_batch)
        .start()
    )


def read_ledger(outputs: Outputs) -> DataFrame:
    """Read the ledger: one row per workbook with its status and, if loaded, source, kept and reconciling row counts."""
    return _LEDGER.read_if_present(outputs.spark, outputs.path(_LEDGER_NAME))


def _read_loaded_ids(outputs: Outputs, files_df: DataFrame, batch_id: int) -> DataFrame:
    """Read the ids loaded by earlier batches within the id range of ``files_df``, skipping ledger files outside it."""
    if batch_id == 0:
        return files_df.select("file_id").limit(0)
    ledger_df = files_df.sparkSession.read.schema(_LEDGER.schema).parquet(
        outputs.path(_LEDGER_NAME)
    )
    in_range = ledger_df.file_id.between(
        *files_df.selectExpr("min(file_id)", "max(file_id)").first()
    )
    return (
        ledger_df.filter(f"batch < {batch_id} AND status = 'ok'")
        .filter(in_range)
        .select("file_id")
    )


def _append_workbook_batch(
    outputs: Outputs, workbook_load: harmonize.WorkbookLoad, batch_id: int
) -> None:
    panel_df = panels.plan_panel(workbook_load.lines)
    panel_dataset = DATASETS["plan_panel"]
    written_df = panel_dataset.read(
        outputs.spark,
        runtime.append_batch(
            panel_df, batch_id, outputs.path("plan_panel"), panel_dataset
        ),
    )
    row_counts_df = aggregate_by(
        written_df,
        ["file_id"],
        kept="count(*)",
        reconciling="count_if(reason_reconciles)",
    )
    ledger_df = with_columns(
        workbook_load.outcomes.join(row_counts_df, "file_id", "left"),
        source_rows="body_rows",
        kept_rows="IF(status = 'ok', coalesce(kept, 0), NULL)",
        reconciling_rows="IF(status = 'ok', coalesce(reconciling, 0), NULL)",
    )
    runtime.append_batch(ledger_df, batch_id, outputs.path(_LEDGER_NAME), _LEDGER)
