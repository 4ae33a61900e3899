"""Helpers for inspecting a DataFrame's executed plan: physical operators, scan metrics and shuffle metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_physical_operators(df: DataFrame) -> list:
    """Execute the DataFrame and return its physical operators in pre-order (parents before children)."""
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def collect_operator_names(df: DataFrame) -> list[str]:
    """Return the class name of each operator from :func:`collect_physical_operators`."""
    return [
        operator.getClass().getSimpleName()
        for operator in collect_physical_operators(df)
    ]


def count_files_read(df: DataFrame, dataset: str) -> list[int]:
    """Return the number of files read by each scan of the named dataset."""
    scans = [
        operator
        for operator in collect_physical_operators(df)
        if operator.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    dataset_scans = [
        scan
        for scan in scans
        if dataset in scan.relation().location().rootPaths().toString()
    ]
    return [scan.metrics().apply("numFiles").value() for scan in dataset_scans]


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle."""
    shuffles = [
        operator
        for operator in collect_physical_operators(df)
        if operator.getClass().getSimpleName() == "ShuffleExchangeExec"
    ]
    return [
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    ]


def _walk_plan(operator) -> Iterator:
    class_name = operator.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        yield from _walk_plan(operator.executedPlan())
    elif class_name.endswith("QueryStageExec"):
        yield from _walk_plan(operator.plan())
    else:
        yield operator
        for index in range(operator.children().size()):
            yield from _walk_plan(operator.children().apply(index))
