"""Command-line interface for running refreshes, streaming jobs, queries and reports on published tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlens.operators.reports import build_measure_report
from claimlens.operators.restatements import diff_star_schemas
from claimlens.parameters import (
    ASSUMPTIONS,
    STANDARD_ANNUAL_CLAIMS,
    TARGET_MIN_CLAIMS,
    ReportCase,
)
from claimlens.plans import dashboard, incremental, what_if
from claimlens.plans.outputs import DATASETS, Outputs
from claimlens.plans.refresh import (
    STAGES,
    Inputs,
    get_completed_stages,
    refresh,
    summarize_refresh,
)
from claimlens.queries.catalog import QUERIES
from claimlens.session import build_session
from claimlens.sources.folder import InputFolder
from claimlens.streaming.catalog import STREAMS
from claimlens.streaming.runtime import await_all

# Query-specific options, mapped to the error message shown when a query doesn't support them.
_QUERY_OPTIONS = {
    "output_dir": "publishes no files; use --save to keep its result",
    "min_claims": "takes no --min-claims",
    "severities": "takes no --severity",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _run_refresh(arguments: argparse.Namespace) -> None:
    spark = build_session()
    outputs = Outputs(spark, arguments.output)
    report_case = ReportCase(arguments.claims, dict(arguments.assume))
    inputs = Inputs.from_folder(InputFolder(spark, arguments.input), report_case)
    refresh(outputs, inputs, arguments.resume, arguments.stop_after)
    if len(get_completed_stages(outputs)) == len(STAGES):
        summarize_refresh(outputs).show(vertical=True)


def _run_reload(arguments: argparse.Namespace) -> None:
    spark = build_session()
    outputs = Outputs(spark, arguments.published)
    folder = InputFolder(spark, arguments.input)
    if not outputs.has("plan_panel"):
        raise SystemExit(
            f"{arguments.published} has no panels yet; run a refresh first"
        )
    if folder.has_workbooks():
        reloaded = incremental.reload_workbooks(
            outputs, folder.workbooks(), folder.column_map(), arguments.year
        )
    else:
        reloaded = incremental.reload_plan_year(
            outputs, folder["plan_filings"], arguments.year
        )
    if not reloaded:
        raise SystemExit(
            f"{arguments.input} has no plan lines for {arguments.year}; nothing was changed"
        )
    incremental.summarize_stored_years(outputs).orderBy("plan_year").show()


def _run_stream(arguments: argparse.Namespace) -> None:
    spark = build_session()
    start_job = STREAMS[arguments.job]
    await_all(
        start_job(
            InputFolder(spark, arguments.input),
            Outputs(spark, arguments.output),
            arguments.every,
        )
    )


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = {
        option: value
        for option in _QUERY_OPTIONS
        if (value := getattr(arguments, option)) is not None
    }
    for option in options:
        if option not in inspect.signature(query).parameters:
            raise SystemExit(f"{arguments.name} {_QUERY_OPTIONS[option]}")
    _save_or_show(query(build_session(), arguments.input, **options), arguments.save)


def _run_report(arguments: argparse.Namespace) -> None:
    filters = {}
    for dimension, condition in arguments.where:
        filters[dimension] = f"{filters.get(dimension, 'true')} AND ({condition})"
    _save_or_show(
        build_measure_report(
            Outputs(build_session(), arguments.published).star(), arguments.by, filters
        ),
        arguments.save,
    )


def _run_dashboard(arguments: argparse.Namespace) -> None:
    try:
        session = dashboard.Session(
            arguments.session, arguments.min_claims, arguments.severities
        )
    except ValueError as exc:
        raise SystemExit(str(exc)) from exc
    outputs = Outputs(build_session(), arguments.published).pinned()
    dashboard.publish_overview(outputs)
    if outputs.has("headline_metrics") and outputs.has("payment_reconciliation"):
        dashboard.publish_provenance(outputs)
    dashboard.serve(outputs, session).orderBy("position").show(truncate=40)


def _run_what_if(arguments: argparse.Namespace) -> None:
    spark = build_session()
    outputs = Outputs(spark, arguments.published)
    requests = InputFolder(spark, arguments.requests)
    if arguments.input:
        republished = what_if.update_basis(outputs, InputFolder(spark, arguments.input))
        print(f"Published anew: {', '.join(republished) or 'nothing'}")
    if not outputs.has("national_funnel"):
        raise SystemExit(
            f"{arguments.published} has no rates yet; give --input, or run a refresh first"
        )
    _save_or_show(
        what_if.answer(
            outputs, requests["provider_scenarios"], requests["provider_profiles"]
        ),
        arguments.save,
    )


def _run_changes(arguments: argparse.Namespace) -> None:
    current = Outputs(build_session(), arguments.published).pinned()
    previous = current.before("fact_denials")
    if not previous.has("fact_denials"):
        raise SystemExit(
            f"{arguments.published} has no earlier star schema to compare with"
        )
    _save_or_show(
        diff_star_schemas(previous.star(), current.star()).filter(
            "change <> 'unchanged'"
        ),
        arguments.save,
    )


def _list_tables(arguments: argparse.Namespace) -> None:
    outputs = Outputs(build_session(), arguments.published).pinned()
    current = (
        f"{name}\t{folder}"
        for name in filter(outputs.has, DATASETS)
        for folder in outputs.folders(name)
    )
    for line in outputs.releases.superseded() if arguments.superseded else current:
        print(line)


def _save_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _parse_assumption(setting: str) -> tuple[str, float]:
    name, _, value = setting.partition("=")
    valid_names = [assumption.name for assumption in ASSUMPTIONS]
    if name not in valid_names:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(valid_names)}")
    return name, float(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimlens", description="Analytics on denied health-insurance claims."
    )
    commands = parser.add_subparsers(required=True)

    command = commands.add_parser(
        "refresh",
        help="publish panels, quality log, claim value, reports and star schema",
    )
    command.add_argument(
        "input", help="folder with the filings and the three payment tables"
    )
    command.add_argument("output", help="folder to publish to")
    command.add_argument(
        "--claims",
        type=int,
        default=STANDARD_ANNUAL_CLAIMS,
        help="yearly claims of the provider",
    )
    command.add_argument(
        "--assume",
        type=_parse_assumption,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change an assumption",
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier run finished",
    )
    command.add_argument(
        "--stop-after", choices=list(STAGES), help="the last stage to run"
    )
    command.set_defaults(run=_run_refresh)

    command = commands.add_parser(
        "reload", help="replace one plan year in the published panels and quality log"
    )
    command.add_argument("input", help="folder with all filings of that year")
    command.add_argument("published", help="output folder of a refresh")
    command.add_argument("--year", type=int, required=True, help="the plan year")
    command.set_defaults(run=_run_reload)

    command = commands.add_parser(
        "query", help="run one query and show or save its result"
    )
    command.add_argument(
        "name", choices=list(QUERIES), metavar="name", help="see 'claimlens list'"
    )
    command.add_argument("input", help="folder of input tables")
    command.add_argument("--save", help="new folder for the whole result, as Parquet")
    command.add_argument(
        "--output",
        dest="output_dir",
        help="folder for the files that the query publishes, if any",
    )
    command.add_argument(
        "--min-claims",
        type=int,
        help="for payer benchmarks: the claims an issuer must have received",
    )
    command.add_argument(
        "--severity",
        dest="severities",
        action="append",
        help="for the log review: one to show",
    )
    command.set_defaults(run=_run_query)

    command = commands.add_parser(
        "report", help="evaluate all measures over a published star schema"
    )
    command.add_argument("published", help="output folder of a refresh")
    command.add_argument(
        "--by",
        action="append",
        default=[],
        metavar="DIMENSION.ATTRIBUTE",
        help="group by this",
    )
    command.add_argument(
        "--where",
        action="append",
        nargs=2,
        default=[],
        metavar=("DIMENSION", "CONDITION"),
        help="filter, in SQL",
    )
    command.add_argument("--save", help="new folder for the whole result, as Parquet")
    command.set_defaults(run=_run_report)

    command = commands.add_parser(
        "dashboard", help="publish the dashboard's tables for one reader"
    )
    command.add_argument(
        "published", help="output folder of a refresh, to which the tables are added"
    )
    command.add_argument(
        "--session", default="default", help="name of the reader's own subfolder"
    )
    command.add_argument(
        "--min-claims",
        type=int,
        default=TARGET_MIN_CLAIMS,
        help="show payers from so many claims",
    )
    command.add_argument(
        "--severity",
        dest="severities",
        action="append",
        help="one to show; by default all",
    )
    command.set_defaults(run=_run_dashboard)

    command = commands.add_parser(
        "what-if", help="answer what-if requests from the published rates"
    )
    command.add_argument(
        "requests",
        help="folder with the tables provider_scenarios and provider_profiles",
    )
    command.add_argument(
        "published",
        help="folder with the rates, reason mix and claim value, which gets the answers",
    )
    command.add_argument(
        "--input",
        help="folder of filings and payments; what has changed there is published first",
    )
    command.add_argument("--save", help="new folder for the whole result, as Parquet")
    command.set_defaults(run=_run_what_if)

    command = commands.add_parser(
        "changes", help="list the figures that the last star schema added or restated"
    )
    command.add_argument("published", help="output folder of two or more refreshes")
    command.add_argument("--save", help="new folder for the whole result, as Parquet")
    command.set_defaults(run=_run_changes)

    command = commands.add_parser(
        "tables", help="list where the current state of each published table lies"
    )
    command.add_argument("published", help="an output folder")
    command.add_argument(
        "--superseded",
        action="store_true",
        help="list the releases that may be expired instead",
    )
    command.set_defaults(run=_list_tables)

    command = commands.add_parser(
        "stream", help="work off the files that have landed since the last run"
    )
    command.add_argument("job", choices=list(STREAMS))
    command.add_argument(
        "input",
        help="folder with the job's landing folders, and any tables that it needs",
    )
    command.add_argument(
        "output", help="folder to publish to, which also keeps the job's progress"
    )
    command.add_argument(
        "--every",
        help="keep running, and look for files at this interval, such as '5 minutes'",
    )
    command.set_defaults(run=_run_stream)

    commands.add_parser("list", help="list the queries").set_defaults(run=_list_queries)
    return parser
