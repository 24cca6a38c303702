"""Command-line interface with one subcommand per entry point and arguments derived from its signature."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quipuflow.plans.customers import jobs as customer_jobs
from quipuflow.plans.customers import queries as customer_queries
from quipuflow.plans.decisions import jobs as decision_jobs
from quipuflow.plans.decisions import queries as decision_queries
from quipuflow.plans.documents import hosted
from quipuflow.plans.documents import jobs as document_jobs
from quipuflow.plans.documents import queries as document_queries
from quipuflow.plans.firms import jobs as firm_jobs
from quipuflow.plans.firms import queries as firm_queries
from quipuflow.plans.markets import jobs as market_jobs
from quipuflow.plans.markets import queries as market_queries
from quipuflow.plans.pricing import jobs as pricing_jobs
from quipuflow.plans.pricing import queries as pricing_queries
from quipuflow.plans.procurement import jobs as procurement_jobs
from quipuflow.plans.procurement import queries as procurement_queries
from quipuflow.plans.trends import jobs as trend_jobs
from quipuflow.plans.trends import queries as trend_queries
from quipuflow.plans.workbooks import jobs as workbook_jobs
from quipuflow.plans.workbooks import queries as workbook_queries
from quipuflow.session import build_session
from quipuflow.sources.sinks import write_table
from quipuflow.streaming import decisions as decision_streams
from quipuflow.streaming import quotes as quote_streams
from quipuflow.streaming import reports as report_streams
from quipuflow.streaming.control import Pace

_QUERY_MODULES = (
    pricing_queries,
    customer_queries,
    procurement_queries,
    firm_queries,
    market_queries,
    trend_queries,
    decision_queries,
    document_queries,
    workbook_queries,
    quote_streams,
    decision_streams,
    report_streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run a query on the standard tables in `data_dir` and write the result to a table named after the query."""
    return {name: write_table(QUERIES[name](spark, data_dir), output_dir, name)}


ENTRY_POINTS = (
    query,
    pricing_jobs.price_portfolio,
    pricing_jobs.issue_documents,
    quote_streams.stream_quotes,
    quote_streams.monitor_quotes,
    customer_jobs.segment_by_value,
    customer_jobs.deliver_value_segments,
    customer_jobs.train_segment_classifier,
    customer_jobs.export_ranked_customers,
    procurement_jobs.find_anomalies,
    firm_jobs.segment_by_risk,
    market_jobs.compare_factor_models,
    trend_jobs.train_trend_model,
    trend_jobs.score_asset_trends,
    decision_jobs.export_bandit_history,
    decision_jobs.book_trades,
    decision_jobs.backtest_bets,
    decision_streams.track_arms,
    decision_streams.track_positions,
    document_jobs.ingest_pages,
    document_jobs.ingest_pdfs,
    document_jobs.extract_report_tables,
    document_jobs.build_report_index,
    document_jobs.build_search_lists,
    document_jobs.search_library,
    document_jobs.refresh_vector_store,
    document_jobs.answer_report_questions,
    document_jobs.answer_from_documents,
    report_streams.index_reports,
    workbook_jobs.ingest_workbooks,
    workbook_jobs.ingest_csv_files,
    workbook_jobs.join_plans_to_workshops,
    workbook_jobs.build_sheet_index,
    workbook_jobs.answer_sheet_questions,
    hosted.answer_with_hosted_models,
)

_PYTHON_OBJECT = {
    "type": pkgutil.resolve_name,
    "help": "a Python object, as module:name",
}
_OPTIONS_BY_NAME = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of the analyses below",
    },
    "sheet": {"type": lambda text: int(text) if text.isdigit() else text},
    "embedder": _PYTHON_OBJECT,
    "generator": _PYTHON_OBJECT,
    "extractor": _PYTHON_OBJECT,
}
_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _format_query_list() -> str:
    return "\n".join(
        [
            "analyses:",
            *(
                f"  {name:29}{_docstring_summary(function)}"
                for name, function in QUERIES.items()
            ),
        ]
    )


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is Pace:
        subparser.add_argument(
            "--interval", help="such as '1 minute'; without it, stop once caught up"
        )
        subparser.add_argument("--files-per-batch", type=int)
        return
    type_options = _OPTIONS_BY_TYPE.get(
        parameter.annotation, {"type": parameter.annotation}
    )
    options = _OPTIONS_BY_NAME.get(parameter.name, type_options)
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            flag,
            default=parameter.default,
            **{"help": "default: %(default)s", **options},
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry point."""
    parser = argparse.ArgumentParser(prog="quipuflow")
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for entry_point in ENTRY_POINTS:
        name = entry_point.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(entry_point),
            description=inspect.getdoc(entry_point),
            epilog=_format_query_list() if entry_point is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(entry_point=entry_point)
        for parameter in list(inspect.signature(entry_point).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, then print each output table's row count or wait for its streaming query to terminate."""
    options = vars(build_parser().parse_args(argv))
    entry_point, master, conf_entries = (
        options.pop(name) for name in ("entry_point", "master", "conf")
    )
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    spark = spark or build_session(
        master, dict(entry.split("=", 1) for entry in conf_entries)
    )
    result = entry_point(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    for name, df in result.items():
        print(f"{options['output_dir']}/{name}: {df.count()} rows")
