"""Command-line interface: `python -m ridgeway <command> --output <folder> ...`.

Each command's options are generated from its job's signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from ridgeway.catalog import format_query_help, save_query
from ridgeway.jobs import (
    classification,
    descent,
    file_models,
    intake,
    local_search,
    regression,
    routes,
    schedules,
    survival,
)
from ridgeway.runtime.scratch import cleanup_scratch
from ridgeway.runtime.session import build_session
from ridgeway.sources.inputs import Input
from ridgeway.streaming import economy, models, traffic

BATCH_JOBS = {
    "scan-deliveries": intake.scan_deliveries,
    "merge-deliveries": economy.merge_deliveries,
    "simple-regression": regression.simple_regression,
    "multiple-regression": regression.multiple_regression,
    "csv-regression": file_models.csv_regression,
    "score-sales": regression.score_sales,
    "gradient-descent": descent.gradient_descent,
    "multi-descent": descent.multi_descent,
    "csv-classifier": classification.csv_classifier,
    "prepare-passengers": survival.prepare_passengers,
    "survival-classifier": survival.survival_classifier,
    "predict-survival": survival.predict_survival,
    "build-road-map": intake.build_road_map,
    "screen-requests": intake.screen_requests,
    "compare-routes": routes.compare_routes,
    "overlay-routes": routes.overlay_routes,
    "custom-routes": routes.custom_routes,
    "session-journeys": routes.session_journeys,
    "plan-tours": local_search.plan_tours,
    "search-peaks": local_search.search_peaks,
    "even-schedule": schedules.even_schedule,
    "weighted-schedule": schedules.weighted_schedule,
    "query": save_query,
}
STREAMING_JOBS = {
    "stream-area-models": economy.AreaModels,
    "stream-brand-models": models.BrandModels,
    "stream-daily-confusion": models.DailyConfusion,
    "stream-passenger-scoring": models.PassengerScoring,
    "stream-request-validation": traffic.RequestValidation,
    "stream-route-answers": traffic.RouteAnswers,
    "stream-road-usage": traffic.RoadUsage,
}

_HELP = {
    "output": "folder to write to; run again with the same one to resume",
    "name": "one of the queries below",
    "tables": "folder that holds each input table as <table>.parquet",
    "towns": "Parquet table of towns and their coordinates",
    "road_lists": "Parquet table of adjacency records",
    "requests": "Parquet table of route requests",
    "tours": "Parquet table of tours and their locations",
    "grids": "Parquet table of height grids",
    "plans": "Parquet table of work plans",
    "coefficients": "Parquet table of terms and estimates, as predict-survival writes it",
    "points": "grid points per predictor",
    "rate": "learning rate",
    "tolerance": "stop once a step changes the cost by no more than this",
    "test_share": "share of the rows to hold out",
    "seed": "seed of all random draws",
    "landmarks": "towns to measure the whole map from first, which narrows the searches of many far pairs",
    "region_roads": "most roads per map region; a task holds one region at a time, and four at most",
    "files": "CSV file, or folder of files with one header",
    "target": "column to predict",
    "predictors": "columns to predict it from",
    "group": "columns whose values get a model each",
    "key": "column that identifies a row; an unnamed one is row_key",
    "label": "column of the class, 0 or 1 once it is coded",
    "discard": "columns that are no features",
    "codes": """codes of text columns as JSON, such as '{"sex": {"male": 1, "female": 0}}'""",
    "multi_line": "allow line breaks in quoted fields",
    "title_case": "accept town names in any letter case",
    "cooling": "exponential:START,DECAY, geometric:RATIO,FLOOR or reciprocal",
    "walkers": "walks per grid",
    "steps": "steps per walk",
    "normalize": "scale each plan's fractions to add up to 1",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridgeway").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        run(spark, options)
    finally:
        cleanup_scratch(spark)
        spark.stop()


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the parsed command and block until it finishes."""
    job, option_values = (BATCH_JOBS | STREAMING_JOBS)[options.command], vars(options)
    if "format" in option_values:
        option_values = option_values | {
            "source": Input(options.input, options.format, dict(options.header))
        }
    result = job(
        spark,
        **{
            parameter.name: option_values[parameter.name]
            for parameter in _get_job_parameters(job)
        },
    )
    if options.command in STREAMING_JOBS:
        result.follow(
            options.input, options.every, options.max_files
        ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridgeway", description="Run a modelling, routing or planning job."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in (BATCH_JOBS | STREAMING_JOBS).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=f"queries:\n{format_query_help()}" if job is save_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--input", required=True, help="folder in which Parquet files land"
            )
            subparser.add_argument(
                "--every",
                help="keep running, e.g. '1 minute'; by default catch up and stop",
            )
            subparser.add_argument("--max-files", type=int, help="most files per batch")
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    _, *job_parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in job_parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Input:
        parser.add_argument(
            "--input", required=True, help="Parquet table, or CSV file or folder"
        )
        parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        parser.add_argument(
            "--header",
            action="append",
            default=[],
            type=_parse_header_mapping,
            metavar="COLUMN=HEADER",
            help="read a column from a CSV header of another name; leave HEADER empty for an unnamed key",
        )
        return
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _HELP[parameter.name]
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.annotation == Sequence[str]:
        parser.add_argument(
            flag,
            nargs="+",
            required=parameter.default is parameter.empty,
            default=(),
            help=help_text,
        )
    elif parameter.default is None:
        parser.add_argument(flag, type=json.loads, help=help_text)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, help=help_text)
    else:
        help_text = f"{help_text} (default: {parameter.default})"
        parser.add_argument(
            flag, type=parameter.annotation, default=parameter.default, help=help_text
        )


def _parse_header_mapping(text: str) -> tuple[str, str]:
    column, separator, header = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected COLUMN=HEADER")
    return column, header
