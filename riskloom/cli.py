"""Command-line interface: one subcommand per job, with options generated from the job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import (
    customers,
    evaluation,
    fitting,
    ledger,
    preparation,
    profiling,
    registry,
    scoring,
    segments,
    training,
    tuning,
)
from riskloom.plans.catalog import named_queries
from riskloom.runtime import log, log_table
from riskloom.session import get_session
from riskloom.sources.saved_models import ModelNotFoundError
from riskloom.sources.tables import Table, publish
from riskloom.streaming import ledger as ledger_streams
from riskloom.streaming import monitoring as monitoring_streams
from riskloom.streaming import requests as request_streams


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a data folder. Write the result to ``output`` if given, otherwise show it."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data)
    return publish(result_df, output) if output else result_df


def locate(spark: SparkSession, table: str) -> DataFrame:
    """Print a path from which any Parquet reader can load the current snapshot of a job's output table."""
    output_table = Table(spark, table)
    print(output_table.plain_path())
    return output_table.read()


JOBS = (
    ledger.ingest_exports,
    ledger.merge_exports,
    ledger.update_aggregates,
    customers.build_aggregates,
    customers.build_wide_features,
    customers.publish_customers,
    customers.refresh_profiles,
    customers.backfill_rfm,
    profiling.inspect_transactions,
    profiling.inspect_financial_services,
    profiling.explore_transactions,
    preparation.impute_amounts,
    preparation.impute_categories,
    preparation.scale_rfm,
    preparation.encode_categories,
    preparation.prepare_vectors,
    preparation.split_customers,
    segments.label_customers,
    segments.report_segments,
    segments.assign_segments,
    segments.refine_segments,
    training.train_risk_models,
    training.retrain_and_answer,
    fitting.fit_logistic,
    fitting.fit_forest,
    fitting.fit_profile_risk,
    fitting.fit_wide_risk,
    fitting.fit_loan_amount,
    fitting.fit_fraud,
    tuning.tune_forest,
    registry.promote_finished_runs,
    registry.promote_model,
    scoring.validate_requests,
    scoring.answer_requests,
    scoring.promote_and_respond,
    scoring.decide_loans,
    scoring.offer_loans,
    scoring.score_profiles,
    scoring.explain_scores,
    scoring.explain_loans,
    scoring.find_risk_drivers,
    scoring.assess_portfolio,
    scoring.report_model_performance,
    evaluation.backtest_models,
    evaluation.validate_labels,
    evaluation.learn_from_outcomes,
    ledger_streams.stream_exports,
    ledger_streams.stream_rfm,
    ledger_streams.stream_daily_totals,
    request_streams.stream_answers,
    request_streams.stream_loan_decisions,
    monitoring_streams.stream_service_metrics,
    monitoring_streams.stream_feedback_matches,
    query,
    locate,
)


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option for each parameter of ``target``, expanding settings dataclasses into their fields."""
    for name, parameter in inspect.signature(target).parameters.items():
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if param_type is SparkSession:
            continue
        if is_dataclass(param_type):
            _add_arguments(
                parser.add_argument_group(name, _get_help_text(param_type)), param_type
            )
        elif default is parameter.empty or default is None:
            parser.add_argument(flag, type=param_type, required=default is not None)
        else:
            nargs = "+" if isinstance(default, tuple) else None
            parser.add_argument(
                flag,
                type=param_type,
                nargs=nargs,
                default=default,
                help="default: %(default)s",
            )


def _build_kwargs(target: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    param_types = {
        name: parameter.annotation
        for name, parameter in inspect.signature(target).parameters.items()
    }
    return {
        name: (
            param_type(**_build_kwargs(param_type, options))
            if is_dataclass(param_type)
            else options[name]
        )
        for name, param_type in param_types.items()
    }


def _get_help_text(target: Callable) -> str:
    return inspect.getdoc(target).replace("``", "")


def build_parser(
    jobs: Sequence[Callable] = JOBS,
    name: str = "riskloom",
    summary: str = "Customer risk analytics on Apache Spark.",
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=name, description=summary)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for job in jobs:
        description = _get_help_text(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
        subparser.add_argument(
            "--show", action="store_true", help="log the first rows of the result"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one command and return its exit code: 1 for a missing input or model, existing output or invalid data."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options["job"]
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = job(**_build_kwargs(job, {**options, "spark": get_session()}))
    except (
        FileNotFoundError,
        FileExistsError,
        ModelNotFoundError,
        ValueError,
    ) as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    if options["show"] or (job is query and not options["output"]):
        log_table("First rows of the result", result_df)
    return 0
