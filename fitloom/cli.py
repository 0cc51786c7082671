"""Command-line interface to list and run jobs, train a model on any table, or list and query stored tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fitloom import plans
from fitloom.functions.sql_functions import register_sql_functions
from fitloom.operators import elastic_net, linear, logistic
from fitloom.operators.formula import Formula
from fitloom.operators.logistic_groups import GroupedLogistic
from fitloom.operators.models import store_model
from fitloom.operators.profiling import profile_tables
from fitloom.session import build_session
from fitloom.solvers.descent import OPTIMISERS, Optimiser
from fitloom.solvers.penalised import Penalty
from fitloom.sources.tables import read_table
from fitloom.sources.warehouse import Warehouse


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `fitloom.plans` that take `(spark, data_dir)`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, job in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            leading_params = list(inspect.signature(job).parameters)[:2]
            if (
                job.__module__ == module_info.name
                and name[0] != "_"
                and leading_params == ["spark", "data_dir"]
            ):
                jobs[name] = job
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return

    actions = {
        "run": _job_action,
        "train": _train_action,
        "sql": _sql_action,
        "tables": _tables_action,
    }
    action = actions[arguments.command](parser, arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    result = action(build_session(arguments.master))
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fitloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", help="a name from `fitloom list`")
    run.add_argument(
        "data_dir", help="folder of the source tables, or catalog:<database>"
    )
    run.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as output_dir=... or seed=7",
    )

    train = subparsers.add_parser(
        "train", help="fit a model on any table and store it with its summary"
    )
    train.add_argument(
        "method", choices=[linear.METHOD_NAME, logistic.METHOD, elastic_net.METHOD]
    )
    train.add_argument("source", help="Parquet path, or catalog:<table>")
    train.add_argument("output_dir", help="folder of the output tables")
    train.add_argument("name", help="name of the model table")
    train.add_argument("--label", required=True, help="SQL expression")
    train.add_argument("--features", required=True, nargs="+", help="SQL expressions")
    train.add_argument(
        "--by", nargs="+", default=[], help="fit one model per group of these columns"
    )
    train.add_argument(
        "--no-intercept", action="store_true", help="fit through the origin"
    )
    train.add_argument(
        "--lambda-value", type=float, default=0.1, help="strength of the elastic net"
    )
    train.add_argument(
        "--alpha", type=float, default=0.5, help="its share of L1 penalty"
    )
    train.add_argument(
        "--optimiser",
        choices=OPTIMISERS,
        help="fit a logistic model from gradients, without its tests",
    )

    sql = subparsers.add_parser(
        "sql", help="query stored tables by name, with the library's SQL functions"
    )
    sql.add_argument("output_dir", help="folder of the output tables")
    sql.add_argument("query")

    tables = subparsers.add_parser(
        "tables", help="list the columns of stored tables, with counts and extremes"
    )
    tables.add_argument("output_dir", help="folder of the output tables")
    tables.add_argument("schemas", nargs="*", help="list only these schemas")

    for subparser in (run, train, sql, tables):
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder, not the screen"
        )
    return parser


def _job_action(
    parser: argparse.ArgumentParser, arguments: argparse.Namespace
) -> Callable:
    job = discover_jobs().get(arguments.job)
    if job is None:
        parser.error(f"no job {arguments.job}; see `fitloom list`")
    valid_options = list(inspect.signature(job).parameters)[2:]
    options = {}
    for option in arguments.options:
        name, has_value, value = option.partition("=")
        if not has_value or name not in valid_options:
            parser.error(
                f"cannot use {option}; {arguments.job} takes {', '.join(valid_options) or 'no options'}"
            )
        options[name] = _parse_option_value(value)
    return lambda spark: job(spark, arguments.data_dir, **options)


def _train_action(
    parser: argparse.ArgumentParser, arguments: argparse.Namespace
) -> Callable:
    method = arguments.method
    by = arguments.by
    optimiser = arguments.optimiser and Optimiser(arguments.optimiser)
    formula = Formula(
        arguments.label, arguments.features, intercept=not arguments.no_intercept
    )
    if arguments.no_intercept and method == elastic_net.METHOD:
        parser.error("the elastic net always has an intercept")
    if arguments.optimiser and (by or method != logistic.METHOD):
        parser.error("only an ungrouped logistic model takes an optimiser")

    def train(spark: SparkSession) -> DataFrame:
        source_df = read_table(spark, arguments.source)
        if method == linear.METHOD_NAME:
            model = linear.fit_linear(source_df, formula, by)
        elif method == elastic_net.METHOD:
            penalty = Penalty(arguments.lambda_value, arguments.alpha)
            model = elastic_net.fit_elastic_net(source_df, formula, penalty, by=by)
        elif by:
            model = GroupedLogistic(formula, by).fit(source_df)
        else:
            model = logistic.fit_logistic(source_df, formula, optimiser=optimiser)
        warehouse = Warehouse(spark, arguments.output_dir)
        return store_model(
            warehouse, arguments.name, model, source_df, method, formula, by
        )

    return train


def _sql_action(_: argparse.ArgumentParser, arguments: argparse.Namespace) -> Callable:
    def run_query(spark: SparkSession) -> DataFrame:
        Warehouse(spark, arguments.output_dir).register_views()
        register_sql_functions(spark)
        return spark.sql(arguments.query)

    return run_query


def _tables_action(
    _: argparse.ArgumentParser, arguments: argparse.Namespace
) -> Callable:
    return lambda spark: profile_tables(
        Warehouse(spark, arguments.output_dir), arguments.schemas
    )


def _parse_option_value(text: str) -> Any:
    try:
        return json.loads(text)
    except ValueError:
        return text
