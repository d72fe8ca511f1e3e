"""The command line: one subcommand for each job that a team runs on a schedule."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.backtest.config import Experiment
from spellwork.backtest.runner import run_backtest
from spellwork.backtest.store import SCORES, ResultStore
from spellwork.evaluation.experiments import metric_by_date, summary_across_dates
from spellwork.evaluation.metrics import errors_by_group
from spellwork.evaluation.scores import risk_list, scores_with_outcomes
from spellwork.features.inputs import FeatureSettings
from spellwork.features.sets import FEATURE_SETS, FULL_SETS
from spellwork.journeys.cleaning import DEFAULT_RULES, CleaningRules
from spellwork.journeys.deliveries import (
    IncrementalEventLog,
    read_event_log,
    ingest_with_event_log,
)
from spellwork.journeys.register import Register
from spellwork.journeys.splits import ActionDateSplit
from spellwork.models.catalog import MODEL_TYPES, ModelSpec
from spellwork.models.scorer import Scorer
from spellwork.operators.filters import filter_by_values
from spellwork.plans.catalog import all_queries
from spellwork.plans.standard import AUDITED_ATTRIBUTES, CASE_LIST_LENGTHS
from spellwork.runtime import materialize, start_session
from spellwork.sources.csv_files import read_csv
from spellwork.sources.exports import publish_repaired_files, read_export_lines
from spellwork.sources.layouts import TABLE_LAYOUTS, layout_to_ddl
from spellwork.sources.publishing import VersionedFolder, overwrite_table
from spellwork.sources.sheets import load_sheets, build_sheet_layouts
from spellwork.sources.tables import ParquetTables
from spellwork.sources.upload import RECEIPTS
from spellwork.vocabulary import EVENT_TYPES

CliArgs = argparse.Namespace
Command = Callable[[SparkSession, CliArgs], DataFrame | None]

_MAX_DISPLAY_ROWS = 50


def _resolve_tables_dir(spark: SparkSession, path: str) -> str:
    """The current version of a published register, or the path itself if it holds the tables directly."""
    return (VersionedFolder(spark, path).versions() or [path])[-1]


def _load_register(spark: SparkSession, given: CliArgs) -> Register:
    rules = CleaningRules(last_start=given.last_start, last_event=given.last_event)
    register = Register.in_folder(
        spark, _resolve_tables_dir(spark, given.register), rules
    )
    return (
        register.with_log(read_event_log(spark, given.log)) if given.log else register
    )


def repair(spark: SparkSession, given: CliArgs) -> DataFrame:
    """Turn a folder of Latin-1 export files into repaired UTF-8 CSV files."""
    return (
        publish_repaired_files(read_export_lines(spark, given.files), given.output)
        .groupBy("source")
        .count()
    )


def upload(spark: SparkSession, given: CliArgs) -> DataFrame:
    """Load a folder of export files into the register tables and their event log; keys go on from --log."""
    last_keys = IncrementalEventLog(spark, given.log).last_keys() if given.log else None
    tables = ingest_with_event_log(
        read_export_lines(spark, given.files), given.register, last_keys
    )
    return (
        tables.scan(RECEIPTS)
        .groupBy("source", "status")
        .count()
        .orderBy("source", "status")
    )


def sheets(spark: SparkSession, given: CliArgs) -> DataFrame:
    """Load the town's UTF-8 CSV sheets into typed tables, by the layouts in a CSV or Parquet file."""
    schema = layout_to_ddl(TABLE_LAYOUTS["sheet_layout"])
    is_csv = given.layouts.endswith(".csv")
    columns = (
        read_csv(spark, given.layouts, schema)
        if is_csv
        else spark.read.schema(schema).parquet(given.layouts)
    )
    lines = read_export_lines(spark, given.files).withColumn(
        "line_text", F.decode("line_bytes", "UTF-8")
    )
    receipts = load_sheets(lines, build_sheet_layouts(columns), given.output).scan(
        RECEIPTS
    )
    return receipts.groupBy("sheet", "status").count().orderBy("sheet", "status")


def merge(spark: SparkSession, given: CliArgs) -> None:
    """Merge a delivery of new register rows, with keys that are new too, into a stored event log."""
    arrived = ParquetTables(spark, _resolve_tables_dir(spark, given.tables))
    IncrementalEventLog(spark, given.log).merge(
        given.delivery, {name: arrived.scan(name) for name in EVENT_TYPES}
    )


def backtest(spark: SparkSession, given: CliArgs) -> DataFrame:
    """Run or resume the experiment of a JSON file, and append its runs to the result tables."""
    experiment = Experiment.from_file(given.config)
    store = ResultStore(spark, given.results)
    run_backtest(_load_register(spark, given), experiment, store).raise_failures()
    return filter_by_values(store.results(), {"experiment": [experiment.name]})


def compare(spark: SparkSession, given: CliArgs) -> DataFrame:
    """Rank the recorded model settings, or show one of their metrics by action date."""
    results = filter_by_values(ResultStore(spark, given.results).results(), given.where)
    return (
        metric_by_date(results, given.by_date)
        if given.by_date
        else summary_across_dates(results)
    )


def train(spark: SparkSession, given: CliArgs) -> None:
    """Fit one model as of an action date, and save it with its feature encoding."""
    split = ActionDateSplit(given.on, timedelta(days=given.train_days))
    spec = ModelSpec(given.type, given.params)
    settings = FeatureSettings(lag_months=given.lag_months)
    Scorer.fit(
        _load_register(spark, given), split, spec, given.features, settings
    ).save(spark, given.model)


def score(spark: SparkSession, given: CliArgs) -> DataFrame:
    """Score the spells that are open on a day with a saved model, and add the scores to --results if given."""
    scorer = Scorer.load(spark, given.model)
    register = _load_register(spark, given)
    scores = materialize(scorer.score_caseload(register, given.on))
    if given.results:
        run_id = f"{scorer.model_id}-{scorer.caseload_id(register, given.on)}"
        ResultStore(spark, given.results).append(run_id, {}, scores)
    return scores


def rank(spark: SparkSession, given: CliArgs) -> DataFrame:
    """List the people at risk, from the stored scores of the latest day."""
    scores = ResultStore(spark, given.results).table(SCORES)
    applications = _load_register(spark, given).applications()
    return risk_list(
        scores, applications, filters=given.where, page=given.page
    ).orderBy("list_rank")


def audit(spark: SparkSession, given: CliArgs) -> DataFrame:
    """Show how the errors of the stored scores fall by time in the system and by sex."""
    scores = ResultStore(spark, given.results).table(SCORES)
    spells = _load_register(spark, given).spells_with_exits()
    judged = materialize(scores_with_outcomes(scores, spells, ["sexo"]))
    return errors_by_group(judged, CASE_LIST_LENGTHS, AUDITED_ATTRIBUTES)


def query(spark: SparkSession, given: CliArgs) -> DataFrame:
    """Run a ready-made query on a folder of tables; its help lists them all."""
    run = all_queries()[given.name]
    options = {"output_dir": given.output_dir} if given.output_dir else {}
    if options and "output_dir" not in inspect.signature(run).parameters:
        raise ValueError(
            f"{given.name} writes no tables of its own; use --save to keep its rows."
        )
    return run(spark, _resolve_tables_dir(spark, given.tables), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spellwork", description="Job-centre journeys and risk models on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *paths: str, gives_rows: bool = True
    ) -> argparse.ArgumentParser:
        options = subcommands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path)
        if "register" in paths:
            day = {
                "type": date.fromisoformat,
                "metavar": "DAY",
                "help": "the last one to count (%(default)s)",
            }
            options.add_argument(
                "--last-start", default=DEFAULT_RULES.last_start, **day
            )
            options.add_argument(
                "--last-event", default=DEFAULT_RULES.last_event, **day
            )
            options.add_argument(
                "--log", metavar="PATH", help="a stored event log of the register"
            )
        if gives_rows:
            options.add_argument(
                "--save",
                metavar="PATH",
                help="publish all rows as Parquet instead of showing some",
            )
        return options

    add(repair, "files", "output")
    add(upload, "files", "register")
    add(sheets, "files", "layouts", "output")
    add(merge, "tables", "log", gives_rows=False).add_argument(
        "--delivery", type=int, required=True
    )
    add(backtest, "config", "register", "results")

    comparing = add(compare, "results")
    comparing.add_argument(
        "--where",
        type=json.loads,
        default={},
        help='allowed values, such as {"k_value": [50]}',
    )
    comparing.add_argument("--by-date", metavar="METRIC")

    training = add(train, "register", "model", gives_rows=False)
    training.add_argument("--on", type=date.fromisoformat, required=True, metavar="DAY")
    training.add_argument("--train-days", type=int, default=730)
    training.add_argument("--type", choices=MODEL_TYPES, default="lg")
    training.add_argument(
        "--params", type=json.loads, default={}, help='such as {"n_estimators": 200}'
    )
    training.add_argument(
        "--features", nargs="+", choices=FEATURE_SETS, default=FULL_SETS
    )
    training.add_argument(
        "--lag-months",
        type=int,
        default=0,
        help="1 takes the intake of the last complete month",
    )

    scoring = add(score, "register", "model")
    scoring.add_argument("--on", type=date.fromisoformat, required=True, metavar="DAY")
    scoring.add_argument("--results", metavar="PATH")

    ranking = add(rank, "register", "results")
    ranking.add_argument(
        "--where",
        type=json.loads,
        default={},
        help='allowed values, such as {"sexo": ["F"]}',
    )
    ranking.add_argument("--page", type=int)
    add(audit, "register", "results")

    querying = add(query, "tables")
    querying.add_argument("name", choices=all_queries(), metavar="name")
    querying.add_argument(
        "--output-dir", help="where a query that writes tables keeps them"
    )
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and show or save the rows that it gives."""
    given = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        rows = given.command(start_session(), given)
    except (ValueError, FileNotFoundError) as refusal:
        raise SystemExit(f"spellwork: {refusal}") from refusal
    if rows is not None and given.save:
        overwrite_table(rows, given.save)
    elif rows is not None:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)
