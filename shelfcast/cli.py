"""Command-line interface for running the weekly retrain, or any other job by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import SparkSession

from shelfcast.forecasting.model import FULL_FIT, Boosting
from shelfcast.jobs import JOBS
from shelfcast.operators.marts import TOP_PRODUCTS
from shelfcast.operators.promotion import MIN_GAIN_PCT
from shelfcast.operators.quality import Check
from shelfcast.operators.rule_table import checks_from_json
from shelfcast.plans.build import relation_schemas
from shelfcast.plans.retrain import STAGES, RetrainSettings, retrain
from shelfcast.session import build_session
from shelfcast.storage import revisions
from shelfcast.streaming.runner import TriggerConfig


def _list_jobs(_: argparse.Namespace) -> int:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:<{width}}  {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _read_checks(spark: SparkSession, path: Path | None) -> dict[int, Check]:
    return checks_from_json(path.read_text(), relation_schemas(spark)) if path else {}


def _run_job(arguments: argparse.Namespace) -> int:
    job = JOBS[arguments.job]
    cli_options = {
        "out_dir": arguments.out_dir,
        "run_id": arguments.run_id,
        "top_n": arguments.top_n,
        "min_gain_pct": arguments.min_gain_pct,
        "boosting": arguments.trees and Boosting(trees=arguments.trees),
        "pace": arguments.every and TriggerConfig(interval=arguments.every),
        "strict": arguments.strict or None,
        "loose_files": arguments.loose_files or None,
        "checks": arguments.checks,
        "time_formats": arguments.time_formats,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := sorted(options.keys() - inspect.signature(job).parameters.keys()):
        raise SystemExit(
            f"{arguments.job} has no setting for: {', '.join(unsupported)}"
        )
    spark = build_session(arguments.master)
    if arguments.checks:
        options["checks"] = _read_checks(spark, arguments.checks)
    result = job(spark, arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=60)
    return 0


def _retrain(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    settings = RetrainSettings(
        lines_path=arguments.lines,
        warehouse_dir=arguments.warehouse,
        models_dir=arguments.models,
        run_id=arguments.run_id,
        catalog_prefix=arguments.catalog_prefix,
        top_n=arguments.top_n,
        boosting=Boosting(trees=arguments.trees),
        min_gain_pct=arguments.min_gain_pct,
        fallback_paths=tuple(arguments.fallback),
        cache_dir=arguments.cache,
        checks=tuple(_read_checks(spark, arguments.checks).values()),
        time_format=arguments.time_format,
        keep_extra_columns=arguments.keep_extra_columns,
    )
    outcome = retrain(spark, settings, arguments.restart_at, arguments.stop_after)
    print(json.dumps(asdict(outcome), indent=2))
    return 0 if outcome.status in ("trained", "paused") else 1


def _list_superseded(arguments: argparse.Namespace) -> int:
    for revision in revisions.find_superseded(
        build_session(arguments.master), arguments.folder
    ):
        print(revision)
    return 0


def _positive(text: str) -> int:
    if not text.isdigit() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Demand forecasting on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    retrain_cmd = commands.add_parser(
        "retrain", help="load, build, check, train and gate"
    )
    retrain_cmd.set_defaults(command=_retrain)
    retrain_cmd.add_argument(
        "--lines", required=True, help="invoice lines: Parquet, .csv, .zip or .orc"
    )
    retrain_cmd.add_argument(
        "--fallback", nargs="+", default=[], help="lines to try if those fail"
    )
    retrain_cmd.add_argument(
        "--cache", help="folder that keeps the lines; once full, it is used alone"
    )
    retrain_cmd.add_argument(
        "--time-format", help="Spark pattern of the times, such as 'd.M.yyyy H:mm'"
    )
    retrain_cmd.add_argument(
        "--keep-extra-columns", action="store_true", help="in the raw table"
    )
    retrain_cmd.add_argument(
        "--checks", type=Path, help="JSON file of rules that can block the run"
    )
    retrain_cmd.add_argument(
        "--warehouse", required=True, help="folder for the raw table and marts"
    )
    retrain_cmd.add_argument(
        "--models", required=True, help="folder for the models and the registry"
    )
    retrain_cmd.add_argument(
        "--run-id", required=True, type=int, help="new each week; same to resume"
    )
    retrain_cmd.add_argument(
        "--restart-at", choices=STAGES, help="redo this stage and those after it"
    )
    retrain_cmd.add_argument(
        "--stop-after", choices=STAGES, help="pause the run after this stage"
    )
    retrain_cmd.add_argument(
        "--catalog-prefix", help="put before the schema names raw and marts"
    )
    retrain_cmd.add_argument(
        "--top-n", type=_positive, default=TOP_PRODUCTS, help="products to model"
    )
    retrain_cmd.add_argument(
        "--trees", type=_positive, default=FULL_FIT.trees, help="trees to fit"
    )
    retrain_cmd.add_argument(
        "--min-gain-pct", type=float, default=MIN_GAIN_PCT, help="the gate's bar"
    )

    run_cmd = commands.add_parser("run", help="run one job on a data folder")
    run_cmd.set_defaults(command=_run_job)
    run_cmd.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'shelfcast list'"
    )
    run_cmd.add_argument("data_dir", help="folder with the input tables")
    run_cmd.add_argument(
        "--out-dir", help="folder for the job's tables; give it again to resume"
    )
    run_cmd.add_argument(
        "--save", help="new folder for the result as Parquet, instead of showing it"
    )
    run_cmd.add_argument(
        "--run-id", type=int, help="for the weekly jobs: new each week"
    )
    run_cmd.add_argument("--top-n", type=_positive, help="how many best sellers")
    run_cmd.add_argument("--trees", type=_positive, help="trees to fit")
    run_cmd.add_argument("--min-gain-pct", type=float, help="the gate's bar")
    run_cmd.add_argument(
        "--checks", type=Path, help="JSON file of rules that can block a build"
    )
    run_cmd.add_argument(
        "--time-formats", nargs="+", help="Spark patterns to try on each file"
    )
    run_cmd.add_argument(
        "--every", help="keep a stream running at this interval, such as '5 minutes'"
    )
    run_cmd.add_argument(
        "--strict", action="store_true", help="fail if a quality check fails"
    )
    run_cmd.add_argument(
        "--loose-files", action="store_true", help="data_dir holds the zip files"
    )

    superseded_cmd = commands.add_parser(
        "superseded", help="list stored revisions that may be expired"
    )
    superseded_cmd.set_defaults(command=_list_superseded)
    superseded_cmd.add_argument("folder", help="a warehouse, models or output folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a retrain trained nothing."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    return arguments.command(arguments)
