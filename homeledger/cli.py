"""Run a job from the command line, or list the jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from homeledger import catalog
from homeledger.functions.adverts import LISTING_URL_PREFIX
from homeledger.plans.market import Market, RefreshedMarket
from homeledger.plans.models import offer_to_sql
from homeledger.plans.refresh import refresh
from homeledger.plans.run import Run
from homeledger.session import get_application_session
from homeledger.sources.landed import Sources
from homeledger.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name in catalog.jobs():
            print(f"{name:32}{catalog.summary(name)}")
        return

    if (
        args.command == "refresh"
        and args.resume
        and not (args.run_id and args.run_time)
    ):
        raise SystemExit("--resume needs the stopped run's --run-id and --run-time")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("homeledger").setLevel(logging.INFO)
    spark = get_application_session()
    if args.command == "refresh":
        market = _build_market(spark, args, Market)
        for outcome in refresh(market, resume=args.resume):
            print(
                f"{outcome.table_name:26}{outcome.status:9}{outcome.seconds:8.1f} s  {outcome.message}"
            )
        if args.sql_names:
            offer_to_sql(market)
        return

    market = _build_market(
        spark, args, RefreshedMarket if args.from_refresh else Market
    )
    job = catalog.jobs()[args.job]
    options = {
        name: _parse_option_value(job, name, value) for name, value in args.option
    }
    with scratch_scope(spark):
        result = job(spark, market, **options)
        table = market.table("results", args.job).replace(result, market.run.run_id)
    table.read().show()
    print(f"Stored in {table.path}")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--sources", required=True, help="folder that holds <source>.parquet"
    )
    _add_key_value_option(
        common, "--source", "another place for one source: a path, or table:<name>"
    )
    common.add_argument("--output", required=True, help="folder for the stored tables")
    common.add_argument("--run-id", help="default: a new one")
    common.add_argument(
        "--run-time", type=datetime.fromisoformat, help="UTC; default: now"
    )
    common.add_argument(
        "--url-prefix", default=LISTING_URL_PREFIX, help="start of advert links"
    )

    parser = argparse.ArgumentParser(prog="homeledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    refresh_parser = subparsers.add_parser(
        "refresh", parents=[common], help="rebuild the nine tables"
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="keep what this run id completed"
    )
    refresh_parser.add_argument(
        "--sql-names", action="store_true", help="name the tables in the catalog"
    )
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run one job and store its result"
    )
    run_parser.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    run_parser.add_argument(
        "--from-refresh", action="store_true", help="read the refreshed snapshots"
    )
    _add_key_value_option(run_parser, "--option", "a keyword argument of the job")
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def assignment(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _parse_option_value(job: Callable, name: str, raw_value: str) -> object:
    """Convert an option value to int or float if the job's parameter is annotated as such."""
    parameters = inspect.signature(job).parameters
    if name not in list(parameters)[2:]:
        raise SystemExit(f"{job.__name__} has no option {name}")
    param_type = parameters[name].annotation
    return param_type(raw_value) if param_type in (int, float) else raw_value


def _build_market(
    spark: SparkSession, args: argparse.Namespace, market_cls: type[Market]
) -> Market:
    locations = Sources.in_folder(spark, args.sources).locations | dict(args.source)
    default_run = Run.now()
    run = Run(
        args.run_id or default_run.run_id,
        args.run_time or default_run.started_at,
        pinned=bool(args.run_id),
    )
    log.info(
        "Running with --run-id %s --run-time %s", run.run_id, run.started_at.isoformat()
    )
    return market_cls(Sources(spark, locations), args.output, run, args.url_prefix)
