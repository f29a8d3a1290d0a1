"""Command-line interface with one subcommand per job, run on one series or all of them."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from gridmorrow import plans
from gridmorrow.jobs import (
    backtest,
    daily,
    ingest,
    launch,
    live,
    monitoring,
    registry,
    training,
    trials,
    warehouse,
)
from gridmorrow.models.settings import Settings
from gridmorrow.session import build_session
from gridmorrow.sources import catalog
from gridmorrow.sources.store import TableSpec
from gridmorrow.streaming import journal, load, weather
from gridmorrow.streaming.runner import Pace
from gridmorrow.workspace import Workspace

STREAMS = {
    "consumption": load.stream_consumption,
    "benchmark": load.stream_benchmark_errors,
    "weather": weather.stream_national_weather,
    "live-weather": weather.stream_live_weather,
    "journal": journal.stream_journal,
}

Action = Callable[[Workspace, argparse.Namespace], DataFrame | None]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``gridmorrow.plans`` modules, keyed by name."""
    module_infos = (
        info for info in pkgutil.iter_modules(plans.__path__) if not info.ispkg
    )
    modules = [
        importlib.import_module(f"{plans.__name__}.{info.name}")
        for info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _date_or_instant(text: str) -> dt.date | dt.datetime:
    if len(text) <= len("2026-01-20"):
        return dt.date.fromisoformat(text)
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def _settings(args: argparse.Namespace) -> Settings:
    training_options = {"speedup": args.speedup, "stop_early": not args.all_rounds}
    return Settings(args.rounds, args.learning_rate, args.leaves, **training_options)


def _ingest(ws: Workspace, args: argparse.Namespace) -> DataFrame:
    return ingest.ingest(ws, args.only or tuple(ingest.SOURCES), args.force)


def _train(ws: Workspace, args: argparse.Namespace) -> DataFrame:
    registry.import_champions(ws)
    return training.train_and_promote(ws, _settings(args), args.promote)


def _score(ws: Workspace, _: argparse.Namespace) -> DataFrame:
    live.import_journal(ws)
    return live.score_live(ws)


def _stream(ws: Workspace, args: argparse.Namespace) -> None:
    STREAMS[args.name](ws, Pace(args.interval, args.files_per_batch)).awaitTermination()


def _query(ws: Workspace, args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.name]
    cli_options = {
        "settings": _settings(args),
        "candidates": [
            replace(candidate, speedup=args.speedup, stop_early=not args.all_rounds)
            for candidate in trials.CANDIDATES
        ],
        "cutoff": args.cutoff,
        "last_day": args.last_day,
    }
    kwargs = {
        name: cli_options[name]
        for name in inspect.signature(query).parameters
        if name in cli_options
    }
    kwargs |= {"run_time": args.at, "series_id": args.series, "store_dir": args.store}
    return query(ws.spark, ws.data_dir, **kwargs)


def _superseded(ws: Workspace, _: argparse.Namespace) -> None:
    for _, spec in inspect.getmembers(
        catalog, lambda value: isinstance(value, TableSpec)
    ):
        for folder in ws.table(spec).superseded_folders():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridmorrow", description="Day-ahead load forecasting."
    )
    parser.add_argument("--data", required=True, help="folder of the landed tables")
    parser.add_argument("--store", help="folder of the tables that the jobs keep")
    parser.add_argument("--series", type=int, help="work on this series only")
    now = dt.datetime.now(dt.timezone.utc)
    parser.add_argument(
        "--at", type=_date_or_instant, default=now, help="ISO run date or time (now)"
    )
    parser.add_argument(
        "--output", help="also write the result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, action: Action, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(**{"action": action, "is_check": False, **defaults})
        return subparser

    def add_model_command(
        name: str, summary: str, action: Action
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, summary, action)
        defaults = Settings()
        subparser.add_argument(
            "--rounds", type=int, default=defaults.num_rounds, help="at most"
        )
        subparser.add_argument(
            "--learning-rate", type=float, default=defaults.learning_rate
        )
        subparser.add_argument("--leaves", type=int, default=defaults.num_leaves)
        subparser.add_argument(
            "--speedup", type=int, default=1, help="fewer, larger rounds"
        )
        subparser.add_argument(
            "--all-rounds", action="store_true", help="do not stop on validation days"
        )
        return subparser

    add_model_command(
        "go-live",
        "take new series from raw exports to their first forecast",
        lambda ws, args: launch.go_live(ws, _settings(args)),
    )
    sub = add_command("ingest", "bring the raw store up to date", _ingest)
    sub.add_argument(
        "--only", action="append", choices=ingest.SOURCES, help="just this source"
    )
    sub.add_argument(
        "--force", action="store_true", help="rewrite what is up to date too"
    )
    add_command(
        "build",
        "rebuild the warehouse and check it",
        lambda ws, _: warehouse.build_warehouse(ws),
        is_check=True,
    )
    add_command(
        "check",
        "run the data checks",
        lambda ws, _: warehouse.check_warehouse(ws),
        is_check=True,
    )
    add_model_command(
        "backtest",
        "replay history month by month and publish the scores",
        lambda ws, args: backtest.run_backtest(ws, _settings(args)),
    )
    add_command(
        "rescore",
        "publish the backtest's scores anew",
        lambda ws, _: backtest.publish_scores(ws),
    )
    sub = add_model_command(
        "train", "train a challenger and promote it where it wins", _train
    )
    sub.add_argument(
        "--promote", action="store_true", help="promote it whatever its score"
    )
    add_model_command(
        "predict",
        "issue tomorrow's forecast",
        lambda ws, args: live.issue_forecast(ws, _settings(args)),
    )
    add_command("score", "freeze new actuals and score the live forecasts", _score)
    add_command(
        "drift",
        "report whether retraining is due",
        lambda ws, _: monitoring.report_drift(ws),
    )
    add_model_command(
        "daily",
        "run the whole daily cycle",
        lambda ws, args: daily.daily_cycle(ws, _settings(args)),
    )
    sub = add_command(
        "forecast", "show an issued day", lambda ws, args: ws.issued_day(args.day)
    )
    sub.add_argument(
        "--day", type=dt.date.fromisoformat, help="the target day (the latest)"
    )
    add_command(
        "metrics",
        "show the published reports",
        lambda ws, _: monitoring.read_overview(ws),
    )
    sub = add_command("stream", "keep a table current as files land", _stream)
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--interval", help="such as '5 minutes'; without it, drain and stop"
    )
    sub.add_argument("--files-per-batch", type=int)
    sub = add_model_command("query", "run any named query", _query)
    sub.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    sub.add_argument(
        "--cutoff",
        type=dt.date.fromisoformat,
        help="the last day that a cold start trains on",
    )
    sub.add_argument(
        "--last-day", type=dt.date.fromisoformat, help="the last day that it forecasts"
    )
    add_command(
        "superseded", "list the store's folders that are no longer read", _superseded
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it ran the data checks and any of them failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    ws = plans.reading(
        build_session(),
        args.data,
        run_time=args.at,
        series_id=args.series,
        store_dir=args.store,
    )
    result_df = args.action(ws, args)
    if result_df is None:
        return 0
    if args.output:
        result_df.write.parquet(args.output)
    display_df = result_df.filter("NOT passed") if args.is_check else result_df
    display_df.show(truncate=False)
    return int(args.is_check and not display_df.isEmpty())
