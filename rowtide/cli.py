"""Run ingestion, warehouse maintenance, SQL queries or built-in plans from the command line."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

import rowtide.plans
from rowtide.core.folders import Folder
from rowtide.core.runtime import build_session
from rowtide.core.scratch import scratch_scope
from rowtide.jobs import catalog, views
from rowtide.jobs.warehouse import PERIOD_DAYS, Warehouse
from rowtide.operators import metrics, transport
from rowtide.sources.database import POSTGRES_LSN_QUERY, Database
from rowtide.sources.inputs import EVENT_SCHEMA, LOG_SCHEMA, read_stream
from rowtide.sources.topic import FolderTopic, KafkaTopic
from rowtide.streaming.enrich import OrderItemJoiner, SalesEnricher
from rowtide.streaming.flow import Flow
from rowtide.streaming.ingest import Ingestor, TopicConsumer
from rowtide.streaming.live_sales import LiveSalesJob
from rowtide.streaming.monitors import (
    BuyerSessions,
    ChangeRates,
    OrderBursts,
    StuckOrders,
)
from rowtide.streaming.state import CategorySales, LowStock, SilverUpserter

KAFKA_PREFIX = "kafka://"
STREAM_CONSUMERS = {
    "silver_upsert": SilverUpserter,
    "category_sales": CategorySales,
    "low_stock": LowStock,
    "enrich_sales": SalesEnricher,
    "order_item_join": OrderItemJoiner,
    "change_rates": ChangeRates,
    "order_bursts": OrderBursts,
    "stuck_orders": StuckOrders,
    "buyer_sessions": BuyerSessions,
}


def plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in plans, keyed by name."""
    names = [module.name for module in pkgutil.iter_modules(rowtide.plans.__path__)]
    modules = [
        import_module(f"rowtide.plans.{name}")
        for name in names
        if not name.endswith(("common", "_sql"))
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _configure_plan(
    name: str, params: dict[str, str]
) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a plan by name and bind its parameters, parsed from strings."""
    plan = plans().get(name)
    if plan is None:
        raise ValueError(f"there is no plan named {name}")
    types = {
        key: hint
        for key, hint in get_type_hints(plan).items()
        if key not in ("spark", "data_dir", "return")
    }
    if params.keys() - types.keys():
        raise ValueError(f"{name} takes {', '.join(types) or 'no parameters'}")
    return partial(
        plan,
        **{
            key: int(value) if types[key] is int else value
            for key, value in params.items()
        },
    )


def _open_topic(spark: SparkSession, location: str) -> FolderTopic | KafkaTopic:
    if location.startswith(KAFKA_PREFIX):
        return KafkaTopic(spark, *location.removeprefix(KAFKA_PREFIX).split("/", 1))
    return FolderTopic(spark, Folder(spark, location).make())


def _broken_limit(text: str) -> int | None:
    return None if text == "any" else int(text)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def setup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create any missing warehouse tables and show a summary of the warehouse's contents."""
    return Warehouse(spark, args.warehouse).set_up(args.ignore_deletes).census()


def clean(spark: SparkSession, args: Namespace) -> None:
    """Drop the warehouse's tables, views and checkpoints."""
    Warehouse(spark, args.warehouse).clean()


def reset(spark: SparkSession, args: Namespace) -> None:
    """Drop and recreate the warehouse, so its consumers restart from the beginning."""
    Warehouse(spark, args.warehouse).reset(args.ignore_deletes)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the history tables into a few files sorted by id and time."""
    Warehouse(spark, args.warehouse).compact()


def erase(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the user history table to erase the PII of deleted accounts."""
    if stale_paths := Warehouse(spark, args.warehouse).erase_deleted_users():
        raise SystemExit(
            f"the erasure is incomplete until these superseded folders are removed: {', '.join(stale_paths)}"
        )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive history table versions that were superseded before the retention horizon."""
    Warehouse(spark, args.warehouse).archive(args.horizon_ms)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Register the warehouse's tables and views in a catalog database for dashboards to query."""
    catalog.publish(Warehouse(spark, args.warehouse), args.database)


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Drop the warehouse's tables and views from a catalog database, keeping the data files."""
    catalog.unpublish(Warehouse(spark, args.warehouse), args.database)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL against the history tables, current-state views and sales view."""
    return Warehouse(spark, args.warehouse).sql(args.text)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Append a batch of decoded events to the history tables. Idempotent per batch name."""
    Warehouse(spark, args.warehouse, args.period_days).load(
        Folder(spark, args.events).read(EVENT_SCHEMA), args.batch
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Convert the database log into topic records, resuming from the checkpoint."""
    job = Ingestor(
        spark,
        args.relations,
        _open_topic(spark, args.topic),
        args.position,
        args.format,
    )
    job.drain(read_stream(Folder(spark, args.log), LOG_SCHEMA), args.interval)


def consume(spark: SparkSession, args: Namespace) -> None:
    """Append topic records to the history tables, resuming from the checkpoint."""
    job = TopicConsumer(
        Warehouse(spark, args.warehouse, args.period_days),
        args.position,
        args.max_broken,
        args.format,
    )
    job.drain(_open_topic(spark, args.topic).stream(args.batch_size), args.interval)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that incrementally updates its tables from a folder of decoded events."""
    job = STREAM_CONSUMERS[args.job](spark, args.folder)
    events = read_stream(
        Folder(spark, args.events),
        EVENT_SCHEMA,
        None if job.ORDERED else args.batch_size,
    )
    job.drain(events, args.interval)


def live(spark: SparkSession, args: Namespace) -> None:
    """Maintain a materialized sales table from the topic, and write its events to <folder>/events for 'follow'."""
    LiveSalesJob(spark, args.folder, args.format).drain(
        _open_topic(spark, args.topic).stream(), args.interval
    )


def lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the warehouse's consumer lag for each partition of a topic folder."""
    return TopicConsumer(Warehouse(spark, args.warehouse)).lag(
        FolderTopic(spark, args.topic).read()
    )


def flow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the log-to-warehouse pipeline until caught up, report the backlog and show the dashboard."""
    pipeline = Flow(spark, args.root, args.relations, args.max_broken)
    log_folder = Folder(spark, args.log)
    pipeline.report_backlog("before", log_folder.read(LOG_SCHEMA))
    warehouse = pipeline.run(read_stream(log_folder, LOG_SCHEMA))
    pipeline.report_backlog("after", log_folder.read(LOG_SCHEMA))
    return metrics.dashboard(warehouse.sql(f"TABLE {views.SALES_NAME}"))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the four source tables over JDBC to a new data folder."""
    print(
        Database(spark, {"url": args.url, **dict(args.option)}).export(
            args.data_dir, args.position_query
        )
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in plan on a data folder."""
    return args.plan(spark, args.data_dir)


# Argument definitions shared by all subcommands.
ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "root": {"help": "the folder for topic, positions and warehouse"},
    "data_dir": {"help": "a folder of input tables, each named <table>.parquet"},
    "plan": {"help": "a name that 'list' shows"},
    "database": {"help": "the name of a database in Spark's catalog"},
    "job": {
        "choices": list(STREAM_CONSUMERS),
        "help": "what to keep up to date; see the plan stream_<job>",
    },
    "folder": {"help": "the folder for the job's position and tables"},
    "text": {"help": "a Spark SQL statement"},
    "--ignore-deletes": {
        "action": "store_true",
        "help": "give deletes no effect until the next reset",
    },
    "--events": {"required": True, "help": "Parquet files of decoded events"},
    "--batch": {"required": True, "help": "a name for this load"},
    "--log": {"required": True, "help": "Parquet files of log messages"},
    "--relations": {"required": True, "help": "Parquet files of table descriptions"},
    "--topic": {
        "required": True,
        "help": f"a folder, or {KAFKA_PREFIX}<servers>/<name>",
    },
    "--position": {
        "required": True,
        "help": "the folder in which the job saves how far it has read",
    },
    "--format": {
        "choices": list(transport.ENCODERS),
        "default": transport.PROTOBUF,
        "help": "the records' encoding",
    },
    "--interval": {
        "help": "keep running with a batch this often, such as '5 seconds'; else end when caught up"
    },
    "--batch-size": {
        "type": int,
        "help": "the most files or Kafka records in a batch; enrich_sales takes all",
    },
    "--horizon-ms": {
        "type": int,
        "required": True,
        "help": "the moment from which every state stays answerable",
    },
    "--period-days": {
        "type": int,
        "default": PERIOD_DAYS,
        "help": "how many days of history share a folder",
    },
    "--max-broken": {
        "type": _broken_limit,
        "default": 0,
        "help": "broken records to tolerate, or 'any' (default 0)",
    },
    "--url": {"required": True, "help": "the database's JDBC address"},
    "--option": {
        "type": _setting,
        "action": "append",
        "default": [],
        "help": "a JDBC source option as name=value",
    },
    "--position-query": {
        "default": POSTGRES_LSN_QUERY,
        "help": "SQL that returns the current log position",
    },
    "--set": {
        "type": _setting,
        "action": "append",
        "default": [],
        "help": "a parameter of the plan as name=value",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}
COMMANDS = {
    setup: ["warehouse", "--ignore-deletes", "--output"],
    clean: ["warehouse"],
    reset: ["warehouse", "--ignore-deletes"],
    compact: ["warehouse"],
    erase: ["warehouse"],
    archive: ["warehouse", "--horizon-ms"],
    publish: ["warehouse", "database"],
    withdraw: ["warehouse", "database"],
    sql: ["warehouse", "text", "--output"],
    backfill: ["warehouse", "--events", "--batch", "--period-days"],
    ingest: ["--log", "--relations", "--topic", "--position", "--format", "--interval"],
    consume: [
        "warehouse",
        "--topic",
        "--max-broken",
        "--format",
        "--interval",
        "--batch-size",
        "--period-days",
    ],
    follow: ["job", "folder", "--events", "--interval", "--batch-size"],
    live: ["folder", "--topic", "--format", "--interval"],
    lag: ["warehouse", "--topic", "--output"],
    flow: ["root", "--log", "--relations", "--max-broken", "--output"],
    export: ["data_dir", "--url", "--option", "--position-query"],
    run: ["plan", "data_dir", "--set", "--output"],
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rowtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the ready-made plans.").set_defaults(
        command=None
    )
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    subparsers.choices["consume"].add_argument(
        "--position",
        help="where to save how far the job has read; by default in the warehouse, whose reset clears it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, plan in plans().items():
            print(f"{name}: {plan.__doc__.splitlines()[0]}")
        return
    if args.command is run:
        try:
            args.plan = _configure_plan(args.plan, dict(args.set))
        except ValueError as exc:
            parser.error(str(exc))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    with scratch_scope():
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(50, truncate=60)
