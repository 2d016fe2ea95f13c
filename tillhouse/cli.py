"""Command-line interface with one subcommand per job, for use from a scheduler or a shell.

A STORE is a directory of Parquet tables or a ``jdbc:`` URL. TOPICS is ``kafka://host:port`` or
the path of a Parquet table of messages.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import QUERIES
from tillhouse.functions.times import utc_now
from tillhouse.model import (
    AUDIT_LOG,
    CATEGORY_GROUPS,
    DELETE_REQUESTS,
    INTAKE_ROWS,
    REJECTED_MESSAGES,
    TABLE_BY_NAME,
    Table,
)
from tillhouse.plans.changes import archiving, capture, comparison, replication
from tillhouse.plans.generation.tables import ShopGenerator, ShopSize
from tillhouse.plans.loading.loader import load_rows
from tillhouse.plans.marts import refresh
from tillhouse.plans.relations.deletion import delete_cascading
from tillhouse.plans.transfer.publishing import publish_tables
from tillhouse.session import build_session
from tillhouse.sources.database import open_store
from tillhouse.sources.stores import Store, stream_files
from tillhouse.sources.topics import Topics, read_topics
from tillhouse.streaming import ingest, monitors, replicas
from tillhouse.streaming.database_ingest import DatabaseIngest
from tillhouse.streaming.replay import replay_reviews

TOPIC_JOBS = {
    "ingest": ingest.TopicIngest,
    "database-ingest": DatabaseIngest,
    "quarantine": ingest.Quarantine,
    "topic-health": lambda store, folder, topics: monitors.TopicHealth(
        store.spark, folder, topics
    ),
    "review-bursts": lambda store, folder, topics: monitors.ReviewBursts(
        store.spark, folder, topics
    ),
    "rating-windows": monitors.RatingWindows,
    "daily-registrations": monitors.DailyRegistrations,
}
LOG_JOBS = {
    "products": replicas.LiveTable,
    "average-check": replicas.LiveAverageCheck,
    "products-rating": replicas.LiveProductsRating,
    "order-assembly": lambda store, folder: replicas.OrderAssembly(store.spark, folder),
}


def _open_store_from_args(
    spark: SparkSession, args: Namespace, option_name: str = "store"
) -> Store:
    connection_options = {
        key: getattr(args, f"{option_name}_{key}")
        for key in ("driver", "schema", "max_connections", "times_as_text")
    }
    properties = dict(
        setting.split("=", 1) for setting in getattr(args, f"{option_name}_property")
    )
    return open_store(
        spark, getattr(args, option_name), properties=properties, **connection_options
    )


def _get_topics(args: Namespace) -> Topics:
    return Topics(args.user_topic, args.review_topic)


def _read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(path)


def _print_rows(summary_df: DataFrame) -> None:
    """Print every row, fetching one partition at a time."""
    for row in chain(
        [summary_df.columns],
        summary_df.orderBy(summary_df.columns[:2]).toLocalIterator(),
    ):
        print("|", " | ".join(f"{value!s:20}" for value in row), "|")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Clean, validate and load input rows into the shop tables."""
    intake_df = _read_parquet(spark, args.intake, INTAKE_ROWS)
    outcomes_df = load_rows(
        intake_df,
        _open_store_from_args(spark, args),
        args.as_of,
        args.journal,
        log=not args.no_log,
    )
    _print_rows(outcomes_df.groupBy("table_name", "outcome").count())


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the message topics."""
    job_kwargs = (
        {"streamed_parents": args.streamed_parents}
        if args.job.endswith("ingest")
        else {}
    )
    job = TOPIC_JOBS[args.job](
        _open_store_from_args(spark, args), args.folder, _get_topics(args), **job_kwargs
    )
    job.start(
        read_topics(spark, args.topics, _get_topics(args), args.per_batch), args.every
    ).awaitTermination()


def _progress(spark: SparkSession, args: Namespace) -> None:
    """Show stored and rejected message counts per topic partition."""
    _print_rows(ingest.partition_progress(_open_store_from_args(spark, args)))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess rejected reviews and store those whose user and product now exist."""
    rejects_df = _read_parquet(spark, args.rejects, REJECTED_MESSAGES)
    topics = Topics(reviews=args.review_topic)
    _print_rows(
        replay_reviews(
            rejects_df,
            _open_store_from_args(spark, args),
            args.journal,
            args.as_of,
            topics,
        )
        .groupBy("outcome")
        .count()
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from a change log streamed as Parquet files."""
    job = LOG_JOBS[args.job](_open_store_from_args(spark, args), args.folder)
    job.start(
        stream_files(spark, args.log, AUDIT_LOG, args.per_batch), args.every
    ).awaitTermination()


def _capture(spark: SparkSession, args: Namespace) -> None:
    """Write every stored row to the change log as a pending insert."""
    capture.capture_tables(_open_store_from_args(spark, args), args.as_of)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move old, processed entries from the change log to an archive."""
    log_store = _open_store_from_args(spark, args)
    archive_store = _open_store_from_args(spark, args, "archive")
    archiving.archive_entries(log_store, archive_store, args.before)
    _print_rows(
        archiving.compute_log_control_totals(log_store, archive_store)
        .groupBy("kept_in", "table_name")
        .sum("entry_count")
    )


def _bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the replica tables with full copies of the source tables."""
    replica = _open_store_from_args(spark, args, "replica")
    replication.bootstrap(_open_store_from_args(spark, args, "source"), replica)
    _print_rows(replication.compute_control_totals(replica))


def _replicate(spark: SparkSession, args: Namespace) -> None:
    """Apply the source's pending inserts to the replica and acknowledge them."""
    run = refresh.run_cycle if args.marts else replication.replicate
    _print_rows(
        run(
            _open_store_from_args(spark, args, "source"),
            _open_store_from_args(spark, args, "replica"),
        )
        .added.groupBy("table_name")
        .count()
    )


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Count the rows that differ between the source and the replica."""
    tables = [TABLE_BY_NAME[name] for name in args.only or TABLE_BY_NAME]
    diff_df = comparison.compute_replica_diff(
        _open_store_from_args(spark, args, "source"),
        _open_store_from_args(spark, args, "replica"),
        tables,
    )
    _print_rows(diff_df.groupBy("table_name", "operation").count())


def _marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild marts from the tables in the same store."""
    selected_marts = [
        refresh.MART_BY_NAME[name] for name in args.only or refresh.MART_BY_NAME
    ]
    refresh.refresh_marts(_open_store_from_args(spark, args), selected_marts)


def _delete(spark: SparkSession, args: Namespace) -> None:
    """Copy the tables to the target store, applying cascading deletes for the requested rows."""
    requests_df = _read_parquet(spark, args.requests, DELETE_REQUESTS)
    deleted_df = delete_cascading(
        _open_store_from_args(spark, args),
        requests_df,
        _open_store_from_args(spark, args, "target"),
    )
    _print_rows(deleted_df.groupBy("table_name", "requested").count())


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the stored users and reviews to their topics."""
    publish_tables(_open_store_from_args(spark, args), args.topics, _get_topics(args))


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a store's tables with synthetic shop data."""
    size_overrides = {
        field.name: count
        for field in fields(ShopSize)
        if (count := getattr(args, field.name)) is not None
    }
    generator = ShopGenerator(
        spark,
        replace(ShopSize().times(args.scale), **size_overrides),
        args.seed,
        args.as_of,
    )
    generator.write(
        _open_store_from_args(spark, args),
        _read_parquet(spark, args.groups, CATEGORY_GROUPS),
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


def _add_command(
    commands, run: Callable, *stores: str, topics: bool = False, clock: bool = False
) -> ArgumentParser:
    """Add a subcommand using the name and docstring of ``run``, with options for its stores, topics and as-of time."""
    subparser = commands.add_parser(
        run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
    )
    subparser.set_defaults(run=run)
    for name in stores:
        subparser.add_argument(f"--{name}", required=True, metavar="STORE")
        jdbc_group = subparser.add_argument_group(f"if --{name} is a database")
        jdbc_group.add_argument(
            f"--{name}-driver", metavar="CLASS", help="JDBC driver class"
        )
        jdbc_group.add_argument(
            f"--{name}-schema", metavar="NAME", help="default: that of the connection"
        )
        jdbc_group.add_argument(
            f"--{name}-property",
            metavar="KEY=VALUE",
            action="append",
            default=[],
            help="repeatable",
        )
        jdbc_group.add_argument(
            f"--{name}-max-connections", metavar="N", type=int, default=16
        )
        jdbc_group.add_argument(
            f"--{name}-times-as-text", action="store_true", help="for Derby outside UTC"
        )
    if topics:
        subparser.add_argument("--topics", required=True)
        subparser.add_argument("--user-topic", default=Topics.users)
        subparser.add_argument("--review-topic", default=Topics.reviews)
    if clock:
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=utc_now(),
            help="UTC; default: now",
        )
    return subparser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser(
        "list", help="Name and describe the ready-made queries."
    ).set_defaults(run=None)
    add_command = partial(_add_command, commands)

    load = add_command(_load, "store", clock=True)
    load.add_argument("--intake", required=True, help="Parquet table of offered rows")
    load.add_argument(
        "--journal",
        help="folder of earlier decisions: finishes a failed load, skips rows seen before",
    )
    load.add_argument(
        "--no-log",
        action="store_true",
        help="for a database whose triggers log new rows",
    )

    consume = add_command(_consume, "store", topics=True)
    follow = add_command(_follow, "store")
    follow.add_argument("--log", required=True, help="Parquet table of log entries")
    for subparser, jobs in ((consume, TOPIC_JOBS), (follow, LOG_JOBS)):
        subparser.add_argument("job", choices=jobs)
        subparser.add_argument(
            "--folder",
            required=True,
            help="where the job keeps its progress and own tables",
        )
        subparser.add_argument(
            "--every",
            help='batch interval, such as "10 seconds"; default: stop once caught up',
        )
        subparser.add_argument(
            "--per-batch", type=int, help="most files or Kafka records per batch"
        )

    consume.add_argument(
        "--streamed-parents",
        action="store_true",
        help="accept reviews by users who registered by topic",
    )

    replay = add_command(_replay, "store", clock=True)
    replay.add_argument(
        "--rejects", required=True, help="Parquet table of refused messages"
    )
    replay.add_argument(
        "--journal",
        required=True,
        help="folder of earlier decisions: finishes a failed replay",
    )
    replay.add_argument("--review-topic", default=Topics.reviews)

    add_command(_progress, "store")
    add_command(_archive, "store", "archive").add_argument(
        "--before", type=datetime.fromisoformat, required=True
    )
    add_command(_capture, "store", clock=True)
    add_command(_bootstrap, "source", "replica")
    add_command(_replicate, "source", "replica").add_argument(
        "--marts", action="store_true", help="then rebuild the marts"
    )
    add_command(_compare, "source", "replica").add_argument(
        "--only", nargs="+", choices=TABLE_BY_NAME
    )
    add_command(_marts, "store").add_argument(
        "--only", nargs="+", choices=refresh.MART_BY_NAME
    )
    add_command(_delete, "store", "target").add_argument(
        "--requests", required=True, help="Parquet table of requests"
    )
    add_command(_publish, "store", topics=True)

    generate = add_command(_generate, "store", clock=True)
    generate.add_argument(
        "--groups", required=True, help="Parquet table of category groups"
    )
    generate.add_argument("--seed", type=int, default=0)
    generate.add_argument(
        "--scale", type=float, default=1.0, help="1 gives 500 users and 3,000 orders"
    )
    for field in fields(ShopSize):
        generate.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=int,
            metavar="N",
            help="instead of the default",
        )

    query = add_command(_query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.add_argument(
        "--save", help="new folder for the result; default: print its first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
