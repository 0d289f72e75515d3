"""Run the jobs from the command line.

Settings are read from, in order of precedence: flags (--state-dir), environment variables
(WAKELINE_STATE_DIR) and the JSON file passed to --config ("state_dir").
"""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeline import queries, schemas
from wakeline.functions import clock
from wakeline.jobs import backfill, merges, monitoring, topic_upkeep
from wakeline.operators import merge
from wakeline.operators.batching import BATCH_SIZE, FLUSH_INTERVAL
from wakeline.operators.offsets import APPLY_GROUP
from wakeline.operators.positions import Position, get_current_position
from wakeline.operators.routing import WORKER_COUNT
from wakeline.plans.evaluation import frees_scratch
from wakeline.retry import RetryInterruptedError, RetryPolicy
from wakeline.session import build_session
from wakeline.settings import Settings, SettingsError
from wakeline.sinks.database import DatabaseTable, connect_to_postgres
from wakeline.sinks.players import PlayersTable, Target
from wakeline.sinks.topics import FolderTopic, KafkaTopic, Topic
from wakeline.sinks.versioned import VersionedTable
from wakeline.sources.change_stream import stream_collection
from wakeline.sources.synthetic import write_player_documents
from wakeline.sources.tables import read_validated_parquet, stream_parquet
from wakeline.streaming.apply import ApplyJob
from wakeline.streaming.capture import CaptureJob
from wakeline.streaming.counters import Counters
from wakeline.streaming.replicate import ReplicationPipeline
from wakeline.streaming.runner import (
    SHUTDOWN_DEADLINE,
    ContinuousRunPolicy,
    RunOutcome,
    RunPolicy,
)

_OPTION_HELP = {
    "changes": "Parquet file or folder of change events",
    "source_uri": "MongoDB connection string, instead of --changes",
    "source_database": "MongoDB database",
    "source_collection": "MongoDB collection",
    "topic": "name of the topic",
    "topic_dir": "folder that holds the topic",
    "brokers": "comma-separated Kafka brokers, instead of --topic-dir",
    "target_dir": "folder of the players table",
    "database_uri": "PostgreSQL connection string, instead of --target-dir",
    "batch_size": f"rows per database transaction (default {BATCH_SIZE})",
    "connections": f"parallel database connections (default {WORKER_COUNT})",
    "initial_players": "Parquet rows that a new target starts with",
    "source_export": "Parquet export of the source collection",
    "resume_tokens": "Parquet log of positions to take over",
    "commits": "Parquet log of offset commits to take over",
    "group": f"consumer group (default {APPLY_GROUP})",
    "state_dir": "shared folder for the job's progress, counters and rejected input",
    "files_per_batch": "most input files in one micro-batch",
    "messages_per_batch": "most Kafka messages in one micro-batch",
    "flush_interval_ms": "time between micro-batches with --follow (default 500)",
    "shutdown_seconds": f"how long a stop waits for the write in flight (default {SHUTDOWN_DEADLINE.seconds})",
    "records": "Parquet file or folder of typed records",
    "rule": "upsert (default), hard-deletes, or guarded, which never overwrites a newer row",
    "table_dir": "folder of any table that a job has stored",
    "archive_dir": "folder of JSON-lines files of change events",
    "samples": "Parquet file or folder of metric samples",
    "since": "recompute only from this ISO time on",
    "count": "number of players",
    "seed": "seed of the random values (default 0)",
    "run_time": "ISO time to stamp the rows with (default now)",
    "name": "the query; leave it out to list them all",
    "data_dir": "folder of the input tables",
    "work_dir": "folder in which the query keeps its tables and progress (default: a fresh one)",
    "output_dir": "folder for the result or report",
}
_FLAG_HELP = {
    "follow": "keep running until SIGINT or SIGTERM, instead of draining the input and exiting",
    "from_now": "without a saved position, skip the changes that are there already",
    "key_by_player": "key messages by player instead of event; the audits that match them to events need the latter",
    "prometheus": "print Prometheus' text format instead of JSON",
}
_SOURCE_OPTIONS = (
    "changes",
    "source_uri",
    "source_database",
    "source_collection",
    "resume_tokens",
)
_TOPIC_OPTIONS = ("topic", "topic_dir", "brokers")
_TARGET_OPTIONS = (
    "target_dir",
    "database_uri",
    "batch_size",
    "connections",
    "initial_players",
)
_STREAM_OPTIONS = (
    "state_dir",
    "follow",
    "flush_interval_ms",
    "shutdown_seconds",
    "files_per_batch",
)


def _read_change_stream(
    spark: SparkSession, settings: Settings, saved: Position | None
) -> DataFrame:
    if settings.get("source_uri"):
        return stream_collection(
            spark,
            *settings.required("source_uri", "source_database", "source_collection"),
            saved,
        )
    (path,) = settings.required("changes")
    return stream_parquet(
        spark, path, schemas.CHANGE_EVENTS, settings.number("files_per_batch")
    )


def _topic(spark: SparkSession, settings: Settings) -> Topic:
    if settings.get("brokers"):
        return KafkaTopic(
            spark,
            *settings.required("topic", "brokers"),
            settings.number("messages_per_batch"),
        )
    return FolderTopic(
        spark,
        *settings.required("topic", "topic_dir"),
        settings.number("files_per_batch"),
    )


def _open_players_table(spark: SparkSession, settings: Settings) -> PlayersTable:
    target = PlayersTable(spark, *settings.required("target_dir"))
    if not target.exists():
        raise SettingsError(f"no table at {settings.get('target_dir')}")
    return target


def _open_target(spark: SparkSession, settings: Settings) -> Target:
    if uri := settings.get("database_uri"):
        target = DatabaseTable(
            partial(connect_to_postgres, uri),
            order=schemas.MESSAGE_ORDER,
            guarded=True,
            connections=settings.number("connections", WORKER_COUNT),
            batch_size=settings.number("batch_size", BATCH_SIZE),
        )
    else:
        target = PlayersTable(spark, *settings.required("target_dir"))
    if path := settings.get("initial_players"):
        target.create(read_validated_parquet(spark, path, "players"))
    return target


@contextmanager
def _graceful_shutdown(settings: Settings) -> Iterator[RunPolicy]:
    """Yield the configured run policy, with temporary SIGINT and SIGTERM handlers that stop the job."""
    interval_ms = settings.number("flush_interval_ms")
    interval = (
        FLUSH_INTERVAL if interval_ms is None else timedelta(milliseconds=interval_ms)
    )
    deadline = timedelta(
        seconds=settings.number("shutdown_seconds", SHUTDOWN_DEADLINE.seconds)
    )
    policy = (
        ContinuousRunPolicy(interval, deadline=deadline)
        if settings.switch("follow")
        else RunPolicy(deadline=deadline)
    )
    old_handlers = {
        sig: signal.signal(sig, lambda *_: policy.stop.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield policy
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _run_stream(
    job: CaptureJob | ApplyJob, stream_df: DataFrame, settings: Settings
) -> None:
    with _graceful_shutdown(settings) as policy:
        outcome = job.run(stream_df, policy)
    print(json.dumps(job.counters.totals()))
    if outcome not in (RunOutcome.DRAINED, RunOutcome.STOPPED):
        raise RetryInterruptedError(
            f"the job ended as {outcome}; its last batch will be taken again"
        )


def _import_resume_position(
    spark: SparkSession, settings: Settings, job: CaptureJob
) -> None:
    if path := settings.get("resume_tokens"):
        job.take_over(
            get_current_position(read_validated_parquet(spark, path, "resume_tokens"))
        )


def _capture(spark: SparkSession, settings: Settings) -> None:
    """Publish a change stream to a topic."""
    flags = {name: settings.switch(name) for name in ("from_now", "key_by_player")}
    is_ordered = bool(settings.get("source_uri"))
    job = CaptureJob(
        spark,
        _topic(spark, settings),
        *settings.required("state_dir"),
        **flags,
        in_order=is_ordered,
    )
    _import_resume_position(spark, settings, job)
    _run_stream(job, _read_change_stream(spark, settings, job.position), settings)


def _apply(spark: SparkSession, settings: Settings) -> None:
    """Apply changes from a topic to the players table."""
    (state_dir,), topic = settings.required("state_dir"), _topic(spark, settings)
    consumer_group = settings.get("group", APPLY_GROUP)
    is_ordered = isinstance(topic, KafkaTopic)
    job = ApplyJob(
        spark,
        _open_target(spark, settings),
        state_dir,
        consumer_group,
        in_order=is_ordered,
    )
    if path := settings.get("commits"):
        job.take_over(read_validated_parquet(spark, path, "offset_commits"))
    _run_stream(job, topic.stream(), settings)


def _replicate(spark: SparkSession, settings: Settings) -> None:
    """Run the capture and apply jobs together."""
    (state_dir,) = settings.required("state_dir")
    pipeline = ReplicationPipeline(spark, _open_target(spark, settings), state_dir)
    _import_resume_position(spark, settings, pipeline.capture)
    changes_df = _read_change_stream(spark, settings, pipeline.capture.position)
    if path := settings.get("source_export"):
        pipeline.load_export(read_validated_parquet(spark, path, "source_players"))
    with _graceful_shutdown(settings) as policy:
        print(json.dumps(pipeline.run(changes_df, policy)))


def _print_status(spark: SparkSession, settings: Settings) -> None:
    """Print the counters of a running or stopped capture or apply job."""
    (state_dir,) = settings.required("state_dir")
    counters = Counters(spark, f"{state_dir}/counters")
    print(
        counters.exposition()
        if settings.switch("prometheus")
        else json.dumps(counters.totals())
    )


def _redrive(spark: SparkSession, settings: Settings) -> None:
    """Repair an apply job's dead-letter messages where possible, and upsert the recovered records."""
    state_dir, output_dir = settings.required("state_dir", "output_dir")
    target = _open_target(spark, settings)
    dead_letters_df = ApplyJob(spark, target, state_dir).dead_letters.read()
    recovered_df, quarantined_df = topic_upkeep.redrive_dead_letters(
        dead_letters_df, output_dir
    )
    RetryPolicy().run(partial(target.upsert, recovered_df))
    print(
        json.dumps(
            {"recovered": recovered_df.count(), "quarantined": quarantined_df.count()}
        )
    )


def _merge(spark: SparkSession, settings: Settings) -> None:
    """Merge typed records into a stored players table."""
    target = _open_players_table(spark, settings)
    rule = settings.get("rule", "upsert")
    records_df = read_validated_parquet(
        spark, *settings.required("records"), "staged_records"
    )
    if rule == "upsert":
        merges.merge_records(target, records_df)
    elif rule == "hard-deletes":
        merges.merge_records(target, records_df, merge.combine_with_hard_deletes)
    elif rule == "guarded":
        merges.replay_without_overwriting_newer(
            target, records_df, *settings.required("output_dir")
        )
    else:
        raise SettingsError(f"there is no rule named {rule}")


def _purge(spark: SparkSession, settings: Settings) -> None:
    """Merge typed records into a stored players table, and purge tombstones older than a week."""
    path, report_dir = settings.required("records", "output_dir")
    merges.purge_tombstones(
        _open_players_table(spark, settings),
        read_validated_parquet(spark, path, "staged_records"),
        report_dir,
    )


def _repair(spark: SparkSession, settings: Settings) -> None:
    """Reconcile a stored players table with a source export."""
    path, log_dir = settings.required("source_export", "output_dir")
    source_df = read_validated_parquet(spark, path, "source_players")
    run_time = settings.moment("run_time") or clock.utc_now()
    merges.repair_from_source(
        _open_players_table(spark, settings), source_df, run_time, log_dir
    )


def _export(spark: SparkSession, settings: Settings) -> None:
    """Export the current snapshot of a stored table as plain Parquet."""
    path = settings.get("table_dir")
    table = (
        VersionedTable(spark, path) if path else _open_players_table(spark, settings)
    )
    table.read().write.parquet(*settings.required("output_dir"))


def _list_retired_folders(spark: SparkSession, settings: Settings) -> None:
    """List directories that a stored table no longer references. Delete them only when it has no active writers."""
    for path in VersionedTable(spark, *settings.required("table_dir")).retired_parts():
        print(path)


def _compact(spark: SparkSession, settings: Settings) -> None:
    """Compact the change log of a stored players table into a new base snapshot."""
    _open_players_table(spark, settings).compact()


def _backfill(spark: SparkSession, settings: Settings) -> None:
    """Rebuild the players table from archived change events."""
    tables = backfill.backfill(spark, *settings.required("archive_dir", "output_dir"))
    print(json.dumps({name: df.count() for name, df in vars(tables).items()}))


def _refresh_dashboard(spark: SparkSession, settings: Settings) -> None:
    """Refresh the dashboard panels' time series from scraped metrics."""
    path, output_dir = settings.required("samples", "output_dir")
    monitoring.refresh_dashboard(
        read_validated_parquet(spark, path, "metric_samples"),
        output_dir,
        settings.moment("since"),
    )


def _generate(spark: SparkSession, settings: Settings) -> None:
    """Generate synthetic players and write them as JSON documents."""
    output_dir, _ = settings.required("output_dir", "count")
    run_time = settings.moment("run_time") or clock.utc_now()
    write_player_documents(
        spark,
        output_dir,
        settings.number("count"),
        settings.number("seed", 0),
        run_time,
    )


def _query(spark: SparkSession, settings: Settings) -> None:
    """Run a built-in query on a directory of tables, and show or write its result."""
    catalog = queries.catalog()
    if not settings.get("name"):
        for name, query in catalog.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    name, data_dir = settings.required("name", "data_dir")
    if name not in catalog:
        raise SettingsError(f"there is no query named {name}")
    query = catalog[name]
    work_dir = settings.get("work_dir")
    if work_dir and "work_dir" not in inspect.signature(query).parameters:
        raise SettingsError(f"{name} keeps nothing, so it takes no work_dir")
    result_df = query(spark, data_dir, work_dir) if work_dir else query(spark, data_dir)
    if output_dir := settings.get("output_dir"):
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Settings], None], Sequence[str]]] = {
    "capture": (
        _capture,
        (
            *_SOURCE_OPTIONS,
            *_TOPIC_OPTIONS,
            *_STREAM_OPTIONS,
            "from_now",
            "key_by_player",
        ),
    ),
    "apply": (
        _apply,
        (
            *_TOPIC_OPTIONS,
            *_TARGET_OPTIONS,
            *_STREAM_OPTIONS,
            "messages_per_batch",
            "group",
            "commits",
        ),
    ),
    "replicate": (
        _replicate,
        (*_SOURCE_OPTIONS, *_TARGET_OPTIONS, *_STREAM_OPTIONS, "source_export"),
    ),
    "status": (_print_status, ("state_dir", "prometheus")),
    "redrive": (_redrive, ("state_dir", *_TARGET_OPTIONS, "output_dir")),
    "merge": (_merge, ("target_dir", "records", "rule", "output_dir")),
    "purge": (_purge, ("target_dir", "records", "output_dir")),
    "repair": (_repair, ("target_dir", "source_export", "run_time", "output_dir")),
    "export": (_export, ("target_dir", "table_dir", "output_dir")),
    "retired": (_list_retired_folders, ("table_dir",)),
    "compact": (_compact, ("target_dir",)),
    "backfill": (_backfill, ("archive_dir", "output_dir")),
    "dashboard": (_refresh_dashboard, ("samples", "output_dir", "since")),
    "generate": (_generate, ("count", "seed", "run_time", "output_dir")),
    "query": (_query, ("name", "data_dir", "work_dir", "output_dir")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--config", help="JSON file of settings")
        subparser.add_argument(
            "--log-level", help="DEBUG, INFO (default), WARNING or ERROR"
        )
        for option in options:
            flag = "--" + option.replace("_", "-")
            if option in _FLAG_HELP:
                subparser.add_argument(
                    flag, action="store_const", const=True, help=_FLAG_HELP[option]
                )
            else:
                subparser.add_argument(flag, help=_OPTION_HELP[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    handler, _ = _COMMANDS[args.command]
    try:
        settings = Settings(vars(args), args.config)
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
        logging.getLogger("wakeline").setLevel(
            settings.get("log_level", "INFO").upper()
        )
        frees_scratch(handler)(build_session(f"wakeline-{args.command}"), settings)
    except (SettingsError, schemas.SchemaMismatchError, FileNotFoundError) as error:
        parser.error(str(error))
    except RetryInterruptedError as error:
        parser.exit(1, f"{error}\n")
