"""The command line: the producer, the consumer, the batch jobs and the ready-made plans.

A topic is `kafka://<servers>/<name>` or a folder. An index is `es://<host>[:<port>]/<name>` or a folder.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wayline import schemas
from wayline.functions.times import HOUR
from wayline.jobs import distances, producer
from wayline.jobs.tables import PositionsTable
from wayline.jobs.trajectories import (
    TRAJECTORY_SORT_COLUMNS,
    index_trajectories,
    refresh_trajectories,
)
from wayline.operators import documents, messages
from wayline.operators.reports import COORDINATES
from wayline.plans import Plan, all_plans
from wayline.session import build_session
from wayline.sources import files
from wayline.sources.indexes import Index, open_index
from wayline.sources.topics import Topic, open_topic
from wayline.streaming.board import BOARD_SORT_COLUMNS, DepartureBoard
from wayline.streaming.consumer import Consumer, ConsumerConfig
from wayline.streaming.job import DEFAULT_TRIGGER_INTERVAL, Startable, await_queries
from wayline.streaming.paths import DistanceTracker, GeofenceWatcher, Zone
from wayline.streaming.producer import CapturePublisher
from wayline.streaming.publisher import (
    DEFAULT_TICK_SECONDS,
    Completeness,
    TickPublisher,
)
from wayline.streaming.trajectories import TrajectoryIndexer
from wayline.streaming.vehicles import SessionTracker

_INDEX_MAPPINGS = {
    "positions": documents.POSITION_MAPPING,
    "windows": documents.WINDOW_MAPPING,
    "distances": documents.DISTANCE_MAPPING,
    "trajectories": documents.TRAJECTORY_MAPPING,
    "board": documents.BOARD_MAPPING,
}

_WORK_DIR_HELP = "shared folder for the job's checkpoints, quarantine and tables"


def _get_session(args: argparse.Namespace) -> SparkSession:
    return build_session(f"wayline-{args.command}", args.master, dict(args.conf))


def _get_topic(args: argparse.Namespace) -> Topic:
    return open_topic(_get_session(args), args.topic, dict(args.topic_option))


def _get_index(
    args: argparse.Namespace, address: str, sorted_by: Sequence[str] = ()
) -> Index:
    return open_index(_get_session(args), address, dict(args.index_option), sorted_by)


def _run_topic_stream(job: Startable, args: argparse.Namespace, every: str) -> None:
    await_queries(job.start(_get_topic(args).stream(), None if args.once else every))


def _read_positions(args: argparse.Namespace) -> DataFrame:
    stored = (
        _get_session(args).read.schema(schemas.POSITIONS_SCHEMA).parquet(args.positions)
    )
    return stored.select(*schemas.column_names(schemas.POSITIONS_SCHEMA))


def _produce(args: argparse.Namespace) -> None:
    """Publish the messages in landed capture files to the topic."""
    spark = _get_session(args)
    captures = files.read_capture_files(
        spark, args.captures, streaming=bool(args.every)
    )
    if args.every:
        await_queries(
            CapturePublisher(spark, args.work, _get_topic(args)).start(
                captures, args.every
            )
        )
    else:
        producer.publish_files(captures, _get_topic(args), args.work)


def _flush(args: argparse.Namespace) -> None:
    """Publish the lines that a stopped continuous producer still holds for a file that never landed."""
    CapturePublisher(_get_session(args), args.work, _get_topic(args)).flush()


def _consume(args: argparse.Namespace) -> None:
    """Index positions, export visit counts and publish status windows from the topic."""
    indexes = _get_index(args, args.position_index), _get_index(args, args.window_index)
    config = ConsumerConfig(
        args.work, *indexes, whole_export_every=args.whole_export_every
    )
    _run_topic_stream(Consumer(_get_session(args), config), args, args.every)


def _publish(args: argparse.Namespace) -> None:
    """Publish the newest closed status window at every tick of the clock, and correct it for late messages."""
    index = _get_index(args, args.index)
    rule = Completeness(args.partitions, args.disorder_seconds, args.patience_seconds)
    publisher = TickPublisher(
        _get_session(args),
        args.work,
        index,
        tick_seconds=args.tick_seconds,
        completeness=rule,
    )
    _run_topic_stream(publisher, args, f"{args.tick_seconds} seconds")


def _board(args: argparse.Namespace) -> None:
    """Keep each vehicle's expected times at its remaining stops current in an index."""
    board = DepartureBoard(
        _get_session(args),
        args.work,
        _get_index(args, args.index, BOARD_SORT_COLUMNS),
        _read_positions(args),
    )
    _run_topic_stream(board, args, args.every)


def _run_positions_stream(job: Startable, args: argparse.Namespace) -> None:
    reports = messages.positions(
        _get_topic(args).stream(), ["id", "trip", "updated_at", *COORDINATES]
    )
    await_queries(job.start(reports, None if args.once else args.every))


def _measure(args: argparse.Namespace) -> None:
    """Keep each trip's distance current in an index as reports arrive on the topic."""
    _run_positions_stream(
        DistanceTracker(_get_session(args), args.work, _get_index(args, args.index)),
        args,
    )


def _geofence(args: argparse.Namespace) -> None:
    """Keep a table of every point at which a vehicle on the topic entered or left a circular zone."""
    zone = Zone(args.latitude, args.longitude, args.radius_m)
    _run_positions_stream(GeofenceWatcher(_get_session(args), args.work, zone), args)


def _sessions(args: argparse.Namespace) -> None:
    """Keep a table of each vehicle's periods of service as reports arrive on the topic."""
    _run_positions_stream(SessionTracker(_get_session(args), args.work), args)


def _distances(args: argparse.Namespace) -> None:
    """Measure every trip and write the totals to the distance index."""
    spark = _get_session(args)
    index = _get_index(args, args.index, ["snapshot_id"] if args.points else ())
    if args.points:
        distances.distances_from_point_files(
            files.read_point_lines(spark, args.points), index, args.work
        )
    elif args.captures:
        distances.distances_from_captures(
            files.read_capture_files(spark, args.captures), index, args.work
        )
    else:
        distances.distances_from_messages(_get_topic(args).read(), index, args.work)


def _load(args: argparse.Namespace) -> None:
    """Add the topic's new reports to the table of positions by day."""
    PositionsTable(_get_session(args), args.table).load_messages(
        _get_topic(args).read(), args.load_id
    )


def _reindex(args: argparse.Namespace) -> None:
    """Write stored positions to an index, each once and shaped to its mapping."""
    _get_index(args, args.index).write(
        documents.to_conformed_position_documents(_read_positions(args))
    )


def _trajectories(args: argparse.Namespace) -> None:
    """Write the map's lines to an index, one per vehicle, trip and day of the stored positions."""
    index_trajectories(
        _read_positions(args), _get_index(args, args.index, TRAJECTORY_SORT_COLUMNS)
    )


def _redraw(args: argparse.Namespace) -> None:
    """Replace only those of the map's lines to which one load added a point."""
    table = PositionsTable(_get_session(args), args.table)
    refresh_trajectories(
        table.read(),
        args.load_id,
        _get_index(args, args.index, TRAJECTORY_SORT_COLUMNS),
    )


def _trace(args: argparse.Namespace) -> None:
    """Keep the map's lines current in an index as reports arrive on the topic."""
    settle_seconds = None if args.settle_hours is None else args.settle_hours * HOUR
    indexer = TrajectoryIndexer(
        _get_session(args),
        args.work,
        _get_index(args, args.index),
        settle_seconds=settle_seconds,
    )
    _run_topic_stream(indexer, args, args.every)


def _replay(args: argparse.Namespace) -> None:
    """Publish stored positions to a topic, as the messages that they came in."""
    producer.replay_positions(_read_positions(args), _get_topic(args), args.work)


def _mapping(args: argparse.Namespace) -> None:
    """Print the JSON that creates one of the indexes."""
    print(
        json.dumps(
            documents.build_index_definition(_INDEX_MAPPINGS[args.name]), indent=2
        )
    )


def _plans(_: argparse.Namespace) -> None:
    """List the ready-made plans."""
    for name, plan in all_plans().items():
        print(f"{name:33}{inspect.getdoc(plan).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made plan over a dataset folder."""
    plan = all_plans()[args.plan]
    parameters = {
        name: _parse_plan_parameter(plan, name, text) for name, text in args.set
    }
    result = plan(_get_session(args), args.data, **parameters)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.rows)


def _parse_plan_parameter(plan: Plan, name: str, text: str) -> object:
    """Read `text` as the type that `plan` declares for `name`: a time, a path, or else JSON."""
    known = dict(list(inspect.signature(plan).parameters.items())[2:])
    if name not in known:
        raise SystemExit(
            f"{plan.__name__} has no parameter {name!r}. It takes: {', '.join(known) or 'none'}."
        )
    declared = known[name].annotation
    if declared.startswith("datetime"):
        return _parse_timestamp(text)
    if declared == "Sequence[datetime]":
        return [_parse_timestamp(part) for part in text.split(",")]
    return text if declared.startswith("str") else json.loads(text)


def _parse_timestamp(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    parser.add_argument(
        flag,
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wayline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    _add_key_value_option(parser, "--topic-option", "an option of the Kafka connector")
    _add_key_value_option(
        parser, "--index-option", "an option of the Elasticsearch connector"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable[[argparse.Namespace], None], **required: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name, meaning in required.items():
            added.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=meaning
            )
        return added

    produce = command(
        _produce,
        captures="folder of <capture>/<segment>.sse files",
        topic="target",
        work=_WORK_DIR_HELP,
    )
    produce.add_argument(
        "--every",
        help="keep running and look for new files this often, such as '15 seconds'",
    )
    command(_flush, topic="target", work="the continuous producer's work folder")

    consume = command(
        _consume,
        topic="source",
        position_index="target for reports",
        window_index="target for counts",
        work=_WORK_DIR_HELP,
    )
    consume.add_argument(
        "--whole-export-every",
        type=int,
        default=1,
        metavar="BATCHES",
        help="export all visit counts only once in this many micro-batches, and the changed ones in between",
    )
    trace = command(_trace, topic="source", index="target", work=_WORK_DIR_HELP)
    trace.add_argument(
        "--settle-hours",
        type=int,
        help="free a day's state this long after its end (default: never)",
    )
    board = command(
        _board,
        topic="source",
        positions="Parquet table of positions",
        index="target",
        work=_WORK_DIR_HELP,
    )
    publish = command(_publish, topic="source", index="target", work=_WORK_DIR_HELP)
    publish.add_argument(
        "--tick-seconds",
        type=int,
        default=DEFAULT_TICK_SECONDS,
        help="(default: %(default)s)",
    )
    publish.add_argument(
        "--partitions",
        type=int,
        default=0,
        help="no window is complete before this many are read",
    )
    publish.add_argument(
        "--disorder-seconds",
        type=int,
        default=0,
        help="how far a partition's times may step back",
    )
    publish.add_argument(
        "--patience-seconds",
        type=int,
        help="how far to wait for a partition that trails the rest",
    )
    measure = command(_measure, topic="source", index="target", work=_WORK_DIR_HELP)
    sessions = command(_sessions, topic="source", work=_WORK_DIR_HELP)
    geofence = command(_geofence, topic="source", work=_WORK_DIR_HELP)
    for name in Zone._fields:
        geofence.add_argument(
            f"--{name.replace('_', '-')}", type=float, required=True, help="of the zone"
        )
    followers = (consume, trace, board, measure, sessions, geofence)
    for job in followers:
        job.add_argument(
            "--every",
            default=DEFAULT_TRIGGER_INTERVAL,
            help="time between triggers (default: %(default)s)",
        )
    for job in (*followers, publish):
        job.add_argument(
            "--once",
            action="store_true",
            help="work off what is on the topic, then stop",
        )

    source = command(
        _distances, index="target", work=_WORK_DIR_HELP
    ).add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--points", help="measure exported point files, in the order of their lines"
    )
    source.add_argument(
        "--topic", help="measure the topic's reports, in the order of travel"
    )
    source.add_argument(
        "--captures",
        help="measure the reports in capture files, in the order of travel",
    )

    command(
        _load,
        topic="source",
        table="folder of the table",
        load_id="name stored with the new rows",
    )
    command(_reindex, positions="Parquet table of positions", index="target")
    command(_trajectories, positions="Parquet table of positions", index="target")
    command(
        _redraw, table="folder of the table", load_id="name of the load", index="target"
    )
    command(
        _replay,
        positions="Parquet table of positions",
        topic="target",
        work=_WORK_DIR_HELP,
    )
    command(_mapping).add_argument("name", choices=_INDEX_MAPPINGS)
    command(_plans)

    run = command(_run, data="dataset folder")
    run.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="a name from `wayline plans`"
    )
    _add_key_value_option(
        run,
        "--set",
        "a parameter of the plan, such as out_dir=<folder> or as_of=2025-03-05T08:00",
    )
    run.add_argument(
        "--result",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    run.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.action(args)
