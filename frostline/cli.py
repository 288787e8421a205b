"""The command line: deliver inputs, run the main jobs, audit their tables, or run any job.

Spark's own settings, such as the master, the catalog and the Kafka package, come from
``spark-submit`` or ``spark-defaults.conf``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.draws import DEFAULT_SEED
from frostline.jobs import STREAM_CONSUMERS, JOBS, UPDATES
from frostline.plans import lookups
from frostline.plans.audit import audit_database, preview_database, list_stored_tables
from frostline.plans.batch import run_batch_job, run_batch_sql_job
from frostline.plans.compliance import run_compliance_job
from frostline.schedule import Schedule
from frostline.sources import landing
from frostline.sources.database import Database
from frostline.sources.exports import Exports
from frostline.sources.files import list_names
from frostline.sources.topics import FileTopic, KafkaTopic, Topic
from frostline.streaming.auditing import audit_progress
from frostline.streaming.feed import Feed
from frostline.streaming.warehouse import run_stream_job, run_stream_sql_job

Options = argparse.Namespace

# Which table of the data folder a job gets for a parameter of each name.
INPUT_TABLES = {
    "sensors": "sensors",
    "changes": "sensor_changes",
    "readings": "readings",
    "export": "readings",
    "history": "readings",
}


def land(options: Options) -> None:
    """Deliver a folder's two exports as the batch job's inputs in another folder."""
    source = Exports(_get_spark_session(), options.data_dir)
    landing.deliver(source.sensors, source.readings, Exports(source.spark, options.to))


def publish(options: Options) -> None:
    """Publish a folder's readings to the topic, one JSON message each."""
    landing.publish(
        Exports(_get_spark_session(), options.data_dir).readings, _create_topic(options)
    )


def batch(options: Options) -> None:
    """Store both exports and derive the maximum temperature per location."""
    exports = Exports(_get_spark_session(), options.data_dir)
    job = run_batch_sql_job if options.sql else run_batch_job
    job(
        _open_database(options),
        exports.path("sensors"),
        exports.path("readings"),
        options.refresh,
    )


def stream(options: Options) -> None:
    """Append the topic's new messages and bring the maximum temperatures up to date."""
    job = run_stream_sql_job if options.sql else run_stream_job
    job(
        _create_topic(options),
        Exports(_get_spark_session(), options.data_dir).path("sensors"),
        _open_database(options),
        options.progress_dir,
        options.refresh,
        options.full_refresh,
    )


def audit(options: Options) -> None:
    """Show a database's tables with their comments, row counts and a few rows."""
    spark = _get_spark_session()
    if not options.location and not Database.is_known(spark, options.database):
        raise SystemExit(
            f"there is no database {options.database} in this session's warehouse"
        )
    _open_database(options)
    table_count = len(list_stored_tables(spark, options.database))
    audit_database(spark, options.database).show(table_count, truncate=False)
    preview = preview_database(spark, options.database, options.rows)
    preview.show(table_count * options.rows, truncate=False)


def update(options: Options) -> None:
    """Bring a database's tables up to date from the exports in a data folder."""
    job = UPDATES[options.job]
    settings = _filter_accepted_args(
        job, export_name=options.export_name or options.data_dir, cutoff=options.time
    )
    if None in settings.values():
        raise SystemExit(f"{options.job} needs a --time")
    job(
        _open_database(options),
        **_load_inputs(job, options),
        **settings,
        **_get_job_options(job, options, "max_error"),
    )


def follow(options: Options) -> None:
    """Run one streaming job on the topic, until it has caught up or, with --every, for good."""
    job = STREAM_CONSUMERS[options.job]
    feed = Feed(
        _create_topic(options),
        _open_database(options),
        options.progress_dir,
        options.every,
        options.full_refresh,
        max_disorder=options.max_disorder,
        complete_until=options.complete_until,
    )
    # Given the registry's path, a job reads it anew for each batch.
    settings = _filter_accepted_args(
        job,
        sensors=Exports(feed.spark, options.data_dir).path("sensors"),
        accept_loss=options.accept_loss,
        added_fields=dict(options.add_field),
    )
    job(feed, **_load_inputs(job, options) | settings).awaitTermination()


def progress(options: Options) -> None:
    """Show how far run_audited_job has got, and fail if its tables contradict its progress."""
    audited = audit_progress(
        Feed(_create_topic(options), _open_database(options), options.progress_dir)
    )
    audited.partitions.orderBy("msg_partition").show(
        audited.partitions.count(), truncate=False
    )
    if audited.disagreements:
        raise SystemExit(
            f"the tables disagree with the saved progress: {audited.disagreements}"
        )


def lookup(options: Options) -> None:
    """Find readings by sensor, time or id in the table that store_for_lookups has filled."""
    database = _open_database(options)
    if options.between:
        name = "time"
        rows = lookups.get_readings_between(database, *options.between)
    elif options.sensor is not None:
        name = "sensor"
        rows = lookups.get_readings_by_sensor(database, options.sensor)
    else:
        name = "reading"
        rows = lookups.get_readings_by_id(database, options.reading)
    _write_output(rows, options)
    lookups.measure_lookups(database, {name: rows}).show()


def report(options: Options) -> None:
    """Merge exports and topic into curated temperatures, and judge each warehouse's days."""
    exports = Exports(_get_spark_session(), options.data_dir)
    feed = Feed(
        _create_topic(options),
        _open_database(options),
        options.progress_dir,
        None,
        options.full_refresh,
    )
    files = [exports.readings]
    if list_names(exports.spark, exports.path("readings_next")):
        files.insert(0, exports.next_readings)
    run_compliance_job(feed, files, exports.sensors, exports.sensor_changes)


def run(options: Options) -> None:
    """Run one job on a data folder, and store its result or show the start of it."""
    job, time = JOBS[options.job], options.time
    settings = _filter_accepted_args(job, seed=options.seed)
    if time:
        dated = _filter_accepted_args(
            job, report_time=time, cutoff=time, test_from=time, week=Schedule(time)
        )
        if not dated:
            raise SystemExit(f"{options.job} takes no --time")
        settings |= dated
    settings |= _get_job_options(
        job, options, "max_error", "curve", "max_shift", "matches"
    )
    _write_output(job(_get_spark_session(), options.data_dir, **settings), options)


def jobs(_options: Options) -> None:
    """List the jobs that the run, update and follow commands know."""
    for command, known in (
        ("run", JOBS),
        ("update", UPDATES),
        ("follow", STREAM_CONSUMERS),
    ):
        for name, job in known.items():
            summary = inspect.getdoc(job).split("\n\n")[0].replace("\n", " ")
            print(f"{command} {name}: {summary}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("frostline").getOrCreate()


def _open_database(options: Options) -> Database:
    return Database.open(_get_spark_session(), options.database, options.location)


def _filter_accepted_args(job: Callable, **offered: object) -> dict[str, object]:
    """Those of the ``offered`` arguments that ``job`` has a parameter for."""
    parameters = inspect.signature(job).parameters
    return {name: value for name, value in offered.items() if name in parameters}


def _get_job_options(job: Callable, options: Options, *names: str) -> dict[str, object]:
    """Those of the named options that were given, all of which the job must take."""
    given = {
        name: value for name in names if (value := getattr(options, name)) is not None
    }
    if unknown := given.keys() - _filter_accepted_args(job, **given).keys():
        raise SystemExit(f"{options.job} takes no --{min(unknown).replace('_', '-')}")
    return given


def _write_output(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _load_inputs(job: Callable, options: Options) -> dict[str, DataFrame]:
    exports = Exports(_get_spark_session(), options.data_dir)
    tables = _filter_accepted_args(job, **INPUT_TABLES)
    return {name: getattr(exports, table) for name, table in tables.items()}


def _create_topic(options: Options) -> Topic:
    settings = dict(options.option)
    if options.brokers:
        return KafkaTopic(
            options.brokers, options.topic, not options.accept_loss, settings
        )
    return FileTopic(options.topic_dir, settings)


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not key or not equals:
        raise argparse.ArgumentTypeError(f"'{text}' is not KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument(
        "--data-dir", required=True, help="folder with one <table>.parquet per input"
    )

    topic = argparse.ArgumentParser(add_help=False)
    place = topic.add_mutually_exclusive_group(required=True)
    place.add_argument("--brokers", help="Kafka's bootstrap servers")
    place.add_argument("--topic-dir", help="folder that stands in for a broker")
    topic.add_argument(
        "--topic", default=KafkaTopic.name, help="the topic's name on the brokers"
    )
    topic.add_argument(
        "--option",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a setting for Spark's connector, such as maxOffsetsPerTrigger or minPartitions",
    )
    topic.add_argument(
        "--accept-loss",
        action="store_true",
        help="go on although messages expired unread",
    )

    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument("--database", required=True, help="the name of the database")
    tables.add_argument(
        "--location", help="its folder, if new and not in Spark's warehouse"
    )

    core = argparse.ArgumentParser(add_help=False)
    core.add_argument("--sql", action="store_true", help="use the SQL definitions")
    core.add_argument(
        "--refresh", nargs="+", metavar="TABLE", help="refresh only these tables"
    )

    saved = argparse.ArgumentParser(add_help=False)
    saved.add_argument(
        "--progress-dir", required=True, help="shared folder for checkpoints"
    )
    resuming = argparse.ArgumentParser(add_help=False, parents=[saved])
    resuming.add_argument(
        "--full-refresh",
        action="store_true",
        help="start again from what the topic still holds",
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="new Parquet folder for the result")

    lossy = argparse.ArgumentParser(add_help=False)
    lossy.add_argument(
        "--max-error", type=float, help="how far a compressed history may be off"
    )

    parser = argparse.ArgumentParser(prog="frostline", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(action: Callable[[Options], None], *shared) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__, help=action.__doc__, parents=shared
        )
        command.set_defaults(action=action)
        return command

    add(land, data).add_argument(
        "--to", required=True, help="the batch job's data folder"
    )
    add(publish, data, topic)
    add(batch, data, tables, core)
    add(stream, data, tables, core, topic, resuming)
    add(report, data, tables, topic, resuming)
    auditing = add(audit, tables)
    auditing.add_argument(
        "--rows", type=int, default=2, help="rows to show of each table"
    )
    add(progress, tables, topic, saved)
    wanted = add(lookup, tables, output).add_mutually_exclusive_group(required=True)
    wanted.add_argument("--sensor", help="a sensor id")
    wanted.add_argument("--reading", help="a reading id")
    wanted.add_argument(
        "--between",
        nargs=2,
        type=datetime.fromisoformat,
        help="the first and the last UTC second",
    )
    updating = add(update, data, tables, lossy)
    updating.add_argument("job", choices=UPDATES, metavar="JOB")
    updating.add_argument(
        "--export-name",
        help="files the export's rejected rows; by default the folder's path",
    )
    updating.add_argument(
        "--time", type=datetime.fromisoformat, help="the UTC retention cutoff"
    )
    following = add(follow, data, tables, topic, resuming)
    following.add_argument("job", choices=STREAM_CONSUMERS, metavar="JOB")
    following.add_argument(
        "--every", help="keep running, with a batch every '1 minute', say"
    )
    following.add_argument(
        "--add-field",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=TYPE",
        help="a further payload field for ingest_readings to store from now on",
    )
    following.add_argument(
        "--max-disorder",
        type=int,
        default=0,
        help="seconds by which partitions may be out of step",
    )
    following.add_argument(
        "--complete-until",
        type=datetime.fromisoformat,
        help="a UTC time before which no more messages will be stored; closes what waits for it",
    )
    running = add(run, data, output, lossy)
    running.add_argument("job", choices=JOBS, metavar="JOB")
    running.add_argument(
        "--curve", type=float, nargs="+", help="a failure curve, in ten-minute steps"
    )
    running.add_argument(
        "--max-shift", type=int, help="steps by which a match may lead or lag"
    )
    running.add_argument(
        "--matches", type=int, help="how many matches of the curve to return"
    )
    running.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="for jobs that draw lots"
    )
    running.add_argument(
        "--time",
        type=datetime.fromisoformat,
        help="the UTC time of a report, or the start of its week, forecast or held-out verdicts",
    )
    add(jobs)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carries out the command in ``arguments``, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("frostline").setLevel(logging.INFO)
    options.action(options)
