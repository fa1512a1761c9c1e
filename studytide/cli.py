"""Run the engagement jobs from the command line or from a scheduler."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from studytide import commands
from studytide.columns import CONTEXT_IDS, LEVELS
from studytide.functions.periods import GRAINS
from studytide.plans.activity.metrics import DEFAULT_END, DEFAULT_START
from studytide.plans.cube.inputs import SOURCES
from studytide.session import build_session
from studytide.sources.files import scratch_scope
from studytide.sources.tables import Workspace

_MAX_DISPLAY_ROWS = 60

_AddCommand = Callable[..., ArgumentParser]


def _add_date_range_args(
    command: ArgumentParser, start: date | None = None, end: date | None = None
) -> None:
    command.add_argument(
        "--start",
        type=date.fromisoformat,
        default=start,
        help="first day (default: %(default)s)",
    )
    command.add_argument(
        "--end",
        type=date.fromisoformat,
        default=end,
        help="last day (default: %(default)s)",
    )


def _add_run_date_arg(command: ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    command.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="default: today in UTC",
    )


def _add_node_id_args(command: ArgumentParser) -> None:
    for name in CONTEXT_IDS:
        command.add_argument(f"--{name.replace('_', '-')}", type=int, metavar="ID")


def _add_coverage_args(command: ArgumentParser, grains: Sequence[str]) -> None:
    command.add_argument("--tenant", help="default: all tenants together")
    command.add_argument("--level", nargs="+", choices=LEVELS, default=LEVELS)
    command.add_argument("--grain", nargs="+", choices=GRAINS, default=grains)
    _add_date_range_args(command, DEFAULT_START, DEFAULT_END)


def _add_metric_request_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--count-once",
        action="store_true",
        help="let repeated enrolments and roles inflate nothing",
    )
    _add_coverage_args(command, ("MONTH",))
    _add_node_id_args(command)


def _add_cube_commands(add: _AddCommand) -> None:
    _add_coverage_args(add(commands.configure, reads_sources=False), ("WEEK", "MONTH"))

    edit = add(commands.edit, reads_sources=False)
    for switch in ("--switch-on", "--switch-off"):
        edit.add_argument(switch, nargs="+", choices=LEVELS, default=[])
    edit.add_argument("--change-grain", nargs=2, choices=GRAINS, metavar=("OLD", "NEW"))
    edit.add_argument(
        "--change-source", nargs=2, metavar=("LEVEL", "SOURCE"), help=", ".join(SOURCES)
    )
    edit.add_argument(
        "--range", nargs=2, type=date.fromisoformat, metavar=("START", "END")
    )
    for change in ("--rename-label", "--add-label"):
        edit.add_argument(
            change, nargs=2, action="append", default=[], metavar=("RANKING", "LABEL")
        )

    add(commands.retrain)
    _add_date_range_args(add(commands.preview_retraining))
    add(commands.relabel)
    _add_run_date_arg(add(commands.classify))

    lookup = add(commands.lookup, reads_sources=False)
    lookup.add_argument("--tenant", required=True)
    lookup.add_argument("--level", required=True, choices=LEVELS)
    lookup.add_argument("--grain", required=True, choices=GRAINS)
    _add_node_id_args(lookup)
    _add_date_range_args(lookup)


def _add_analysis_commands(add: _AddCommand) -> None:
    measure = add(commands.measure)
    measure.add_argument("metrics", choices=commands.METRICS)
    measure.add_argument(
        "--all-users", action="store_true", help="one row for all users together"
    )
    measure.add_argument(
        "--sorted",
        action="store_true",
        help="in presentation order, at the cost of a full sort",
    )
    _add_metric_request_args(measure)

    segment = add(commands.segment)
    segment.add_argument("study", choices=commands.STUDIES)
    _add_run_date_arg(segment)

    add(commands.train_classifier)
    predict = add(commands.predict)
    predict.set_defaults(all_users=False)
    _add_metric_request_args(predict)

    report = add(commands.report)
    report.add_argument(
        "name",
        choices=commands.REPORTS,
        metavar="name",
        help="one of the reports below",
    )
    report.formatter_class = RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name:32}{query.__doc__.splitlines()[0]}"
        for name, query in commands.REPORTS.items()
    )


def _add_loading_commands(add: _AddCommand) -> None:
    add(commands.ingest)
    add(commands.load_warehouse)

    merge = add(commands.merge)
    merge.add_argument("table", choices=("monthly-counters", "first-submissions"))
    merge.add_argument(
        "--load",
        type=int,
        required=True,
        help="number of the load in --sources: one span of synced_at",
    )

    stream = add(commands.stream)
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder in which the job's Parquet files arrive",
    )

    unused = add(commands.unused, reads_sources=False)
    unused.set_defaults(truncate=False)
    unused.add_argument("table", help="name of a table in the workspace")
    unused.add_argument(
        "--keep-versions", type=int, default=2, help="default: %(default)s"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="studytide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable[[Workspace, Namespace], DataFrame], reads_sources: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job, truncate=True)
        command.add_argument(
            "--workspace",
            required=True,
            help="folder of the settings, models and results",
        )
        command.add_argument(
            "--save-as", metavar="TABLE", help="store the whole result in the workspace"
        )
        if reads_sources:
            command.add_argument(
                "--sources",
                required=True,
                help="folder that holds <table>.parquet for each source",
            )
        return command

    _add_cube_commands(add)
    _add_analysis_commands(add)
    _add_loading_commands(add)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, show the first rows of its result, and remove the scratch data that it made."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("studytide").setLevel(logging.INFO)
    workspace = Workspace(build_session(), options.workspace)
    with scratch_scope(workspace.spark):
        result = options.job(workspace, options)
        if options.save_as:
            result = workspace.save(options.save_as, result)
        result.show(_MAX_DISPLAY_ROWS, options.truncate)
