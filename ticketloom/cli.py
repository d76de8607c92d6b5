"""Command-line interface: ``python -m ticketloom <job> --source ... [options]``.

Each job is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from ticketloom.analyses import jobs as analyses
from ticketloom.audits import jobs as audits
from ticketloom.learning import jobs as learning
from ticketloom.linkage import jobs as linkage
from ticketloom.model import jobs as model
from ticketloom.plans import jobs as plans
from ticketloom.reports import platform, tickets
from ticketloom.session import start_session
from ticketloom.sources import jobs as sources
from ticketloom.sources.csv_files import write_csv
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming import jobs as streaming

_REPORT_MODULES = (tickets, platform)
_JOB_MODULES = (
    plans,
    model,
    analyses,
    audits,
    linkage,
    learning,
    streaming,
    sources,
    *_REPORT_MODULES,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_JOB_MODULES)

_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "*"},
    Sequence[float]: {"nargs": "+", "type": float},
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job and save, export or show its result."""
    options = vars(_build_parser(jobs).parse_args(argv))
    name, save, export, num_rows = (
        options.pop(key) for key in ("job", "save", "export", "rows")
    )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("ticketloom").setLevel(logging.INFO)

    spark = start_session()
    result = jobs[name](spark, **options)
    if save:
        result = Warehouse(spark, save).replace(name, result)
    if export:
        write_csv(result, export, name)
    if not (save or export):
        result.show(num_rows, truncate=40)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ticketloom", description="Support-desk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        output = subparser.add_argument_group("what to do with the result")
        output.add_argument(
            "--save", metavar="WAREHOUSE", help="store it under the job's name"
        )
        output.add_argument("--export", metavar="FOLDER", help="write it as <job>.csv")
        output.add_argument(
            "--rows", type=int, default=20, help="otherwise show this many rows"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    kwargs = dict(_OPTION_TYPES.get(parameter.annotation, {}))
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
