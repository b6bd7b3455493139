"""Run one job from the command line: ``python -m ratecraft JOB DATA_DIR [name=value ...]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import is_dataclass, replace
from datetime import date

from ratecraft import catalogue
from ratecraft.session import create_session


def parse_options(job: catalogue.Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` options as dates, JSON or strings. A JSON object overrides fields of a dataclass default."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    options: dict[str, object] = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; its options are {list(parameters)}"
            )
        default = parameters[name].default
        annotation = parameters[name].annotation
        options[name] = raw_value
        if annotation in (date, date | None):
            options[name] = date.fromisoformat(raw_value)
        elif is_dataclass(default):
            options[name] = replace(default, **json.loads(raw_value))
        elif annotation not in (str, str | None):
            with suppress(json.JSONDecodeError):
                options[name] = json.loads(raw_value)
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs, or run one and show or save its result."""
    jobs = catalogue.discover_jobs()
    parser = argparse.ArgumentParser(
        prog="ratecraft",
        description="Run a pricing job. Without arguments, list the jobs.",
    )
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument(
        "data_dir", nargs="?", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "options",
        nargs="*",
        metavar="name=value",
        help="options of the job, such as out_dir",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    args = parser.parse_intermixed_args(argv)
    if not args.job:
        print(
            "\n".join(
                f"{name:32} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in sorted(jobs.items())
            )
        )
        return
    job = jobs[args.job]
    if not args.data_dir:
        options = list(inspect.signature(job).parameters.values())[2:]
        print(
            inspect.getdoc(job),
            "",
            *(f"{option.name}={option.default}" for option in options),
            sep="\n",
        )
        return
    try:
        options = parse_options(job, args.options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ratecraft").setLevel(logging.INFO)
    result = job(create_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
