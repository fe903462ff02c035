"""Run a corpus job on a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from claimstar.catalog import writes_tables
from claimstar.llm import jobs
from claimstar.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="python -m claimstar.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        subparser.add_argument("--tables", required=True, metavar="FOLDER")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        if writes_tables(job):
            subparser.add_argument(
                "--output",
                metavar="FOLDER",
                help="where the job keeps the files that it writes",
            )
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    tables_dir = options.pop("tables")
    save_dir = options.pop("save")
    result = job(build_session(), tables_dir, **options)
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show()


if __name__ == "__main__":
    main()
