"""Run a job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from quayside.learning.training import MODEL_TYPES
from quayside.registry import Job, discover_jobs
from quayside.session import build_session

# Help text for optional job parameters. Each job accepts only those in its signature.
_OPTION_HELP = {
    "output_dir": "new folder for the tables that the job stores",
    "csv_files": "CSV file, folder or glob to load, in place of the uploads in DATA_DIR",
    "unlabelled_files": "eleven-column CSV file, folder or glob of the passengers to score",
    "table": "name of the catalog table, plain or qualified",
    "model_dir": "folder of a saved model to score with, in place of fitting one",
    "kind": f"classifier to use: {', '.join(MODEL_TYPES)}",
    "state_dir": "folder for the job's state; pass the same one again to resume",
    "feed": "Parquet file or folder to stream, in place of the one in DATA_DIR",
    "question": "Spark SQL over the views passengers and features",
    "tokenizer_dir": "folder of the vocabulary files, in place of the one in TOKENIZER_DIR",
}


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            metavar="DATA_DIR",
            nargs="?",
            default=".",
            help="folder of the tables",
        )
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=100, help="rows to print without --save"
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(
                f"--{option.replace('_', '-')}", help=_OPTION_HELP[option]
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of ``jobs`` (the passenger jobs by default) and print or save its result."""
    args = build_parser(jobs or discover_jobs()).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    job_kwargs = {
        name: value for name in _OPTION_HELP if (value := getattr(args, name, None))
    }
    result_df = args.job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)
