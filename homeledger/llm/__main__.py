"""Command-line interface for the corpus jobs. See ``python -m homeledger.llm --help``."""

import argparse

from homeledger.cli import add_job_subcommand, get_module_jobs, main
from homeledger.llm import jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="homeledger.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_module_jobs(jobs).items():
        add_job_subcommand(subparsers, name, job)
    return parser


if __name__ == "__main__":
    main(parser=build_parser())
