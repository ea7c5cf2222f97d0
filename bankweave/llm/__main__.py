"""Command-line entry point for the corpus operators: ``python -m bankweave.llm --help``."""

from __future__ import annotations

from collections.abc import Sequence

from bankweave.cli import build_job_parser, run_job
from bankweave.llm import commands


def main(argv: Sequence[str] | None = None) -> None:
    parser, _ = build_job_parser("bankweave.llm", commands)
    run_job(**vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()
