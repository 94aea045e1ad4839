"""Command-line interface: one subcommand per job, plus ``query`` for named queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from starledger.cli import batch, reports, streams
from starledger.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="starledger",
        description="Ingest product ratings, maintain the review table and report on it.",
        epilog="@FILE reads further arguments from FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (streams, batch, reports):
        for command in module.COMMANDS:
            command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler can detect failed jobs."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starledger").setLevel(logging.INFO)
    args.run(build_session(f"starledger {args.command}"), args)
