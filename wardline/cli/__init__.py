"""Command-line interface."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from wardline.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid arguments or input, print an error and exit with status 2."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        args.command(args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
