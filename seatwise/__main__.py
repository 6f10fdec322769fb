"""CLI entry point for ``python -m seatwise`` and spark-submit."""

from seatwise.cli import main

main()
