"""CLI entry point for the corpus jobs: ``python -m seatwise.llm``."""

from seatwise.cli import main
from seatwise.llm import jobs

main(topics={"Text corpora": [jobs]})
