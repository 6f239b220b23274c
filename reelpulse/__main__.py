"""CLI entry point for ``python -m reelpulse`` and ``spark-submit``."""

from reelpulse.cli import main

main()
