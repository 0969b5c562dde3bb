"""CLI entry point. Run with `python -m ledgerloom` or pass this file to spark-submit."""

from ledgerloom.cli import main

main()
