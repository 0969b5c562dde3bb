"""Entry point for the corpus CLI. Run with `python -m ledgerloom.llm` or pass this file to spark-submit."""

from ledgerloom.llm.cli import main

main()
