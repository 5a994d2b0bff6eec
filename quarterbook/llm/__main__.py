"""CLI entry point for the corpus jobs: ``python -m quarterbook.llm COMMAND DATA_DIR``."""

import sys

from quarterbook.catalog import public_functions
from quarterbook.cli import build_parser, main

if __name__ == "__main__":
    sys.exit(main(parser=build_parser("quarterbook.llm", public_functions("llm.jobs"))))
