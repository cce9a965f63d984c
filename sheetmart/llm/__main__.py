"""Run one of the training-data jobs: `python -m sheetmart.llm --help`."""

from sheetmart.cli import main
from sheetmart.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
