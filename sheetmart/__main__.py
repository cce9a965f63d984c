"""Entry point for `python -m sheetmart` and application file for `spark-submit`."""

from sheetmart.cli import main

if __name__ == "__main__":
    main()
