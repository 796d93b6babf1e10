"""Entry point for ``python -m sheetmill`` and for spark-submit."""

from sheetmill.cli import main

if __name__ == "__main__":
    main()
