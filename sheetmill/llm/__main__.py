"""Run a corpus job from the command line: python -m sheetmill.llm JOB DATA_DIR [options]."""

from sheetmill import llm
from sheetmill.cli import main

if __name__ == "__main__":
    main(package=llm)
