"""Run a corpus job by name: ``python -m turnout.llm JOB DATA_DIR``."""

from turnout.cli import main
from turnout.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
