"""CLI for the text operators: ``python -m pageloom.llm <query> --data-dir <folder>``."""

from pageloom.cli import main
from pageloom.jobs import discover_jobs
from pageloom.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries]))
