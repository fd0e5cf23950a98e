"""Command-line entry point for the corpus jobs: ``python -m railcast.llm JOB DATA``."""

from railcast.catalog import discover_module_jobs
from railcast.cli import main
from railcast.llm import queries

if __name__ == "__main__":
    main(commands=list(discover_module_jobs(queries).values()))
