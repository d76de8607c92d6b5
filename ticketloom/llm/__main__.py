"""CLI entry point for the corpus jobs: ``python -m ticketloom.llm <job> --source ...``."""

from ticketloom.cli import discover_jobs, main
from ticketloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
