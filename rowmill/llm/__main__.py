"""Command-line entry point for the corpus jobs."""

from rowmill.cli import discover_jobs, main
from rowmill.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
