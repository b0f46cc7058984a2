"""Command-line interface for corpus jobs: ``python -m slatewise.llm <job> --data <folder> [options]``."""

from slatewise.cli import main
from slatewise.llm.jobs import JOBS

if __name__ == "__main__":
    main(catalog={job.__name__: job for job in JOBS})
