"""Command-line entry point for the corpus jobs: ``python -m plumecast.llm <job> <data_dir> [options]``."""

from plumecast.cli import jobs_in, main
from plumecast.llm import jobs

if __name__ == "__main__":
    main(offered=jobs_in(jobs))
