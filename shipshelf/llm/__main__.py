"""Command-line entry point for the corpus jobs: ``python -m shipshelf.llm JOB``."""

from shipshelf.cli import main

if __name__ == "__main__":
    main(subjects=["llm"])
