"""Entry point for running a job with ``python -m shipshelf``."""

from shipshelf.cli import main

if __name__ == "__main__":
    main()
