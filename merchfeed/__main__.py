"""Entry point for `python -m merchfeed` and `spark-submit`."""

from merchfeed.cli import main

main()
