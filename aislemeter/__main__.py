"""Command-line entry point for `python -m aislemeter`."""

from aislemeter.cli import main

main()
