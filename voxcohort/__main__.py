"""Command-line entry point: ``python -m voxcohort --help``."""

from voxcohort.cli import main

main()
