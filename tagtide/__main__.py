"""Command-line entry point: ``python -m tagtide --help``."""

from tagtide.cli import main

main()
