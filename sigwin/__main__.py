"""CLI entry point for ``python -m sigwin``."""

from sigwin.cli import main

main()
