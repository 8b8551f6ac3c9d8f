"""Helpers for running the CLI inside the test session."""

from tillstar.cli import main


def run_cli(*args):
    """Run a CLI command in-process and return its exit code."""
    return main([str(arg) for arg in args])
