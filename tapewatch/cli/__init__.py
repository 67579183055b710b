"""Command-line interface: ``python -m tapewatch <command>``."""
