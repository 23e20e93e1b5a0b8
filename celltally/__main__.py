"""CLI entry point: `python -m celltally --help`."""

from celltally.cli import main

if __name__ == "__main__":
    main()
