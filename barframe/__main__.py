"""CLI entry point for ``python -m barframe``."""

from barframe.cli import main

if __name__ == "__main__":
    main()
