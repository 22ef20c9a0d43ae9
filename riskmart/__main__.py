"""CLI entry point for ``python -m riskmart``."""

from riskmart.cli import main

if __name__ == "__main__":
    main()
