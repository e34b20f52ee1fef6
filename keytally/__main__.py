"""CLI entry point for ``python -m keytally`` and ``spark-submit``."""

from keytally.cli import main

if __name__ == "__main__":
    main()
