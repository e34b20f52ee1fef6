"""Entry point for running the corpus CLI with ``python -m keytally.llm`` or ``spark-submit``."""

from keytally.llm.cli import main

if __name__ == "__main__":
    main()
