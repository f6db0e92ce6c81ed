"""CLI entry point for ``python -m clipledger.llm`` and ``spark-submit``."""

from clipledger.llm.cli import main

if __name__ == "__main__":
    main()
