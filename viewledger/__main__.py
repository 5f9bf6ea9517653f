"""CLI entry point. Run with ``python -m viewledger``, or pass this file to spark-submit."""

from viewledger.cli import main

if __name__ == "__main__":
    main()
