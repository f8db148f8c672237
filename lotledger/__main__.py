"""Entry point for ``python -m lotledger`` and spark-submit."""

from lotledger.cli import main

if __name__ == "__main__":
    main()
