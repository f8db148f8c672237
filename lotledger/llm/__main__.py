"""Entry point for running a corpus job with ``python -m lotledger.llm``."""

from lotledger.cli import main
from lotledger.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
