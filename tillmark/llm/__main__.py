"""Entry point for `python -m tillmark.llm` and spark-submit."""

import sys

from tillmark.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
