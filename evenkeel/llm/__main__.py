"""Entry point for ``python -m evenkeel.llm`` and for ``spark-submit``."""

import sys
from collections.abc import Sequence

from evenkeel.catalog import get_public_functions
from evenkeel.cli import run_command
from evenkeel.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run a corpus job and return its exit code."""
    commands = get_public_functions([jobs.__name__])
    return run_command(
        "evenkeel.llm", "Jobs that prepare training data.", commands, argv
    )


if __name__ == "__main__":
    sys.exit(main())
