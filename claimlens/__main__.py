"""Entry point for ``python -m claimlens`` and ``spark-submit``."""

from claimlens.cli import main

main()
