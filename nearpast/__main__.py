"""Entry point for `python -m nearpast` and for spark-submit."""

from nearpast.cli import main

main()
