"""Run ``python -m feedflow <command>``; see :mod:`feedflow.cli`."""

from feedflow.cli import main

main()
