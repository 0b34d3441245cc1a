"""CLI entry point for `python -m threadloom` and spark-submit."""

from threadloom.cli import main

raise SystemExit(main())
