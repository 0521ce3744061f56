"""CLI entry point. Run with ``python -m stintworks``, or pass this file to spark-submit."""

from stintworks.cli import main

raise SystemExit(main())
