"""Entry point for `python -m barmill`."""

from barmill.cli import main

raise SystemExit(main())
