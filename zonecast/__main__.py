"""Entry point for ``python -m zonecast``."""

from zonecast.cli import main

raise SystemExit(main())
