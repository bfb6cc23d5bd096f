"""Small helpers shared by jobs."""

from __future__ import annotations

import logging

log = logging.getLogger("ledgerloom")

