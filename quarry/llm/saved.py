"""Small results beside large texts: save them first, so that joins with them move no text."""

from __future__ import annotations

from quarry.session import BROADCAST_ROWS, save_beside

__all__ = ["BROADCAST_ROWS", "save_beside"]
