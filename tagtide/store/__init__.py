"""Persistent tables: the point store, its rollups and table maintenance."""
