"""Incremental per-user features over append-only streams of events."""
