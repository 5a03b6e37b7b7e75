"""The complaint store: one row per complaint and its resolution, keyed by serial number and per-cylinder id."""
