"""Skew-resistant DataFrame operations that stay distributed even when one key holds most of the rows."""
