"""SQL expressions for complaint fault tags, stored as an array of distinct strings."""

# Delimiter that the complaint form uses to join the selected checkbox values.
TAG_SEPARATOR = ", "


def normalize_tags(tags: str) -> str:
    """Drop null tags, deduplicate and sort by code point. A null array stays null."""
    return f"sort_array(array_distinct(array_compact({tags})))"


def split_tags(text: str) -> str:
    """Split a delimited form value into normalized tags. An empty selection yields one empty tag."""
    return normalize_tags(f"split({text}, '{TAG_SEPARATOR}')")


def filter_fault_tags(tags: str) -> str:
    """Return the distinct fault tags, excluding nulls and empty strings."""
    return f"array_remove({normalize_tags(tags)}, '')"
