"""Lookup and validation of user-supplied choice names."""

from collections.abc import Mapping
from typing import TypeVar

Choice = TypeVar("Choice")


def resolve_choice(label: str, choices: Mapping[str, Choice], name: str) -> Choice:
    """Return `choices[name]`, or raise a ValueError that lists the valid names."""
    if name not in choices:
        raise ValueError(
            f"Unknown {label} {name!r}; expected one of {', '.join(choices)}"
        )
    return choices[name]
