"""SQL expressions for parsing numeric form input and aggregating monetary amounts."""

PRICE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(28,2)"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
_PRICE_PATTERN = r"\A *[+-]?[0-9]{1,15}(\.[0-9]+)? *\z"


def parse_strict_integer(text: str) -> str:
    """Parse an integer with an optional sign and surrounding spaces, returning null for any other input."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"


def parse_strict_price(text: str) -> str:
    """Parse a plain decimal and round to cents (half away from zero), returning null for any other input."""
    return (
        f"if({text} RLIKE r'{_PRICE_PATTERN}', try_cast({text} AS {PRICE_TYPE}), NULL)"
    )


def cast_money(amount: str) -> str:
    return f"CAST({amount} AS {MONEY_TYPE})"


def sum_money(amount: str) -> str:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return cast_money(f"sum({amount})")


def sum_money_or_zero(amount: str) -> str:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return cast_money(f"coalesce(sum({amount}), 0)")


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0. Decimal division would keep only six places."""
    return f"try_divide(double({numerator}), double({denominator}))"
