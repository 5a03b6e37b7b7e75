"""Duplicate customer detection."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from cylmart.operators.components import connected_components
from cylmart.operators.grouping import aggregate_by
from cylmart.operators.joins import join_aggregate

# Values with fewer digits are placeholders or extensions, not phone numbers.
MIN_PHONE_DIGITS = 7

_NAME_KEY = f"translate(customername, '{ascii_uppercase} ', '{ascii_lowercase}')"
_PHONE_KEY = "regexp_replace(contactnumber, '[^0-9]', '')"


def _build_match_edges(customers: DataFrame) -> DataFrame:
    """Link each customer to the lowest id with the same name or phone key, avoiding a pairwise self-join."""
    match_keys = customers.selectExpr(
        "customerid",
        f"stack(2, 'name', {_NAME_KEY}, 'number', {_PHONE_KEY}) AS (kind, key)",
    )
    match_keys = match_keys.filter(
        f"length(key) >= if(kind = 'name', 1, {MIN_PHONE_DIGITS})"
    )
    duplicate_keys = aggregate_by(
        match_keys, ["kind", "key"], firstid="min(customerid)", holders="count(*)"
    ).filter("holders > 1")
    return join_aggregate(match_keys, duplicate_keys, ["kind", "key"]).select(
        "customerid", "firstid"
    )


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return each customer with its duplicate group's id (the lowest customer id) and size.

    Two customers match if their names are equal ignoring spaces and ASCII case, or if their contact numbers
    are equal after stripping non-digits. Groups are the connected components of the match graph.
    """
    components = connected_components(_build_match_edges(customers)).toDF(
        "customerid", "component"
    )
    duplicate_counts = aggregate_by(
        components, ["component AS groupid"], others="count(*)"
    )
    customer_groups = customers.join(components, "customerid", "left").selectExpr(
        "customerid", "customername", "coalesce(component, customerid) AS groupid"
    )
    return join_aggregate(
        customer_groups, duplicate_counts, "groupid", "left"
    ).selectExpr(
        "customerid", "customername", "groupid", "coalesce(others, 0) + 1 AS groupsize"
    )
