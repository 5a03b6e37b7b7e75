"""Strict parsing of user- and browser-generated JSON documents."""

from collections.abc import Sequence

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"

# Match a JSON float (a number with a fraction or exponent), and everything up to the next float-valued field.
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)"
_NEXT_FLOAT_FIELD_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_FLOAT_PATTERN}))*+:\s*+)({_FLOAT_PATTERN})'
_FLOAT_PRECHECK_PATTERN = r":\s*+-?\d++[.eE]"


def _bind_once(value: str, name: str, expression: str) -> str:
    """Bind `value` to `name` within `expression` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _quote_float_values(body: str, prefix: str = "''", suffix: str = "''") -> str:
    """Quote float field values to preserve their exact digits instead of parsing them as doubles.

    Each value is wrapped in `prefix` and `suffix` inside the quotes.
    """
    quoted = f"""regexp_replace({body}, r'{_NEXT_FLOAT_FIELD_PATTERN}', concat('$1"', {prefix}, '$2', {suffix}, '"'))"""
    return f"if({body} RLIKE r'{_FLOAT_PRECHECK_PATTERN}', {quoted}, {body})"


def parse_text_fields(body: str, field_names: Sequence[str]) -> str:
    """Parse the named fields into a struct of strings, or null unless the body is exactly one JSON object.

    Field names must match exactly, duplicate keys keep their last value, and non-string values are
    returned as JSON text.

    `from_json` ignores content after the first value, so the body is wrapped in an array between two sentinels
    and is valid only if it is the sole element between them. The sentinel marker is the body's own hash, which
    the body cannot contain. `from_json` also continues after an error within a field, but reports a corrupt
    record. Quoted floats are tagged with the same marker so that those in nested values can be restored to numbers.
    """
    fields_ddl = ", ".join(f"`{name}`: string" for name in [*field_names, "_mark"])
    marker = f"string(xxhash64({body}))"
    sentinel = f"""concat('{{"_mark":"', {marker}, '"}}')"""
    prefix = f"concat('<', {marker}, ':')"
    suffix = f"concat(':', {marker}, '>')"
    quoted_body = _quote_float_values(body, prefix, suffix)
    wrapped_body = f"""concat('{{"parts":[', {sentinel}, ',', {quoted_body}, ',', {sentinel}, ']}}')"""
    parsed = f"from_json({wrapped_body}, 'parts array<struct<{fields_ddl}>>, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_single_value = f"size(json.parts) = 3 AND get(json.parts, 0)._mark = {marker} AND get(json.parts, 2)._mark = {marker}"
    quote_pattern = f"""concat('"?', {prefix}, '|', {suffix}, '"?')"""
    restored = ", ".join(
        f"'{name}', regexp_replace(json.parts[1].`{name}`, quotes, '')"
        for name in field_names
    )
    unquoted = _bind_once(
        quote_pattern, "quotes", f"named_struct({restored}, '_mark', '')"
    )
    document = (
        f"if({body} RLIKE r'{_FLOAT_PRECHECK_PATTERN}', {unquoted}, json.parts[1])"
    )
    return _bind_once(
        parsed,
        "json",
        f"if(json.corrupt IS NULL AND {is_single_value}, {document}, NULL)",
    )


def parse_object_entries(body: str, name: str) -> str:
    """Parse the named field into (key, value) string entries, or null if it is not an object.

    Duplicate keys keep their last value: entries are sorted by key and position, and an entry is dropped
    if the next one has the same key.
    """
    parsed = f"from_json({_quote_float_values(body)}, '`{name}` map<string,string>', {_STRICT_JSON_OPTIONS}).`{name}`"
    sorted_entries = f"sort_array(transform(map_entries({parsed}), (entry, place) -> struct(entry.key, place, entry.value)))"
    return _bind_once(
        sorted_entries,
        "entries",
        "filter(entries, (entry, i) -> entry.key IS DISTINCT FROM get(entries, i + 1).key)",
    )
