"""Strict parsing of JSON request bodies.

Spark parses some numbers as doubles, and a struct of strings cannot distinguish the number ``7`` from the string
``"7"``. Before parsing, each string is therefore prefixed with a tag, and each number becomes a string suffixed with
it. The resulting *tagged value* is a string whose first character identifies its JSON type and whose numbers keep full
precision: ``sabc``, ``1.50s``, ``true``, ``null``, ``["sa",2s]``. A missing field is SQL null.

Spark's JSON parsers ignore anything after the first value. To detect trailing content, the body is parsed as the first
element of an array whose second element is a sentinel, which is only reached if nothing follows the body.
"""

from collections.abc import Sequence

from emenda.functions.text import quote

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Skip numbers used as keys or inside unterminated strings, so tagging never makes malformed JSON valid.
_SCALAR_PATTERN = quote(
    rf'(?s)"((?:[^"\\]++|\\.?)*+)(?:"|\z)|((?>{JSON_NUMBER}))(?!\s*:)'
)
_TAG = "s"
_JSON_WHITE_SPACE = quote(" \t\n\r")
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SENTINEL_FIELD = "_end_of_body"


def tag_scalars(body: str) -> str:
    """Tag the strings and numbers in ``body``. The result is well-formed if and only if the input is."""
    return f"""regexp_replace({body}, {_SCALAR_PATTERN}, '"$2{_TAG}$1"')"""


def try_parse_variant(body: str) -> str:
    """Parse :func:`tag_scalars` output and the sentinel as a variant; null on malformed JSON or duplicate keys."""
    return f"try_parse_json({_wrap_with_sentinel(body)})"


def extract_top_level_fields(body: str, parsed: str, fields: Sequence[str]) -> str:
    """Extract the tagged values of ``fields`` as an array. For duplicate keys, the last value is used.

    The result is null unless ``body``, from :func:`tag_scalars`, is a single well-formed object. ``parsed`` is the
    output of :func:`try_parse_variant`.
    """
    paths = [f"{parsed}, '$[0].{_TAG}{field}'" for field in fields]
    field_values = ", ".join(
        f"IF(try_variant_get({path}) IS NULL, NULL, coalesce(try_variant_get({path}, 'string'), 'null'))"
        for path in paths
    )
    # from_json continues after an error inside a field in its schema, so the schema contains only the sentinel.
    parsed_sentinel = f"from_json({_wrap_with_sentinel(body)}, 'array<struct<{_SENTINEL_FIELD}: bigint>>', {_STRICT_JSON_OPTIONS})"
    return f"""
        CASE WHEN NOT startswith(trim(LEADING {_JSON_WHITE_SPACE} FROM {body}), '{{') THEN NULL
             WHEN try_variant_get({parsed}, '$[1].{_SENTINEL_FIELD}', 'bigint') = xxhash64({body}) THEN array({field_values})
             WHEN get({parsed_sentinel}, 1).{_SENTINEL_FIELD} = xxhash64({body})
             THEN {extract_fields(body, f"array({', '.join(map(quote, fields))})")} END"""


def extract_fields(value: str, names: str) -> str:
    """Extract the tagged values for the array ``names`` from a tagged object. Duplicate keys use the last value."""
    keep_last = f"(found, entry) -> IF(entry.key = '{_TAG}' || wanted, coalesce(entry.value, 'null'), found)"
    return f"transform({names}, wanted -> aggregate(map_entries({_parse_json_map(value)}), string(NULL), {keep_last}))"


def extract_field_names(value: str) -> str:
    """Extract the distinct field names of a tagged object."""
    return f"array_distinct(transform(map_keys({_parse_json_map(value)}), name -> substr(name, 2)))"


def extract_array_elements(value: str) -> str:
    """Extract the elements of a tagged array as tagged values."""
    return f"transform(from_json({value}, 'array<string>'), element -> coalesce(element, 'null'))"


def extract_string(value: str) -> str:
    """Extract the text of a tagged string; null for any other type."""
    return f"IF(startswith({value}, '{_TAG}'), substr({value}, 2), NULL)"


def extract_number(value: str) -> str:
    """Extract the original literal of a tagged number; null for any other type."""
    return f"IF({value} >= '-' AND {value} < ':', trim(TRAILING '{_TAG}' FROM {value}), NULL)"


def _parse_json_map(value: str) -> str:
    return f"from_json({value}, 'map<string, string>')"


def _wrap_with_sentinel(body: str) -> str:
    return f"""concat('[', {body}, ',{{"{_SENTINEL_FIELD}":', CAST(xxhash64({body}) AS string), '}}]')"""
