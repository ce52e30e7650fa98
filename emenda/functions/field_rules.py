"""Parsing and validation rules that convert request body fields to property values."""

from decimal import Decimal

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from emenda.functions.json_body import (
    JSON_NUMBER,
    extract_array_elements,
    extract_fields,
    extract_field_names,
    extract_number,
    extract_string,
)
from emenda.functions.text import (
    to_camel_case,
    is_full_match,
    is_one_of,
    quote,
    strict_date,
    strict_instant,
    trim_whitespace,
)
from emenda.model.spec import Property

_NUMERIC_TYPES = ("int", "bigint", "double", "decimal")


def build_cleaning_exprs(prop: Property, field: str) -> tuple[str, str]:
    """Build two expressions that convert a tagged field to a value of ``prop``, or null if it is invalid.

    The first parses the field and the second validates it. The second expects the first's result aliased to the
    property name, which avoids repeating expensive work. Numbers remain strings until their bounds are checked.
    """
    column = prop.name
    if prop.family not in _NUMERIC_TYPES:
        typed_value = _cast_tagged_value(field, DataType.fromDDL(prop.type))
        return (
            trim_whitespace(typed_value) if prop.length else typed_value
        ), f"IF({satisfies_constraints(prop, column)}, {column}, NULL)"
    number_text = extract_number(field)
    conditions = ["true"]
    if prop.from_form:
        form_text = f"coalesce({number_text}, {trim_whitespace(extract_string(field))})"
        number_text = f"IF({field} = 'null' OR {form_text} = '', '0', {form_text})"
        conditions = [is_full_match(column, JSON_NUMBER)]
    if prop.bounds:
        low, high = map(Decimal, prop.bounds)
        conditions += [
            _is_at_most(column, high),
            _is_at_most(column, low.copy_negate(), negated=True),
        ]
    return (
        number_text,
        f"CASE WHEN {' AND '.join(conditions)} THEN {_cast_number(column, prop.type)} END",
    )


def satisfies_constraints(prop: Property, value: str) -> str:
    """Check that a typed value is non-null and satisfies the property's length, bounds and choices."""
    conditions = [f"{value} IS NOT NULL"]
    if prop.length:
        conditions.append(
            f"length({value}) >= {prop.length[0]} AND length({value}) <= {prop.length[1]}"
        )
    if prop.bounds:
        conditions.append(
            f"{value} >= {prop.bounds[0]} AND {value} <= {prop.bounds[1]}"
        )
    if prop.choices:
        conditions.append(is_one_of(value, prop.choices))
    return f"({' AND '.join(conditions)})"


def _cast_tagged_value(value: str, data_type: DataType, depth: int = 0) -> str:
    """Cast a tagged value to ``data_type``, or null on a JSON type mismatch at any depth. Nested nulls are allowed."""
    element = f"part{depth}"
    elements = f"parts{depth}"

    def cast_nested(text: str, nested_type: DataType) -> str:
        return _cast_tagged_value(text, nested_type, depth + 1)

    def is_castable(text: str, nested_type: DataType) -> str:
        return f"(coalesce({text}, 'null') = 'null' OR {cast_nested(text, nested_type)} IS NOT NULL)"

    match data_type:
        case ArrayType(elementType=element_type):
            open_bracket = "["
            extracted = extract_array_elements(value)
            is_valid = (
                f"forall({elements}, {element} -> {is_castable(element, element_type)})"
            )
            converted = f"transform({elements}, {element} -> {cast_nested(element, element_type)})"
        case MapType(keyType=key_type, valueType=element_type):
            open_bracket = "{"
            extracted = extract_fields(value, extract_field_names(value))
            keys = f"array_distinct(array_compact(try_cast({extract_field_names(value)} AS array<{key_type.simpleString()}>)))"
            is_valid = f"size({keys}) = size({elements}) AND forall({elements}, {element} -> {is_castable(element, element_type)})"
            converted = f"map_from_arrays({keys}, transform({elements}, {element} -> {cast_nested(element, element_type)}))"
        case StructType():
            open_bracket = "{"
            extracted = extract_fields(
                value,
                f"array({', '.join(quote(to_camel_case(f.name)) for f in data_type)})",
            )
            fields = {
                f.name: (f"{elements}[{position}]", f.dataType)
                for position, f in enumerate(data_type)
            }
            is_valid = " AND ".join(is_castable(*field) for field in fields.values())
            converted = f"struct({', '.join(f'{cast_nested(*field)} AS `{name}`' for name, field in fields.items())})"
        case _:
            return _cast_scalar(value, data_type.simpleString())
    validated = f"transform(array({extracted}), {elements} -> IF({is_valid}, {converted}, NULL))[0]"
    return f"IF(startswith({value}, '{open_bracket}'), {validated}, NULL)"


def _cast_scalar(value: str, data_type: str) -> str:
    parsers = {"string": str, "date": strict_date, "timestamp": strict_instant}
    if data_type in parsers:
        return parsers[data_type](extract_string(value))
    if data_type == "boolean":
        return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    return _cast_number(extract_number(value), data_type)


def _cast_number(text: str, data_type: str) -> str:
    """Cast the JSON number ``text``, rounding half up; null on overflow. Integer types require an integer literal.

    Extreme exponents are detected with a double cast first, since casting them to decimal could stall a task for hours.
    """
    magnitude = f"abs(try_cast({text} AS double))"
    cast_expr = f"try_cast({text} AS {data_type})"
    if data_type.startswith("decimal"):
        return f"CASE WHEN {magnitude} < 1e-39 THEN CAST(0 AS {data_type}) WHEN {magnitude} < 1e39 THEN {cast_expr} END"
    is_valid = (
        f"{magnitude} < double('inf')"
        if data_type == "double"
        else is_full_match(text, "-?[0-9]+")
    )
    return f"IF({is_valid}, {cast_expr}, NULL)"


def _is_at_most(text: str, bound: Decimal, negated: bool = False) -> str:
    """Check digit by digit that the JSON number ``text``, or its negation if ``negated``, is at most ``bound``."""
    mantissa = f"btrim(substring_index(lower({text}), 'e', 1), '-')"
    is_negative = f"startswith({text}, '-') != {negated}"
    is_zero = f"btrim({mantissa}, '0.') = ''"
    if not bound:
        return f"({is_negative} OR {is_zero})"
    # Compare magnitudes by the position of the first significant digit, then lexicographically by digits.
    digits = f"replace({mantissa}, '.')"
    leading_zeros = f"length({digits}) - length(trim(LEADING '0' FROM {digits}))"
    exponent = f"coalesce(try_cast(get(split(lower({text}), 'e'), 1) AS double), 0)"
    leading_digit_pos = (
        f"length(substring_index({mantissa}, '.', 1)) - ({leading_zeros}) + {exponent}"
    )
    magnitude = (
        f"named_struct('place', {leading_digit_pos}, 'digits', btrim({digits}, '0'))"
    )
    bound_digits = "".join(map(str, bound.as_tuple().digits)).strip("0")
    bound_magnitude = (
        f"named_struct('place', {bound.adjusted() + 1}D, 'digits', '{bound_digits}')"
    )
    if bound > 0:
        return f"({is_negative} OR {is_zero} OR {magnitude} <= {bound_magnitude})"
    return f"({is_negative} AND NOT {is_zero} AND {magnitude} >= {bound_magnitude})"
