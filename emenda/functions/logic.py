"""SQL expressions over sets of labeled conditions. A null condition is always treated as false."""

from collections.abc import Iterable, Mapping

from emenda.functions.text import quote


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    fallback = "CAST(NULL AS string)" if otherwise is None else quote(otherwise)
    branches = " ".join(
        f"WHEN {condition} THEN {quote(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {fallback} END" if branches else fallback


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Collect the labels of all true conditions into an array, in input order."""
    labels = ", ".join(
        f"CASE WHEN {condition} THEN {quote(label)} END"
        for label, condition in conditions.items()
    )
    return f"array_compact(CAST(array({labels}) AS array<string>))"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true."""
    return (
        "("
        + (" + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def any_true(conditions: Iterable[str]) -> str:
    """Check whether any condition is true. The result is never null."""
    return (
        "coalesce("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ", false)"
    )


def build_struct(columns: Iterable[str]) -> str:
    """Build a struct from the columns. Structs compare field by field, with nulls first."""
    return f"struct({', '.join(columns)})"
