"""String quoting, trimming and strict parsing."""

from collections.abc import Iterable

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_INSTANT = ISO_DATE + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def quote(value: str) -> str:
    """Quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(text: str, values: Iterable[str]) -> str:
    """Check whether ``text`` equals one of ``values``; false if ``values`` is empty."""
    literals = ", ".join(map(quote, values))
    return f"({text} IN ({literals}))" if literals else "false"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return f"btrim({text}, {quote(WHITE_SPACE)})"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches ``pattern``. Anchoring with ``$`` would allow a trailing newline."""
    anchored = quote(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def strict_date(text: str) -> str:
    """Parse ``text`` as a ``yyyy-MM-dd`` date; null if invalid. A plain cast would accept ``2026-8-1``."""
    return (
        f"CASE WHEN {is_full_match(text, ISO_DATE)} THEN try_cast({text} AS date) END"
    )


def strict_instant(text: str) -> str:
    """Parse ``text`` as a ``yyyy-MM-ddTHH:mm:ssZ`` timestamp; null if invalid."""
    return f"CASE WHEN {is_full_match(text, ISO_INSTANT)} THEN try_cast({text} AS timestamp) END"


def to_camel_case(name: str) -> str:
    """Convert snake_case to camelCase, e.g. ``hire_date`` to ``hireDate``."""
    head, *rest = name.split("_")
    return head + "".join(word.capitalize() for word in rest)
