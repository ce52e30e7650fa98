"""The built-in queries, with the expected schemas and reference checks used to validate their results."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

from emenda.queries import all_queries
from tests.support import brute_force, estimates
from tests.support.tables import Tables, assert_same_rows

QUERIES = all_queries()

# Expected output schema (column names and types) of each query.
COLUMNS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("columns.txt").read_text().splitlines()
)


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, if any."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query_name.upper(), None
    )


def check_result(query_name: str, tables: Tables, rows: list[dict]) -> None:
    """Validate query results against the reference SQL, brute-force implementation and accuracy check, where defined."""
    reference_sql = get_reference_sql(query_name)
    reference_impl = getattr(brute_force, query_name, None)
    check_accuracy = getattr(estimates, query_name, None)
    assert (
        reference_sql or reference_impl or check_accuracy
    ), f"nothing says what {query_name} should return"
    if reference_sql:
        assert_same_rows(rows, tables.sql(reference_sql))
    if reference_impl:
        assert_same_rows(rows, list(reference_impl(tables)))
    if check_accuracy:
        check_accuracy(tables, rows)
