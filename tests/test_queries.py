"""Check each built-in query against its reference SQL, brute-force implementation or accuracy guarantee."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from emenda.plans.timeline import SLICE_ROWS_SETTING
from tests.support.expected import COLUMNS, QUERIES, check_result
from tests.support.tables import Tables, collect_rows


@pytest.fixture(scope="module")
def inputs(spark, sample_if_any, awkward, tmp_path_factory):
    """Pair each dataset with a session. The edge-case tables use a 12-row hot key threshold to test skew handling."""
    skew_session = spark.newSession()
    skew_session.conf.set(SLICE_ROWS_SETTING, "12")
    empty_tables = Tables.write(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": (spark, sample_if_any),
        "awkward": (skew_session, awkward),
        "empty": (spark, empty_tables),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Submit the selected cases up front and run them concurrently, since small queries leave most cores idle."""

    def run_query(name, source):
        session, tables = inputs[source]
        result_df = QUERIES[name](session, str(tables))
        return ", ".join(map(" ".join, result_df.dtypes)), collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["source"]): pool.submit(run_query, **case)
            for case in cases
            if inputs[case["source"]][1]
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
def test_query(name, source, inputs, results):
    if (name, source) not in results:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    schema, rows = results[name, source].result()
    assert schema == COLUMNS[name]
    assert rows or source != "sample"
    check_result(name, inputs[source][1], rows)
