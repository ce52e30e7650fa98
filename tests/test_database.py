"""Test JDBC read partitioning. No database is required: the URL is a placeholder and the reader is stubbed."""

import pytest
from pyspark.sql import DataFrameReader

from emenda.model.spec import DeclarationError
from emenda.sources.database import read_hot_table

URL = "jdbc:postgresql://edits.example.com/hr"


@pytest.mark.parametrize(
    ("span", "expected"),
    [
        (
            "TIMESTAMP '2026-03-01 08:00:00' AS oldest, TIMESTAMP '2026-03-02 09:30:00.5' AS newest",
            {
                "partitionColumn": "updated_at",
                "lowerBound": "2026-03-01 08:00:00",
                "upperBound": "2026-03-02 09:30:00.5",
                "numPartitions": "4",
            },
        ),
        ("NULL AS oldest, NULL AS newest", {}),
    ],
    ids=["filled", "empty"],
)
def test_jdbc_read_is_range_partitioned_by_updated_at(
    spark, monkeypatch, span, expected
):
    captured_options = []
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **options: captured_options.append(options) or reader,
    )
    monkeypatch.setattr(
        DataFrameReader, "load", lambda _reader: spark.sql(f"SELECT {span}")
    )
    read_hot_table(
        spark, URL, "public.employee_write", connections=4, options={"fetchsize": "5"}
    )
    assert (
        captured_options[-1]
        == {"url": URL, "fetchsize": "5", "dbtable": "public.employee_write"} | expected
    )


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(DeclarationError):
        read_hot_table(spark, URL, "employee_write; --")
