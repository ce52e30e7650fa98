"""Small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = {
    "ta": "ta ka ri mo su ne ko shi".split(),
    "ul": "ul ög brz wy ąd pf ex jü".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key size words kept copies count row fingerprint cell host vote start part label col _key_hash a.b".split()


def generate_text(rng: random.Random, num_words: int, language: str = "ta") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, non-Latin scripts, ties, a duplicate row and a very long text."""
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 120)
    long_text = "\n".join(generate_text(rng, 50) for _ in range(4000))
    texts = [
        None,
        "",
        " \t\n\x0b",
        "x",
        "Aa aA aa",
        "日本語のテキスト。🙂",
        "a\0b",
        duplicate_text,
        duplicate_text,
        long_text,
        "ab " * 2000,
    ]
    return [
        *enumerate(texts, start=-2),
        *2 * [(50, generate_text(rng, 90))],
        (None, generate_text(rng, 70)),
    ]


def make_dataframe(
    spark,
    rows: list[tuple],
    schema: str = "doc_id long, text string",
    partitions: int = 3,
) -> DataFrame:
    """Build a repartitioned DataFrame from ``rows``, adding columns that collide with the operators' internal names."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    table = pa.table(list(map(list, zip(*rows))), column_names) if rows else []
    return (
        spark.createDataFrame(table, schema)
        .repartition(partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("?")))
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return sort_rows(conn.sql(query).fetchall())
