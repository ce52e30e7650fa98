"""Helpers for selecting an operator's input columns from a corpus and joining its results back to the full rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, sha2, struct, to_json

from emenda.plans.keyed import aggregate
from emenda.plans.staging import stage_with_metrics

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcast threshold for tables with narrow, fixed-width rows. Larger tables are shuffled.
MAX_BROADCAST_ROWS = 250_000

# Copies of a row are generated in blocks of this size, which are distributed across tasks.
COPIES_AT_ONCE = 10_000


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, treating dots and backticks literally."""
    return col(f"`{name.replace('`', '``')}`")


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, **extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and any ``extra_columns``."""
    return docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        coalesce(quoted_col(text_col).cast("string"), lit("")).alias("text"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def bind_once(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    Inside a lambda, Spark would otherwise re-evaluate an expression, or copy a binary column, for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured ``row_count`` is within the broadcast threshold."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def explode_copies(df: DataFrame, max_copies: int) -> DataFrame:
    """Replicate each row ``copies`` times with a zero-based ``copy`` index. ``max_copies`` is the largest count."""
    blocks_df = df.filter(f"copies BETWEEN 1 AND {COPIES_AT_ONCE}").selectExpr(
        "*", "0L AS first_copy"
    )
    if max_copies > COPIES_AT_ONCE:
        block_start_expr = (
            f"explode(sequence(0L, copies - 1, {COPIES_AT_ONCE}L)) AS first_copy"
        )
        multi_block_df = df.filter(f"copies > {COPIES_AT_ONCE}").selectExpr(
            "*", block_start_expr
        )
        blocks_df = blocks_df.unionByName(
            multi_block_df.repartition(
                get_shuffle_partitions(df.sparkSession), "first_copy"
            )
        )
    copy_index_expr = f"explode(sequence(first_copy, least(copies, first_copy + {COPIES_AT_ONCE}) - 1)) AS copy"
    return blocks_df.selectExpr("*", copy_index_expr).drop("copies", "first_copy")


def replicate_documents(
    docs: DataFrame, plan_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Replicate rows of ``docs`` according to ``plan_df`` (``doc_id``, ``copies``; one row per input row)."""
    return _apply_copy_counts(docs, plan_df, id_col, "sum(copies)")


def filter_documents(
    docs: DataFrame, decisions_df: DataFrame, id_col: str = "doc_id", once: bool = False
) -> DataFrame:
    """Filter ``docs`` by ``decisions_df`` (``doc_id``, ``kept``). With ``once``, also deduplicate repeated rows."""
    return _apply_copy_counts(
        docs, decisions_df, id_col, "max(int(kept))" if once else "count_if(kept)"
    )


def _apply_copy_counts(
    docs: DataFrame, decisions_df: DataFrame, id_col: str, copies_expr: str
) -> DataFrame:
    """Drop or replicate rows. Only ids whose count changes are joined, so texts are not shuffled when few change."""
    counts_df = aggregate(
        decisions_df.filter("doc_id IS NOT NULL"),
        ["doc_id"],
        copies=copies_expr,
        present="count(*)",
    )
    changes_df, metrics = stage_with_metrics(
        counts_df.filter("copies != present"),
        ids="count(*)",
        repeated="count_if(present > 1)",
        most="max(copies)",
    )
    full_rows_df = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    joined_df = full_rows_df.join(
        broadcast_if_small(changes_df, metrics["ids"]), "doc_id", "left"
    )
    if metrics["repeated"]:
        duplicates_df = joined_df.filter("present > 1").withColumn(
            "contents", sha2(to_json("row"), 256)
        )
        deduplicated_df = duplicates_df.dropDuplicates(["contents"]).drop("contents")
        joined_df = joined_df.filter("coalesce(present, 1) = 1").unionByName(
            deduplicated_df
        )
    return explode_copies(
        joined_df.selectExpr("row", "coalesce(copies, 1L) AS copies"),
        metrics["most"] or 1,
    ).select("row.*")
