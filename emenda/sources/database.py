"""JDBC reader for a hot edit store that an editing service maintains in a relational database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from emenda.model.spec import check_identifier


def read_hot_table(
    spark: SparkSession,
    url: str,
    table: str,
    connections: int = 16,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over parallel JDBC ``connections``, range-partitioned on ``updated_at``.

    Edit stores index that column, and filters on it are pushed down to the database. ``options``, such as
    credentials, are passed unchanged to Spark's JDBC source.
    """
    for part in table.split("."):
        check_identifier(part)

    def load(**kwargs: str) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(url=url, **{"fetchsize": "10000", **(options or {}), **kwargs})
            .load()
        )

    bounds_df = load(
        query=f"SELECT min(updated_at) AS oldest, max(updated_at) AS newest FROM {table}"
    )
    lower_bound, upper_bound = bounds_df.selectExpr(
        "CAST(oldest AS string)", "CAST(newest AS string)"
    ).first()
    if lower_bound is None:
        return load(dbtable=table)
    partition_options = {
        "lowerBound": lower_bound,
        "upperBound": upper_bound,
        "numPartitions": str(connections),
    }
    return load(dbtable=table, partitionColumn="updated_at", **partition_options)
