"""Relational tables read over JDBC, in parallel ranges with pushed filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan ``table``; with a numeric ``partition_column``, as ``num_partitions`` parallel ranges.

    Filters applied to the result are pushed into each range's query, so a
    ``wordcount >= n`` condition runs in the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_jdbc_by_predicates(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: list[str],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Scan ``table`` as one partition per ``WHERE`` clause in ``predicates``.

    For tables whose numeric columns are skewed, even ranges give uneven
    partitions; clauses that split on a hash of the key (in the database's own
    syntax) keep them even. The clauses must cover every row exactly once.
    """
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})


def hash_bucket_predicates(column: str, buckets: int, hash_function: str = "ABS(MOD({column}, {buckets}))") -> list[str]:
    """``buckets`` clauses that split rows by a hash of ``column``, one per bucket; NULL goes to the first.

    ``hash_function`` is written in the database's syntax with ``{column}`` and
    ``{buckets}`` placeholders and must give 0 to ``buckets - 1``.
    """
    expression = hash_function.format(column=column, buckets=buckets)
    return [f"{expression} = {b}" + (f" OR {column} IS NULL" if b == 0 else "") for b in range(buckets)]
