"""Writing to relational tables over JDBC: staged rows, then set-based statements.

Rows are written in parallel by the executors to a staging table that this
module creates under a fresh name; one transaction on the database then
applies them with a single statement, and the staging table is dropped
afterwards. Nothing else is ever dropped. A database error fails the batch,
so Spark replays it; every statement here is safe to repeat.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(name: str, dialect: str = "standard") -> str:
    """A column name as Spark writes it when it creates a table: exact, never folded to another case."""
    mark = "`" if dialect == "mysql" else '"'
    return mark + name.replace(mark, mark * 2) + mark


def _columns(names: list[str], dialect: str, table: str = "") -> str:
    return ", ".join(table + quoted(name, dialect) for name in names)


def _match(target: str, keys: list[str], dialect: str) -> str:
    return " AND ".join(f"s.{quoted(k, dialect)} = {target}.{quoted(k, dialect)}" for k in keys)


def merge_statement(target: str, staging: str, keys: list[str], values: list[str], dialect: str = "standard") -> str:
    """Update rows of ``target`` whose keys are staged, insert the rest (values replaced).

    ``dialect`` is ``standard`` for SQL ``MERGE`` or ``mysql`` for
    ``INSERT ... ON DUPLICATE KEY UPDATE`` (which needs a unique key on
    ``keys``). Here and below, columns are named exactly as the table has them.
    """
    names = _columns(keys + values, dialect)
    if dialect == "mysql":
        updates = ", ".join(f"{quoted(v, dialect)} = VALUES({quoted(v, dialect)})" for v in values)
        return f"INSERT INTO {target} ({names}) SELECT {names} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    sets = ", ".join(f"{quoted(v)} = s.{quoted(v)}" for v in values)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {_match('t', keys, dialect)} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({_columns(keys + values, dialect, 's.')})"
    )


def update_existing_statement(target: str, staging: str, keys: list[str], values: list[str], dialect: str = "standard") -> str:
    """Set ``values`` of every ``target`` row whose keys are staged; insert nothing.

    A key stored twice has both rows updated.
    """
    match = _match(target, keys, dialect)
    sets = ", ".join(
        f"{quoted(v, dialect)} = (SELECT s.{quoted(v, dialect)} FROM {staging} s WHERE {match})" for v in values
    )
    return f"UPDATE {target} SET {sets} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})"


def insert_statement(target: str, staging: str, columns: list[str], dialect: str = "standard") -> str:
    """Insert every staged row into ``target``."""
    names = _columns(columns, dialect)
    return f"INSERT INTO {target} ({names}) SELECT {names} FROM {staging}"


def delete_matching_statement(target: str, staging: str, keys: list[str], dialect: str = "standard") -> str:
    """Delete every ``target`` row whose keys are staged."""
    return f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {_match(target, keys, dialect)})"


def replace_batch_statements(
    target: str, staging: str, columns: list[str], query_id: str, batch_id: int, dialect: str = "standard"
) -> list[str]:
    """Clear a batch's rows from ``target``, then insert its staged rows."""
    safe_query = query_id.replace("'", "''")
    query, batch = quoted("query_id", dialect), quoted("batch_id", dialect)
    return [
        f"DELETE FROM {target} WHERE {query} = '{safe_query}' AND {batch} = {int(batch_id)}",
        insert_statement(target, staging, columns, dialect),
    ]


def run_in_transaction(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run ``statements`` in one transaction on the driver's JDBC connection.

    Everything commits or nothing does; an error rolls back and is raised.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        if key not in ("driver", "batchsize", "createTableColumnTypes"):
            props.setProperty(key, value)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        try:
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            statement.close()
    finally:
        connection.close()


def staging_name(target: str) -> str:
    """A fresh staging table name for one write to ``target``."""
    return f"{target}_stage_{uuid.uuid4().hex[:12]}"


def apply_staged(rows: DataFrame, url: str, target: str, properties: dict[str, str], statements_for) -> None:
    """Stage ``rows`` in a new table, run ``statements_for(staging)`` in one transaction, drop the stage.

    The staging table is created by this call under a fresh name and dropped
    in the end, whether or not the write and the transaction succeeded.
    """
    staging = staging_name(target)
    try:
        rows.write.jdbc(url, staging, mode="error", properties=properties)
        run_in_transaction(rows.sparkSession, url, properties, statements_for(staging))
    finally:
        run_in_transaction(rows.sparkSession, url, properties, [f"DROP TABLE IF EXISTS {staging}"])


def upsert(rows: DataFrame, url: str, target: str, keys: list[str], values: list[str],
           properties: dict[str, str], dialect: str = "standard") -> None:
    """Replace the values of stored keys and insert new keys, in one transaction."""
    apply_staged(
        rows.select(*keys, *values), url, target, properties,
        lambda staging: [merge_statement(target, staging, keys, values, dialect)],
    )


def update_existing(rows: DataFrame, url: str, target: str, keys: list[str], values: list[str],
                    properties: dict[str, str], dialect: str = "standard") -> None:
    """Set stored rows to the staged values in one transaction, inserting nothing."""
    apply_staged(
        rows.select(*keys, *values), url, target, properties,
        lambda staging: [update_existing_statement(target, staging, keys, values, dialect)],
    )


def append_batch(rows: DataFrame, url: str, target: str, query_id: str, batch_id: int,
                 properties: dict[str, str], dialect: str = "standard") -> None:
    """Append one micro-batch's rows so that a replayed batch replaces, never doubles, them."""
    tagged = rows.withColumns({"query_id": F.lit(query_id), "batch_id": F.lit(batch_id).cast("long")})
    apply_staged(
        tagged, url, target, properties,
        lambda staging: replace_batch_statements(target, staging, tagged.columns, query_id, batch_id, dialect),
    )


def bulk_change(rows: DataFrame, url: str, target: str, action: str, keys: list[str], values: list[str],
                properties: dict[str, str], dialect: str = "standard") -> None:
    """Apply one ``insert``, ``update`` or ``delete`` to all staged rows, with one commit."""
    statements = {
        "insert": lambda staging: [insert_statement(target, staging, keys + values, dialect)],
        "update": lambda staging: [update_existing_statement(target, staging, keys, values, dialect)],
        "delete": lambda staging: [delete_matching_statement(target, staging, keys, dialect)],
    }
    if action not in statements:
        raise ValueError("action must be insert, update or delete")
    columns = keys if action == "delete" else keys + values
    apply_staged(rows.select(*columns), url, target, properties, statements[action])
