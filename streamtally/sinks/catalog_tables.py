"""Replacing a catalog table as a whole, so that readers see the old rows or the new ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def replace_table(rows: DataFrame, table: str, folder: str) -> DataFrame:
    """Store ``rows`` in a new folder below ``folder`` and point ``table`` of the current database at it.

    The table is created if it doesn't exist. It changes only after all rows
    are written, so a failed write leaves it as it was. Its earlier files stay
    where they are, for readers that still use them and for going back.
    """
    spark = rows.sparkSession
    path = f"{folder.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    name = f"`{spark.catalog.currentDatabase()}`.`{table}`"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
