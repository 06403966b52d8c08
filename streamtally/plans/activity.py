"""Jobs over the activity stream: keying lines and dropping blocked handles.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Repeated input
rows stay repeated: a re-sent line is a line the stream carried twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import activity as ops
from streamtally.sources.tables import read_table


def key_lines_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that has a second comma-separated field, keyed by it."""
    return ops.keyed_lines(read_table(spark, data_dir, "keyed_lines"))


def keyless_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be keyed, with the reason, for the rejects table."""
    return ops.unkeyed_lines(read_table(spark, data_dir, "keyed_lines"))


def blocklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed lines whose key is not on the blocklist, each line unchanged."""
    keyed = ops.keyed_lines(read_table(spark, data_dir, "keyed_lines"))
    return ops.drop_blocked(keyed, read_table(spark, data_dir, "blocklist")).select("line_id", "value")


# Lines with their key: the second field after trailing empty fields are dropped.
_KEYED_SQL = """keyed AS (
  SELECT line_id, value, string_split(regexp_replace(value, ',+$', ''), ',')[2] AS key
  FROM keyed_lines
)"""

KEY_LINES_BY_FIELD_SQL = f"WITH {_KEYED_SQL} SELECT line_id, key, value FROM keyed WHERE key IS NOT NULL"

BLOCKLIST_FILTER_SQL = f"""WITH {_KEYED_SQL}
SELECT line_id, value FROM keyed k
WHERE key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.key = k.key)"""

KEYLESS_LINES_SQL = f"""WITH {_KEYED_SQL}
SELECT line_id, value, 'no second field' AS reason FROM keyed WHERE key IS NULL"""
