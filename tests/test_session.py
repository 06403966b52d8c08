"""Session helpers."""

from __future__ import annotations

from streamtally.session import checkpoint_root, shared_folder, shuffle_partitions_for


def test_shuffle_partitions_grow_with_input():
    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(100 * 10**12) == 111_759
    assert shuffle_partitions_for(10**9) < shuffle_partitions_for(10**12)


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_shared_folder_is_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_folder(spark) == root.rstrip("/")
