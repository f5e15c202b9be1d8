"""Partition sizing for a run of a given input size."""

from __future__ import annotations

from ledgerloom.session import SHUFFLE_PARTITION_BYTES, TARGET_PARTITION_BYTES, bound_partitions, scale_conf


def test_small_input_keeps_every_core_busy():
    conf = scale_conf(10 * 1024 * 1024, cores=8)
    assert conf["spark.sql.shuffle.partitions"] == "16"


def test_large_input_gets_partitions_of_the_target_size():
    hundred_tb = 100 * 1024**4
    conf = scale_conf(hundred_tb, cores=8000)
    partitions = int(conf["spark.sql.shuffle.partitions"])
    assert partitions * TARGET_PARTITION_BYTES >= hundred_tb
    assert partitions == hundred_tb // TARGET_PARTITION_BYTES
    assert conf["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)


def test_merged_partitions_are_small_unless_the_session_has_a_size(spark):
    session, key = spark.newSession(), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    bound_partitions(session)
    assert session.conf.get(key) == str(SHUFFLE_PARTITION_BYTES)
    session.conf.set(key, "32m")
    bound_partitions(session)
    assert session.conf.get(key) == "32m"


def test_shuffles_over_large_tables_start_with_more_partitions(spark):
    session, key = spark.newSession(), "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    bound_partitions(session, 1024**2)
    assert session.conf.get(key, None) is None
    bound_partitions(session, 10 * 1024**3)
    assert int(session.conf.get(key)) * SHUFFLE_PARTITION_BYTES >= 2 * 10 * 1024**3
    most = session.conf.get(key)
    bound_partitions(session, 1024**2)
    assert session.conf.get(key) == most
