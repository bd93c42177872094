"""Session helpers."""

import pytest
from pyspark.sql import functions as F

from ledgerline.session import MIB, cluster_conf


def test_cluster_conf_sizes_partitions_from_input():
    big = cluster_conf(100 * 1024**4, total_cores=4000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 256 * MIB
    medium = cluster_conf(100 * 1024**3, total_cores=64)
    assert int(medium["spark.sql.shuffle.partitions"]) == 400
    # Small inputs still get two waves of tasks.
    small = cluster_conf(10 * 1024**3, total_cores=64)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(small["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]) == 1024 * MIB


def test_cluster_conf_applies_to_a_session(spark):
    conf = cluster_conf(10 * 1024**3, total_cores=8)
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        assert spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().count() == 7
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_cluster_conf_rejects_bad_sizes():
    with pytest.raises(ValueError):
        cluster_conf(-1, 8)
    with pytest.raises(ValueError):
        cluster_conf(1, 0)
