"""Tests for Spark session configuration and concurrent actions."""

import pytest

from navforge.session import low_resource_settings, get_session, run_concurrently


def test_explicit_config_overrides_session_defaults(spark, configure):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    configure({conf_key: "77m"})
    assert get_session().conf.get(conf_key) == "77m"
    spark.conf.unset(conf_key)
    assert get_session().conf.get(conf_key) == "1m"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_low_resource_settings_only_lower_partition_sizes_and_restore_config_on_failure(
    spark,
):
    session = spark.newSession()
    scan_size_key = "spark.sql.files.maxPartitionBytes"
    shuffle_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(scan_size_key, "1GB")
    session.conf.set(shuffle_size_key, "2k")
    original_conf = session.conf.getAll
    with pytest.raises(ValueError, match="stopped"), low_resource_settings(session):
        assert (
            session.conf.get(scan_size_key),
            session.conf.get(shuffle_size_key),
        ) == (str(16 * 2**20), "2048")
        raise ValueError("stopped")
    assert session.conf.getAll == original_conf
