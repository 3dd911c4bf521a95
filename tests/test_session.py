"""Sizing settings scale with the input and stay within bounds."""

from edrscope.session import recommended_settings


def test_settings_scale_with_input():
    small = recommended_settings(2 * (1 << 30), cores=8)
    large = recommended_settings(100 * (1 << 40), cores=4000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert large["spark.sql.shuffle.partitions"] == "50000"
    assert recommended_settings(5000 * (1 << 30), cores=100)["spark.sql.shuffle.partitions"] == "5000"
    assert large["spark.sql.adaptive.enabled"] == "true"


def test_settings_apply_to_a_session(spark):
    settings = recommended_settings(1 << 30, cores=4)
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(256 * (1 << 20))
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
