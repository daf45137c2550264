"""A ``Sieve`` key filter is cheap to build and has no false negatives and few false positives."""

from tests.support import get_shuffle_metrics
from tillwright.sources import sieve
from tillwright.sources.scratch import materialize


def test_filter_build_shuffles_fewer_bytes_than_raw_keys(spark, monkeypatch):
    shuffle_bytes = []

    def materialize_spy(df):
        shuffle_bytes.extend(get_shuffle_metrics(df, "shuffleBytesWritten"))
        return materialize(df)

    monkeypatch.setattr(sieve, "materialize", materialize_spy)
    keys_df = spark.range(0, 50_000, 1, 8)
    key_filter = sieve.Sieve.of(keys_df, 50_000)
    assert key_filter.caught(keys_df).count() == 50_000
    assert key_filter.caught(spark.range(50_000, 100_000)).count() < 1000
    assert sum(shuffle_bytes) < 6 * 50_000
