"""Temporary Spark session configuration overrides for tests."""

from contextlib import contextmanager


@contextmanager
def settings(spark, **values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
