"""Fault injection helpers that simulate process crashes and executor loss."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from farehouse import Warehouse

LOSSES = 30


class Crash(Exception):
    pass


class CrashingWarehouse(Warehouse):
    """Warehouse that raises before or after the ``nth`` publish of staged rows to ``table``."""

    def __init__(self, warehouse: Warehouse, table: str, nth: int, after: bool = False):
        super().__init__(warehouse.spark, warehouse.root.path)
        self._doomed = table
        self._remaining = nth
        self._after = after

    def table(self, name, partition_by=()):
        table = super().table(name, partition_by)
        original_publish = table.publish

        def publish_with_crash(*loads, **options):
            self._remaining -= bool(loads)
            if self._remaining > 0 or self._after:
                original_publish(*loads, **options)
            if self._remaining <= 0:
                raise Crash(name)

        if name == self._doomed:
            table.publish = publish_with_crash
        return table


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, partitions: int
) -> Iterator[SparkSession]:
    """Yield a session while repeatedly dropping all shuffle output to simulate executor loss."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(LOSSES):
            if stop_event.wait(0.4):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield session
    finally:
        stop_event.set()
        thread.join()
