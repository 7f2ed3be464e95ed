"""Utilities for caching objects and releasing memory in reused Python workers."""

import ctypes
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import SparkSession


def cache_per_worker[Data, Built](
    spark: SparkSession, data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily computes `build(data)` and caches it per worker.

    `data` is broadcast, so the caller must limit its size. The result is cached inside the broadcast value, which a
    worker retains for as long as its tasks use it.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def release_memory() -> None:
    """Release unused memory to the OS so that a reused worker does not retain peak allocations from earlier jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
