"""Broadcast a large array with one copy per executor instead of one per Python worker."""

from __future__ import annotations

import mmap
from functools import cached_property

import numpy as np
from pyspark import TaskContext
from pyspark.sql import SparkSession

# Marks the start of the array data. It also pads the pickle header so that the data is aligned.
_MARKER = b"ARRAY"


class BroadcastArray:
    """A one-dimensional numeric array, which must be small enough to broadcast."""

    def __init__(self, spark: SparkSession, array: np.ndarray):
        self._dtype = array.dtype
        self._length = len(array)
        self._broadcast = spark.sparkContext.broadcast(bytearray(_MARKER) + array.data)

    @cached_property
    def value(self) -> np.ndarray:
        """Return the array. Tasks memory-map the executor's broadcast file unless encrypted."""
        path = getattr(self._broadcast, "_path", None) if TaskContext.get() else None
        if path is None:
            data = self._broadcast.value
        else:
            with open(path, "rb") as file:
                data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        return np.frombuffer(
            data, self._dtype, self._length, data.find(_MARKER) + len(_MARKER)
        )
