"""Helpers for batching input and caching state in Python workers with bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywash.functions.columns import ColumnOrName, as_column
from tallywash.operators.partitions import spread

# Text processing allocates arrays many times the input size, so tasks work in slices of this size.
SLICE_BYTES = 1 << 19

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few slices, unless the session already sets a limit.

    Spark's default suits short rows. With documents, each task would hold several copies of a large
    batch in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Apply `limit_arrow_batch_size` to the session and distribute the rows across cores."""
    limit_arrow_batch_size(df.sparkSession)
    return spread(df)


def sanitize_text(text: ColumnOrName) -> Column:
    """Sanitize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def slice_by_bytes(sizes: pa.Array) -> Iterator[slice]:
    """Return slices of consecutive rows of about `SLICE_BYTES` each. Rows are never split."""
    slice_ids = np.cumsum(np.asarray(sizes), dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split `texts` using `slice_by_bytes`. The array must not contain nulls."""
    return (texts[rows] for rows in slice_by_bytes(pc.binary_length(texts)))


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: ColumnOrName, return_type: str
) -> Column:
    """Apply `function` as an Arrow UDF to slices of `sanitize_text(text)`.

    The function must return one value per text.
    """

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(function, text_slices(texts))

    return F.arrow_udf(map_slices, return_type)(sanitize_text(text))


def release_unused_memory() -> None:
    """Return freed memory to the OS after a large task, since the worker outlives the task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


class WorkerSingleton:
    """An object that is lazily built once per Python worker and reused across tasks.

    The arguments are broadcast, so they must be plain data of bounded size.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class WordCache(dict):
    """Memoizes `compute(word)` for short words, in two generations of `capacity` entries each.

    When the young generation is full it replaces the old one, so frequently used words stay cached.
    """

    LONGEST_WORD = 48

    def __init__(self, compute: Callable[[Any], Any], capacity: int):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._old = {}

    def __missing__(self, word):
        value = self._old.pop(word, None)
        if value is None:
            value = self._compute(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self._capacity:
                self._old = dict(self)
                self.clear()
            self[word] = value
        return value
