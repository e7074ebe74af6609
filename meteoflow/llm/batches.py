"""Arrow batches of bounded size for operators that run Python on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_BATCH_BYTES = 32 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep batches sent to Python under ``MAX_BATCH_BYTES``, so long texts cannot fill a worker.

    A smaller limit that the session already has stays.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key, None) or 1 << 60) > MAX_BATCH_BYTES:
        spark.conf.set(key, str(MAX_BATCH_BYTES))


def utf8(text: Column | str) -> Column:
    """A text column as its bytes; a null text counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def slices(values: pa.Array, most_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The values of a binary array in order, in lists of at most ``most_bytes`` or one value."""
    part, size = [], 0
    for v in values:
        raw = v.as_py()
        if part and size + len(raw) > most_bytes:
            yield part
            part, size = [], 0
        part.append(raw)
        size += len(raw)
    if part:
        yield part
