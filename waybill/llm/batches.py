"""Reading Arrow batches of texts with little memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from waybill.session import stage

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that a task holds the results of few texts at once.

    After each batch, memory that Arrow no longer uses goes back to the system,
    since the Python process stays for later tasks.
    """
    for batch in batches:
        yield from (batch.slice(k, rows) for k in range(0, len(batch), rows))
        pa.default_memory_pool().release_unused()


def stage_from_texts(df: DataFrame, label: str, rows: int = 1000) -> DataFrame:
    """``stage`` for a result that Python tasks make from texts.

    Executors hold each Arrow batch in several buffers at once. While the result is
    written, batches are kept to ``rows`` rows, since texts can be long; the
    session's own setting is put back afterwards.
    """
    conf = df.sparkSession.conf
    before = conf.get(_BATCH_ROWS)
    conf.set(_BATCH_ROWS, str(rows))
    try:
        return stage(df, label)
    finally:
        conf.set(_BATCH_ROWS, before)
