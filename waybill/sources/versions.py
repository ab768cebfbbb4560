"""Tables that change step by step, with a journal that says which files count.

A table is a set of parts, each one or more folders that are never changed. A step
writes its rows into new folders and then adds one row to the journal, which
switches all tables it changed at once. A step that stops earlier leaves
folders that nothing refers to, so it can simply run again; a step that the journal
holds is done. Only the parts that a step changes are written anew. One writer
at a time is assumed; readers keep the files they began with.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "table_part"
JOURNAL = (
    "entry long, run string, step string, "
    "changes array<struct<table_name: string, schema: string, part: string, path: string>>"
)


@dataclass(frozen=True)
class Change:
    """Rows for a table, and what they replace: the whole table (None), the named
    parts, or nothing (an empty list). ``part`` names the part of each row."""

    rows: DataFrame
    replaces: list[str] | None = None
    part: Column | None = None


class VersionedTables:
    """The tables and the journal under one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")
        self._journal = f"{self._folder}/journal"
        spark.createDataFrame([], JOURNAL).write.mode("ignore").parquet(self._journal)

    def _entries(self) -> list:
        """The journal in order: one row for each finished step."""
        return self._spark.read.schema(JOURNAL).parquet(self._journal).orderBy("entry").collect()

    def done(self, run: str, step: str) -> bool:
        """Whether ``run`` has finished ``step``."""
        return any((entry.run, entry.step) == (run, step) for entry in self._entries())

    def read(self, table: str, parts: list[str] | None = None) -> DataFrame:
        """The rows of a table's current version, or of some of its parts."""
        schema, folders = None, {}
        for entry in self._entries():
            for change in entry.changes:
                if change.table_name != table:
                    continue
                schema = change.schema
                if change.path:
                    folders.setdefault(change.part, []).append(change.path)
                elif change.part is not None:
                    folders.pop(change.part, None)
                else:
                    folders.clear()
        if schema is None:
            raise KeyError(f"no step has written the table {table}")
        paths = [path for part, held in folders.items() if parts is None or part in parts for path in held]
        if not paths:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def holds(self, table: str) -> bool:
        return any(change.table_name == table for entry in self._entries() for change in entry.changes)

    def commit(self, run: str, step: str, changes: dict[str, Change]) -> None:
        """Write the changed rows, then let them count together and mark the step as done."""
        records = []
        for table, change in changes.items():
            columns = change.rows.schema
            schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in columns)
            path = f"{self._folder}/{table}/{uuid.uuid4().hex}"
            part = F.lit("all") if change.part is None else change.part
            rows = change.rows.withColumn(PART, part)
            if change.part is not None:  # without parts the rows can be written where they are
                rows = rows.hint("rebalance", PART)
            rows.write.partitionBy(PART).parquet(path)
            written = self._spark.read.schema(f"{schema}, {PART} string").parquet(path).select(PART).distinct()
            # Without a path: the part (None for all) goes; "" names no part, so an append only tells the schema.
            gone = [None] if change.replaces is None else ["", *change.replaces]
            records += [(table, schema, name, None) for name in gone]
            records += [(table, schema, row[0], f"{path}/{PART}={row[0]}") for row in written.collect()]
        entry = (len(self._entries()), run, step, records)
        self._spark.createDataFrame([entry], JOURNAL).coalesce(1).write.mode("append").parquet(self._journal)
