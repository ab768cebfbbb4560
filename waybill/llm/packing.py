"""Packing documents into training sequences of a fixed length with little padding.

Documents are cut into pieces no longer than a sequence, and pieces are joined
by minimum bin slack: take the longest piece left, then find by subset sums over
the lengths left the combination that fills the rest best, and remove it. Pieces
of one length are interchangeable, so the search runs on the counts by length: a
combination is taken as often as the counts allow at once. Its cost depends on
the sequence length alone, never on the number of documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.batches import in_parts, stage_from_texts
from waybill.llm.tokens import END_ID, shared_encoder

SEQUENCE_LENGTH = 2048


def cut_documents(documents: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and the end id (a null or empty text has only
    the end id). Longer documents than ``capacity`` are cut into pieces of that
    length, of which the first may be shorter. ``shard`` and ``rank`` number the
    pieces of each length within a task.
    """

    def cut(batches):
        encoder, end = shared_encoder(tokenizer_json), END_ID.to_bytes(4, "little")
        shard, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in in_parts(batches):
            rows = []
            for at, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    rows.append((at, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), seen[b - a]))
                    seen[b - a] += 1
            table = np.array(rows, np.int64).reshape(-1, 6)
            columns = [pa.array(np.ascontiguousarray(c)) for c in table.T]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(columns[0]), *columns[1:], pa.array(np.full(len(rows), shard))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "rank", "shard"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece long, start long, length long, ids_crc32 long, rank long, shard long"
    )


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how many of each, whose sum is the largest up to ``room``.

    Subset sums are bits of one integer: bit s is set when some choice sums to s.
    """
    sums, full, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, several = min(counts[length], room // length), 1
        while left > 0 and not sums >> room & 1:
            several = min(several, left)
            steps.append((length, several, sums))
            sums |= sums << (length * several) & full
            left, several = left - several, 2 * several
        if sums >> room & 1:
            break
    at, chosen = sums.bit_length() - 1, {}
    for length, several, before in reversed(steps):
        if not before >> at & 1:
            at -= length * several
            chosen[length] = chosen.get(length, 0) + several
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences from pieces counted by length: (sequences, pieces of
    each length in one of them), the longest pieces first."""
    left, plan = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fullest_combination({k: n for k, n in rest.items() if n}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        plan.append((times, chosen))
        left = {k: n for k in left if (n := left[k] - times * chosen.get(k, 0))}
    return plan


def _intervals(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For stretches of the pieces of each length: length, first rank, pieces in
    a sequence, first sequence, offset there; sorted by length and rank."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, chosen in plan:
        offset = 0
        for length in sorted(chosen, reverse=True):
            rows.append((length, used.get(length, 0), chosen[length], sequence, offset))
            used[length] = used.get(length, 0) + times * chosen[length]
            offset += length * chosen[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    ``documents`` needs ``doc_id`` and ``text``; repeated rows are packed as often
    as they occur. Only counts by length (at most ``capacity`` numbers) and the
    plan made from them pass through the driver.
    """
    pieces = stage_from_texts(cut_documents(documents, tokenizer_json, capacity), "pieces")
    by_shard = pieces.groupBy("length", "shard").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in by_shard.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = _intervals(plan_sequences(counts, capacity))

    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_shard.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def place(batches):
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, start, several, sequence, offset = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            turn = rank - start
            places = [pa.array(sequence + turn // several), pa.array(offset + turn % several * length)]
            kept = [batch.column(c) for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*kept, *places], names=[*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (
        pieces.join(firsts, ["length", "shard"])
        .select(*names, (F.col("first") + F.col("rank")).alias("rank"))
        .mapInArrow(
            place,
            f"doc_id {id_type}, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )
