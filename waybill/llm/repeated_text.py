"""Removal of passages that already stand earlier in the corpus, byte for byte.

A passage is any ``LENGTH`` bytes in a row. Of a suffix array only one thing is
needed: which passages share a bucket, and which of them comes first. Buckets are
made in three steps, each on what the one before left undecided:

1. Every passage belongs to the least of its q-grams by a hash, its anchor, which
   depends on the passage's bytes alone. One sort of all anchors by q-gram and by
   the text around it shows which q-grams occur once (their passages do too) and which
   surroundings repeat whole (so do their passages).
2. Where a q-gram repeats in other surroundings, its passages are told apart by the
   longer string, the core, that they all hold: those that begin well before the q-gram hold the
   text before it, the others the text after it. So a common short line makes no large
   bucket. The text of each core's passages goes to the task that holds its bucket.
   There, buckets of short strings are refined by the buckets of later offsets,
   which doubles their depth each time.
3. A core's bucket can be larger than one task's share. Passages in buckets
   that were cut are compared once more by their checksum.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import stage_from_texts
from waybill.session import stage

LENGTH = 100

#: Passages that can share an anchor (a power of two), and the length of its q-gram.
SPREAD = 64
GRAM = LENGTH - SPREAD + 1

#: Bytes that are hashed, or refined, at once; longer texts are taken in parts.
PART = 1 << 20

#: Odd multipliers of the two independent string hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@cache
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    inverse = pow(base, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(4 * PART, b, np.uint64)]) for b in (base, inverse))


def _string_hash(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of each ``data[begin:end]`` that depends on its bytes alone."""
    up, down = _powers(base)
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])]
    return (sums[ends] - sums[begins]) * down[begins]


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The anchors of the passages of each text: text number, first passage's start,
    number of passages, bytes from there to the q-gram, hash of the q-gram, hash of the
    passages' whole stretch."""
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8)
    sizes = np.array([len(text) for text in texts])
    begins = np.cumsum(sizes) - sizes
    passages = np.maximum(sizes - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(texts)), passages)
    start = np.arange(len(owner)) + np.repeat(begins - np.cumsum(passages) + passages, passages)

    # Least hash among the q-grams of each passage; the low bits hold its place.
    words = [np.ndarray(len(data) - LENGTH, np.uint64, data, offset, (1,)) for offset in (0, 8, 16)]
    mixed = (words[0] * np.uint64(BASES[0]) ^ words[1]) * np.uint64(BASES[1]) ^ words[2]
    mixed = mixed * np.uint64(BASES[0])
    places = np.uint64(4 * PART - 1)
    least = (mixed & ~places) | np.arange(len(mixed), dtype=np.uint64)
    width = 1
    while width < SPREAD:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (least[start] & places).astype(np.int64)

    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    count = np.diff(np.r_[new, len(anchor)])
    first, anchor = start[new], anchor[new]
    gram = _string_hash(data, anchor, anchor + GRAM, BASES[0])
    ahead = anchor - first
    around = _string_hash(data, first, first + count + LENGTH - 1, BASES[1]) + ahead.astype(np.uint64)
    return owner[new], first - begins[owner[new]], count, ahead, gram.view(np.int64), around.view(np.int64)


def _text_numbers(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """For each row a number that is equal where doc_id and text_hash are."""
    ids = pa.Table.from_arrays([rows.column("doc_id")], names=["id"]).combine_chunks().column(0).chunk(0)
    ids = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    hashes = np.unique(rows.column("text_hash").to_numpy(), return_inverse=True)[1]
    return ids.astype(np.int64) << 32 | hashes


def _anchor_rows(batches):
    """Anchors of all texts, long ones in parts that share no passage."""
    for batch in batches:
        rows, parts, size = [], [], 0
        for k, text in enumerate(batch.column("text").to_pylist()):
            for begin in range(0, max(len(text) - LENGTH + 1, 0), PART):
                parts.append((k, begin, text[begin : begin + PART + LENGTH - 1]))
                size += len(parts[-1][2])
                if size > PART:
                    rows.append(parts)
                    parts, size = [], 0
        for parts in filter(None, [*rows, parts]):
            row, begin, texts = zip(*parts, strict=True)
            part, start, count, ahead, gram, around = anchors(texts)
            keys = [batch.column(name).take(pa.array(np.array(row)[part])) for name in ("doc_id", "text_hash")]
            numbers = (start + np.array(begin)[part], count, ahead, gram, around)
            yield pa.RecordBatch.from_arrays(
                [*keys, *map(pa.array, numbers)],
                names=["doc_id", "text_hash", "start", "passages", "ahead", "gram", "around"],
            )


def _compare_neighbours(batches):
    """From anchors in order of q-gram, surroundings and place: those whose surroundings
    stand earlier (``copied``), and the first of each surroundings if its q-gram has others.

    A task doesn't know its neighbours' rows, so its first and last surroundings
    always count as having others; the next step decides about them.
    """
    pending, other_before = None, True  # the first anchor of the last surroundings
    columns = ["doc_id", "text_hash", "start", "passages", "ahead", "gram", "copied"]

    def rows(table, at, copied):
        kept = table.take(pa.array(at))
        return pa.RecordBatch.from_arrays([*kept.select(columns[:-1]).columns, pa.array(copied)], names=columns)

    for batch in batches:
        if not len(batch):
            continue
        if pending is not None:
            batch = pa.Table.from_batches([pending, batch]).combine_chunks().to_batches()[0]
        gram, around, start = (batch.column(c).to_numpy() for c in ("gram", "around", "start"))
        text = _text_numbers(batch)
        new_gram = np.diff(gram) != 0
        first = np.flatnonzero(np.r_[True, new_gram | (np.diff(around) != 0)])
        run = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(gram)]))
        # Equal rows of the table give equal anchors, which don't precede each other.
        copied = (text != text[first][run]) | (start != start[first][run])
        same_gram = ~new_gram[first[1:] - 1]
        others = np.r_[other_before, same_gram] | np.r_[same_gram, False]
        open_first = first[:-1][others[:-1]]
        at = np.sort(np.r_[np.flatnonzero(copied), open_first])
        yield rows(batch, at, copied[at])
        pending, other_before = batch.slice(int(first[-1]), 1), bool(others[-1])
    if pending is not None:
        yield rows(pending, np.array([0]), np.array([False]))


def refine_buckets(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each place a bucket number, equal where the next ``length`` bytes are.

    Buckets of 8-byte strings are sorted by the bucket that lies as far behind as they
    are deep, which doubles the depth. Places alone in their bucket are final.
    """
    padded = np.r_[data, np.zeros(length + 8, np.uint8)]
    bucket = np.unique(np.ndarray(len(data) + length, np.uint64, padded, 0, (1,)), return_inverse=True)[1]
    depth, unsettled = 8, np.arange(len(data))
    while depth < length:
        sizes = np.bincount(bucket)
        unsettled = unsettled[sizes[bucket[unsettled]] > 1]
        step = min(depth, length - depth)
        keys = bucket[unsettled] << 32 | bucket[unsettled + step]
        bucket[unsettled] = np.unique(keys, return_inverse=True)[1] + len(sizes)
        bucket = np.unique(bucket, return_inverse=True)[1] if len(sizes) > 1 << 30 else bucket
        depth += step
    return bucket[: len(data)]


def _refine(batches):
    """From the texts of passages in order of core and place: the stretches of passages
    that stand earlier, and, for cores that other tasks or parts may hold too, the
    checksum of each passage that is the first here."""

    def parts():
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                held.append(batch.slice(at, 1000))
                size += held[-1].column("text").nbytes
                if size > PART:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    for part in parts():
        # A core that stands in one row has no equal passages, unless the next part holds it too.
        same = np.diff(part.column("core").to_numpy()) == 0
        part = part.filter(pa.array(np.r_[True, same] | np.r_[same, True]))
        texts = part.column("text").to_pylist()
        core, start, count = (part.column(c).to_numpy() for c in ("core", "start", "passages"))
        text = _text_numbers(part)
        data = b"".join(texts)
        sizes = np.array(list(map(len, texts)))
        row = np.repeat(np.arange(len(texts)), count)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        place = (np.cumsum(sizes) - sizes)[row] + shift
        bucket = refine_buckets(np.frombuffer(data, np.uint8))[place]
        _, first, member = np.unique(bucket, return_index=True, return_inverse=True)
        first = first[member]
        begin = start[row] + shift
        earlier = (begin != begin[first]) | (text[row] != text[row[first]])

        # Neighbouring passages that stand earlier make one stretch.
        run = np.flatnonzero(earlier)
        breaks = np.flatnonzero((np.diff(run, prepend=-2) != 1) | (np.diff(row[run], prepend=-1) != 0))
        ends = np.r_[breaks[1:], len(run)] - 1 if len(run) else breaks
        cut = np.flatnonzero(~earlier & np.isin(core[row], core[[0, -1]]))
        at = np.r_[run[breaks], cut]
        sums = [None] * len(breaks) + [hashlib.blake2b(data[p : p + LENGTH], digest_size=16).digest() for p in place[cut].tolist()]
        keys = [part.column(name).take(pa.array(row[at])).combine_chunks() for name in ("doc_id", "text_hash")]
        end = np.r_[begin[run[ends]], begin[cut]] + LENGTH
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array(begin[at]), pa.array(end), pa.array(sums, pa.binary())],
            names=["doc_id", "text_hash", "begin", "end", "passage"],
        )


def _with_lists(texts: DataFrame, rows: DataFrame, name: str, how: str) -> DataFrame:
    """``texts`` with the array ``name`` of each text's ``rows``."""
    values = [c for c in rows.columns if c not in ("doc_id", "text_hash")]
    lists = rows.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct(*values)).alias(name)
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return texts.join(lists, same, how).drop("_id", "_hash")


def _by_core(anchor: Column) -> Column:
    """An anchor's passages in two rows with the text of each: those that hold the ``SPREAD / 2``
    bytes before the q-gram, and those that hold as many after it."""
    half = SPREAD // 2
    before = F.greatest(F.lit(0), F.least(anchor.passages, anchor.ahead - half + 1))

    def part(begin: Column, length: Column | int) -> Column:
        return F.substring(F.col("text"), (begin + 1).cast("int"), F.lit(length).cast("int"))

    def row(start: Column, passages: Column, core: Column) -> Column:
        return F.struct(
            F.xxhash64(part(core, GRAM + half)).alias("core"),
            start.alias("start"),
            passages.alias("passages"),
            part(start, passages + LENGTH - 1).alias("text"),
        )

    gram = anchor.start + anchor.ahead
    return F.array(
        row(anchor.start, before, gram - half),
        row(anchor.start + before, anchor.passages - before, gram),
    )


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Where passages stand that occur earlier: doc_id, text_hash, begin, end.

    ``texts`` has doc_id, text (bytes) and text_hash. Earlier means a smaller
    doc_id (null first), then a smaller text_hash, then an earlier start.
    """
    key = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_hash long"
    order = ["gram", "around", "doc_id", "text_hash", "start"]
    compared = stage_from_texts(
        texts.mapInArrow(_anchor_rows, f"{key}, start long, passages long, ahead long, gram long, around long")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_compare_neighbours, f"{key}, start long, passages long, ahead long, gram long, copied boolean"),
        "anchors",
    )
    unclear = _with_lists(texts, compared.where("not copied").drop("copied"), "anchors", "inner")
    around = unclear.select(
        "doc_id", "text_hash", F.inline(F.filter(F.flatten(F.transform("anchors", _by_core)), lambda row: row.passages > 0))
    )
    order = ["core", "doc_id", "text_hash", "start"]
    refined = stage(
        around.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_refine, f"{key}, begin long, end long, passage binary"),
        "passages",
    )
    cut = refined.where("passage is not null")
    place = F.struct("doc_id", "text_hash", "begin")
    firsts = cut.groupBy("passage").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = cut.join(firsts, "passage").where(place > F.col("first"))
    columns = ["doc_id", "text_hash", "begin", "end"]
    copied = compared.where("copied").select(
        "doc_id", "text_hash", F.col("start").alias("begin"), (F.col("start") + F.col("passages") + LENGTH - 1).alias("end")
    )
    return copied.union(refined.where("passage is null").select(*columns)).union(again.select(*columns))


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each text without the bytes of passages that stand earlier in the corpus.

    ``documents`` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_bytes, n_removed, n_spans (removed runs) and kept (the bytes left, which may
    begin or end within a character). A null text counts as empty; texts shorter than
    a passage stay whole. Rows equal in doc_id and text are one document, and each
    gets its result. Passages never cross texts, and are compared as they stand in the
    input. Texts of any length are taken whole.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))

    def cut_out(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                kept, at, removed, runs = [], 0, 0, 0
                end = -1
                for span in sorted(spans or [], key=lambda span: (span["begin"], span["end"])):
                    if span["begin"] > end:
                        runs += 1
                        kept.append(text[at : span["begin"]])
                        removed -= span["begin"]
                        removed += span["end"]
                    elif span["end"] > end:
                        removed += span["end"] - end
                    end = at = max(end, span["end"])
                rows.append((len(text), removed, runs, b"".join([*kept, text[at:]])))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = _with_lists(texts, repeated_stretches(texts), "spans", "left").select("doc_id", "text", "spans")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut_out, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
