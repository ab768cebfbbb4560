"""Near-duplicate documents by order min-hash and banded alignment.

A text is the sequence of its runs of five words, repeated runs told apart by
their occurrence. Order min-hash draws from each text, for many hash functions,
the runs with the smallest hashes and keeps them in text order: two texts share
such a sketch the more likely, the more runs they have in common in the same
order. Texts that share a sketch are candidates. All of them are compared: counting
the runs in common rules most pairs out, and aligning the runs within a band around
the diagonal decides on the others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import in_parts, stage_from_texts
from waybill.llm.components import connected_components
from waybill.session import stage

#: Words in a run, and the least share of runs in common.
RUN_WORDS = 5
SIMILARITY = 0.8

#: Sketches of a text, and runs in each. Texts at the threshold share none of 30
#: sketches of 4 runs with a chance of about 1 in 10 million.
SKETCHES = 30
SKETCH_RUNS = 4

#: Texts of up to 500 words that are compared with each other at once; longer texts count for more.
BLOCK = 1000

_WORD = r"[^\p{L}\p{N}]+"
#: Signs of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a common hash function)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts (lower case, without signs), and the place
    where each text's words end."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), _UNSPACED, r" \1 ")
    cleaned = pc.utf8_trim_whitespace(pc.replace_substring_regex(spaced, _WORD, " "))
    words = pc.split_pattern(cleaned, " ")
    flat = pc.dictionary_encode(pc.list_flatten(words))
    hashes = pd.util.hash_array(flat.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    blank = pc.equal(cleaned, "").to_numpy(zero_copy_only=False)
    counts = np.where(blank, 0, pc.list_value_length(words).to_numpy(zero_copy_only=False))
    filled = np.repeat(~blank, pc.list_value_length(words).to_numpy(zero_copy_only=False))
    return hashes[flat.indices.to_numpy()][filled] if len(hashes) else np.zeros(0, np.uint64), np.cumsum(counts)


def word_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words; a shorter text is one run, none without words."""
    if not len(words):
        return words
    width = min(RUN_WORDS, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = runs * _MIX + words[k : len(words) - width + 1 + k]
    runs = _mixed(runs)
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    repeated = ranked[1:] == ranked[:-1]
    if repeated.any():  # label the occurrences of repeated runs
        first = np.maximum.accumulate(np.where(np.concatenate([[True], ~repeated]), np.arange(len(runs)), 0))
        runs[order] = _mixed(ranked + (np.arange(len(runs)) - first).astype(np.uint64) * _MIX)
    return runs


_SEEDS = _mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * _MIX) | np.uint64(1)


def order_sketches(runs: np.ndarray) -> np.ndarray:
    """For each hash function, one number for the smallest runs in text order."""
    k = min(SKETCH_RUNS, len(runs))
    places = np.empty((SKETCHES, k), np.int64)
    slices = 1 + len(runs) * SKETCHES // (1 << 22)  # so that long texts need little memory
    for part in np.array_split(np.arange(SKETCHES), min(slices, SKETCHES)):
        hashed = runs[None, :] * _SEEDS[part, None]
        hashed ^= hashed >> np.uint64(32)
        hashed *= _MIX
        places[part] = np.argpartition(hashed, k - 1, axis=1)[:, :k]
    places.sort(axis=1)
    sketch = _SEEDS.copy()
    for column in places.T:
        sketch = _mixed(sketch * _MIX + runs[column])
    return sketch.view(np.int64)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs in common in the same order, over all different runs of both texts.

    The alignment keeps to a band around the diagonal that every alignment of
    share ``least`` or more lies in, so such shares are exact. Each row of the
    alignment is one integer whose bits are the columns.
    """
    if len(a) > len(b):
        a, b = b, a
    if not len(a) or len(a) < least * len(b):
        return 0.0
    band = int((len(a) + len(b)) * (1 - least) / (1 + least)) + 1
    places: dict[int, int] = {}
    for column, run in enumerate(a.tolist()):
        places[run] = places.get(run, 0) | 1 << column
    full = (1 << len(a)) - 1
    row = full
    for line, run in enumerate(b.tolist()):
        hits = places.get(run, 0)
        if hits and line > band:
            hits = hits >> (line - band) << (line - band)
        hits &= (1 << line + band + 1) - 1 if hits else 0
        if hits:
            taken = row & hits
            row = (row + taken | row - taken) & full
    common = len(a) - row.bit_count()
    return common / (len(a) + len(b) - common)


def _sketched(documents: DataFrame) -> DataFrame:
    """doc_id, digest of the text's words (null without any), its sketches, and its load in a block."""

    def sketch(batches):
        for batch in in_parts(batches):
            hashes, ends = word_hashes(batch.column("text"))
            texts = np.split(hashes, ends[:-1])
            digests = [hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None for words in texts]
            sketches = [order_sketches(word_runs(words)) if len(words) else None for words in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(digests, pa.binary()),
                    pa.array(sketches, pa.list_(pa.int64())),
                    pa.array([1 + len(words) // 500 for words in texts], pa.int64()),
                ],
                names=["doc_id", "digest", "sketches", "load"],
            )

    return documents.mapInArrow(sketch, "doc_id long, digest binary, sketches array<long>, load long")


def shared_runs(runs: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many runs each text of ``left`` has in common with each of ``right``, in any order."""
    flat, owner = np.concatenate(runs), np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    values, column, held = np.unique(flat, return_inverse=True, return_counts=True)
    repeated = held > 1
    column, owner = (np.cumsum(repeated) - 1)[column[repeated[column]]], owner[repeated[column]]
    common = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(repeated.sum()), 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        holds = np.zeros((len(runs), min(4096, int(repeated.sum()) - first)), np.float32)
        holds[owner[part], column[part] - first] = 1
        common += holds[left] @ holds[right].T
    return common


def block_links(runs: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that connect all texts that links between ``left`` and ``right`` connect.

    The runs in common in any order are at least those in the same order, so pairs
    with too few of them need no alignment, nor do texts that are connected already.
    """
    sizes = np.array([len(r) for r in runs], float)
    common = shared_runs(runs, left, right).astype(float)
    near = common >= similarity * (sizes[left][:, None] + sizes[right] - common) - 1e-6
    rows, columns = np.nonzero(near)
    group, links = list(range(len(runs))), []
    for a, b in zip(left[rows].tolist(), right[columns].tolist(), strict=True):
        if group[a] != group[b] and aligned_share(runs[a], runs[b], similarity) >= similarity:
            links.append((a, b))
            kept, joined = group[a], group[b]
            group = [kept if g == joined else g for g in group]
    return links


def _links(blocks: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the texts of each pair of blocks.

    ``blocks`` has the group's component and sketch, the two blocks' numbers low and
    high, and the text_id, text and own block of each text in them.
    """

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("text_id").to_numpy()
        hashes, ends = word_hashes(table.column("text").combine_chunks())
        runs = [word_runs(words) for words in np.split(hashes, ends[:-1])]
        low, high, block = (table.column(name).to_numpy() for name in ("low", "high", "block"))
        found = block_links(runs, np.flatnonzero(block == low), np.flatnonzero(block == high), similarity)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return blocks.groupBy("component", "sketch", "low", "high").applyInArrow(link, "a long, b long")


def _candidate_groups(texts: DataFrame) -> DataFrame:
    """Groups in which all texts that share a sketch meet: component, sketch, text_id and blocks.

    Texts connected by shared sketches are one group (sketch 0). Where such a group
    is large and its sketches together have fewer pairs than it has itself, each
    sketch is a group of its own. ``blocks`` is the number of blocks to compare.
    """
    sketch_rows = texts.select(F.explode("sketches").alias("sketch"), "text_id", "load")
    shared = sketch_rows.groupBy("sketch").agg(
        F.count("*").alias("n"), F.min("text_id").alias("first"), F.sum("load").alias("sketch_load")
    )
    members = stage(sketch_rows.join(shared.where("n > 1"), "sketch"), "candidates")
    components = connected_components(members.select(F.col("text_id").alias("a"), F.col("first").alias("b")).distinct())
    candidates = stage(
        members.groupBy("text_id")
        .agg(F.sum("n").alias("pairs"), F.max("load").alias("load"))
        .join(components.withColumnRenamed("node", "text_id"), "text_id"),
        "candidate-ids",
    )
    # At most one in BLOCK of the loads is a large group, so these are few.
    large = (
        candidates.groupBy("component")
        .agg(F.sum("load").alias("total"), F.count("*").alias("n"), F.sum("pairs").alias("pairs"))
        .where(F.col("total") > BLOCK)
        .select("component", F.ceil(F.col("total") / BLOCK).alias("blocks"), (F.col("n") * F.col("n") > F.col("pairs")).alias("sparse"))
    )
    placed = candidates.select("text_id", "component").join(F.broadcast(large), "component", "left")
    whole = placed.where("not coalesce(sparse, false)").select(
        "component", F.lit(0).cast("long").alias("sketch"), "text_id", F.coalesce("blocks", F.lit(1)).alias("blocks")
    )
    by_sketch = members.join(placed.where("sparse").select("text_id", "component"), "text_id").select(
        "component", "sketch", "text_id", F.ceil(F.col("sketch_load") / BLOCK).alias("blocks")
    )
    return whole.union(by_sketch)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every document.

    ``documents`` needs an integer doc_id and text. Returns doc_id, text_id (the
    smallest id of the documents with the same words), class_id (the smallest id
    of all documents connected by links) and kept (doc_id = class_id). Documents
    with the same words are one text from the start, so a large group of copies
    costs one comparison. Null texts and texts without a word are in a class of
    their own; rows with a null doc_id have a null class and aren't kept.

    All texts that share a sketch are compared, so a group of edited copies is found
    whole also without its original. Large groups are split into blocks, and each
    pair of blocks is compared on its own.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stage_from_texts(_sketched(documents), "sketches")
    texts = stage(
        sketched.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "sketches", "load")).alias("first"))
        .select("digest", F.col("first.doc_id").alias("text_id"), "first.sketches", "first.load"),
        "texts",
    )
    groups = stage(_candidate_groups(texts), "groups")
    # Most texts have no candidate: the others are picked first, so that only they are shuffled.
    candidates = stage(groups.select("text_id").distinct(), "candidate-ids")
    candidate_texts = stage(documents.withColumnRenamed("doc_id", "text_id").join(candidates, "text_id"), "candidate-texts")
    own_block = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    blocks = (
        groups.join(candidate_texts, "text_id")
        .withColumn("block", own_block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("component", "sketch", "low", "high", "block", "text_id", "text")
    )
    links = stage_from_texts(_links(blocks, similarity), "links")
    classes = connected_components(links).select(F.col("node").alias("text_id"), F.col("component").alias("class_id"))

    own_class = F.coalesce("class_id", "text_id", "doc_id")
    return (
        sketched.select("doc_id", "digest")
        .join(texts.select("digest", "text_id"), "digest", "left")
        .join(classes, "text_id", "left")
        .select("doc_id", F.coalesce("text_id", "doc_id").alias("text_id"), own_class.alias("class_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(False)))
    )
