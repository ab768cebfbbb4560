"""Alignment of two tokenizers' tokens over the same texts.

Tokens of A and B are linked where their bytes overlap; where tokens of both end
at one byte, the text is cut into groups. Both tokenizers begin a token at every
single space and line break between two non-blank characters, so texts fall into stretches that
are aligned on their own, each different one of a batch once. All of them are
merged in lockstep: one vector holds the place in A and B of every stretch, each
step emits a link for each and moves on the side that ends first, and finished
stretches leave the vector.
"""

from __future__ import annotations

import hashlib
import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from waybill.llm.batches import in_parts, stage_from_texts
from waybill.llm.tokens import TextEncoder
from waybill.session import stage

#: A space at which both tokenizers begin a token.
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")

#: The most frequent links whose counts every task holds (16 bytes each); the counts of
#: all others come through a join.
HELD_LINKS = 1_000_000

#: Stretches that one process remembers.
CACHE_ENTRIES = 100_000

#: A link is stored as A's id times this plus B's id.
LINK_BASE = 1 << 20


def cut_texts(texts: pa.Array) -> tuple[list[str], list[np.ndarray]]:
    """The different stretches of the texts, and for each text their places in order.

    Texts are cut at spaces and before line breaks between non-blank characters.
    A stretch begins with its line break or, where it begins with no blank, after a
    space that isn't written. Other blanks stay inside a stretch.
    """
    parts = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
    flat = parts.flatten().dictionary_encode()
    stretches, places = flat.dictionary.to_pylist(), flat.indices.to_numpy()
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    blank_end = np.array([not s or s[-1].isspace() or s[s[0] == "\n" :][0].isspace() for s in stretches], bool)[places]
    cut_wrongly = np.unique(np.searchsorted(ends, np.flatnonzero(blank_end), "right"))
    places = np.split(places, ends[:-1])
    known = {stretch: k for k, stretch in enumerate(stretches)} if len(cut_wrongly) else stretches
    for at in cut_wrongly:
        again = SAFE_SPACE.split(texts[int(at)].as_py())
        again = [stretch if stretch and not stretch[0].isspace() else " " + stretch for stretch in again]
        places[at] = np.array([known.setdefault(stretch, len(known)) for stretch in again])
    return list(known), places


def merge_in_lockstep(ends: tuple[np.ndarray, np.ndarray], firsts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Links between the tokens of many stretches: columns stretch, A's place, B's
    place, and whether both tokens end together; in the order of the text.

    ``ends`` holds for A and for B the byte at which each token ends within its
    stretch, ``firsts`` the place of each stretch's first token and, last, the number of tokens.
    """
    (end_a, end_b), (first_a, first_b) = ends, firsts
    stretch = np.flatnonzero(np.diff(first_a))
    a, b, last_a = first_a[stretch], first_b[stretch], first_a[stretch + 1]
    links = [np.empty((4, 0), np.int64)]
    while len(stretch):
        here_a, here_b = end_a[a], end_b[b]
        links.append(np.stack([stretch, a, b, here_a == here_b]))
        a, b = a + (here_a <= here_b), b + (here_b <= here_a)
        going = a < last_a
        if not going.all():
            stretch, a, b, last_a = stretch[going], a[going], b[going], last_a[going]
    links = np.concatenate(links, axis=1)
    return links[:, np.argsort(links[0], kind="stable")]


class Aligner:
    """Aligns texts by A, the JSON text of a byte-level BPE tokenizer, and B, the
    bytes of a SentencePiece model that marks a space before each word."""

    def __init__(self, a_json: str, b_model: bytes):
        self._a = TextEncoder(a_json)
        self._b = SentencePieceProcessor(model_proto=b_model)
        pieces = [self._b.id_to_piece(k) for k in range(self._b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("a piece of the model spans two words, so texts can't be cut at spaces")
        as_byte = re.compile(r"<0x([0-9A-F]{2})>")
        self._b_bytes = [
            bytes.fromhex(code[1]) if (code := as_byte.fullmatch(piece)) else piece.replace("▁", " ").encode()
            for piece in pieces
        ]
        tokens = json.loads(a_json)
        known = tokens["model"]["vocab"] | {token["content"]: token["id"] for token in tokens.get("added_tokens") or []}
        self._a_lengths = np.zeros(max(known.values()) + 1, np.int64)
        self._a_lengths[list(known.values())] = list(map(len, known))  # one symbol for each byte
        self._b_lengths = np.array(list(map(len, self._b_bytes)), np.int64)
        self._records: dict[str, tuple] = {}
        self._older: dict[str, tuple] = {}

    def _encode(self, stretches: list[str]) -> tuple[list[bytes], list[list[int]]]:
        """A's ids as bytes and B's ids of each stretch; none where one changes the text."""
        written = [stretch if stretch[:1].isspace() else " " + stretch for stretch in stretches]
        ids_a = list(map(self._a.encode_run, written))
        # B puts a space before each text, which a stretch after a line break doesn't have.
        ids_b = self._b.encode([text.removeprefix(" ") for text in written], num_threads=1)
        ids_b = [ids if text[0] == " " else ids[1:] for text, ids in zip(written, ids_b, strict=True)]
        if b"".join(map(self._b_bytes.__getitem__, chain.from_iterable(ids_b))) != "".join(written).encode():
            for k, text in enumerate(written):
                if b"".join(map(self._b_bytes.__getitem__, ids_b[k])) != text.encode():
                    ids_a[k], ids_b[k] = b"", []
        return ids_a, ids_b

    def _align(self, stretches: list[str]) -> None:
        """Remember for each stretch: its links as bytes, its groups as text, and its numbers
        of A tokens, B tokens, groups and links; no tokens where a tokenizer changes the text."""
        ids_a, ids_b = self._encode(stretches)
        tokens_a = np.frombuffer(b"".join(ids_a), np.uint32).astype(np.int64)
        tokens_b = np.fromiter(chain.from_iterable(ids_b), np.int64)
        count_a, count_b = np.array(list(map(len, ids_a))) // 4, np.array(list(map(len, ids_b)))
        ends, firsts, flat = [], [], (tokens_a, tokens_b)
        for tokens, counts, lengths in ((tokens_a, count_a, self._a_lengths), (tokens_b, count_b, self._b_lengths)):
            first = np.concatenate([[0], np.cumsum(counts)])
            end = np.concatenate([[0], np.cumsum(lengths[tokens])])
            ends.append(end[1:] - np.repeat(end[first[:-1]], counts))
            firsts.append(first)
        stretch, a, b, cut = merge_in_lockstep(tuple(ends), tuple(firsts))
        links = (flat[0][a] * LINK_BASE + flat[1][b]).astype("<i8")

        # Groups as text: the tokens of a group in order, A's before B's, with what follows each.
        group = np.cumsum(cut) - cut
        new_a, new_b = (np.diff(places, prepend=-1) > 0 for places in (a, b))
        groups = np.concatenate([group[new_a], group[new_b]])
        side = np.repeat([0, 1], [new_a.sum(), new_b.sum()])
        order = np.lexsort((side, groups))
        groups, side, ids = groups[order], side[order], np.concatenate([flat[0][a[new_a]], flat[1][b[new_b]]])[order]
        owner = np.concatenate([stretch[new_a], stretch[new_b]])[order]
        after = np.where(np.diff(owner, append=-1) != 0, 3, np.where(np.diff(groups, append=-1) != 0, 2, np.diff(side, append=0)))
        texts = iter("".join([f"{k}{',|;/'[s]}" for k, s in zip(ids.tolist(), after.tolist(), strict=True)]).split("/"))

        n = len(stretches)
        n_links, n_groups = np.bincount(stretch, minlength=n), np.bincount(stretch, cut, n).astype(int)
        upto = [0, *(np.cumsum(n_links) * 8).tolist()]
        links = links.tobytes()
        numbers = np.stack([count_a, count_b, n_groups, n_links], axis=1).tolist()
        for key, count, begin, end in zip(stretches, numbers, upto[:-1], upto[1:], strict=True):
            self._records[key] = (links[begin:end], next(texts) if end > begin else "", *count)

    def align(self, texts: pa.Array) -> list[tuple[tuple[int, ...], bytes, str]]:
        """For each text: numbers of A tokens, B tokens, groups and links; the links as
        64-bit integers; the groups as ``a1,a2|b1;a3|b2,b3``."""
        texts = texts.fill_null("")
        stretches, places = cut_texts(texts)
        if len(self._records) > CACHE_ENTRIES:  # start anew, but take back what is asked for again
            self._records, self._older = {}, self._records
        new = []
        for stretch in stretches:
            if stretch not in self._records:
                if stretch in self._older:
                    self._records[stretch] = self._older[stretch]
                else:
                    new.append(stretch)
        if new:
            self._align(new)
        links, groups, *numbers = zip(*map(self._records.__getitem__, stretches), strict=True)
        numbers = np.array(numbers).T
        results = []
        for filled, place in zip(pc.not_equal(texts, "").to_pylist(), places, strict=True):
            counts = numbers[place]
            if filled and counts[:, 0].all():
                at = place.tolist()
                total = tuple(counts.sum(axis=0).tolist())
                results.append((total, b"".join([links[k] for k in at]), ";".join([groups[k] for k in at])))
            else:
                results.append(((0, 0, 0, 0), b"", ""))
        return results


_ALIGNERS: dict[int, Aligner] = {}


def shared_aligner(a_json: str, b_model: bytes) -> Aligner:
    """One aligner per Python process, so that later tasks find the stretches known."""
    key = hash((a_json, b_model))
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(a_json, b_model)
    return _ALIGNERS[key]


def align_tokens(documents: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """Align the tokens of every text: doc_id, n_a, n_b, n_groups, n_links,
    groups_sha256 and links (A's id times ``LINK_BASE`` plus B's id).

    ``documents`` needs doc_id and text; other columns are ignored, repeated rows are
    aligned as often as they occur. A leading space is added to each text. Texts that
    are null, empty, or changed by a tokenizer have no tokens: zeros and empty values.
    A text of any length is aligned whole.
    """

    def align(batches):
        aligner = shared_aligner(a_json, b_model)
        for batch in in_parts(batches):
            found = aligner.align(batch.column("text"))
            numbers = np.array([counts for counts, _, _ in found], np.int64).reshape(-1, 4)
            links = np.frombuffer(b"".join([links for _, links, _ in found]), np.int64)
            offsets = np.concatenate([[0], np.cumsum(numbers[:, 3])])
            sums = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for _, _, groups in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *[pa.array(np.ascontiguousarray(column)) for column in numbers.T],
                    pa.array(sums, pa.string()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(links)),
                ],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        align, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>"
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: link, n, and best (n is its B id's highest)."""

    def in_batches(batches):
        for batch in batches:
            links, n = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], names=["link", "n"])

    counts = aligned.select("links").mapInArrow(in_batches, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    counts = stage_from_texts(counts, "link-counts")
    highest = counts.groupBy((F.col("link") % LINK_BASE).alias("b")).agg(F.max("n").alias("highest"))
    return counts.join(highest, F.col("link") % LINK_BASE == F.col("b")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def score_links(documents: DataFrame, a_json: str, b_model: bytes, held: int = HELD_LINKS) -> DataFrame:
    """``align_tokens`` without the links, but with n_best, the links whose pair is the
    most frequent one of its B id (ties included), and count_sum, the sum over the
    links of how often the corpus holds their pair.

    Tasks hold the counts of the ``held`` most frequent pairs; rarer links, few
    by nature, are joined with theirs.
    """
    aligned = align_tokens(documents, a_json, b_model).withColumn("row", F.monotonically_increasing_id())
    aligned = stage_from_texts(aligned, "aligned")
    counts = stage(count_links(aligned), "best-links")
    top = counts.orderBy(F.desc("n"), "link").limit(held).toArrow().sort_by("link")
    known, n, best = (top.column(name).to_numpy() for name in ("link", "n", "best"))
    table = documents.sparkSession.sparkContext.broadcast((np.append(known, -1), np.append(n, 0), np.append(best, False)))
    kept = [name for name in aligned.columns if name != "links"]

    def score(batches):
        known, n, best = table.value
        for batch in in_parts(batches):
            links = batch.column("links")
            flat, sizes = links.flatten().to_numpy(), pc.list_value_length(links).to_numpy(zero_copy_only=False)
            at = np.searchsorted(known[:-1], flat)
            at[known[at] != flat] = len(known) - 1
            rare = at == len(known) - 1
            ends = np.cumsum(sizes)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[np.concatenate([[0], ends])]) for x in (best.astype(np.int64), n)]
            rare_ends = np.concatenate([[0], np.cumsum(rare)])[np.concatenate([[0], ends])]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(name) for name in kept],
                    *map(pa.array, sums),
                    pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(flat[rare])),
                ],
                names=[*kept, "n_best", "count_sum", "rare"],
            )

    schema = ", ".join(f"{name} {aligned.schema[name].dataType.simpleString()}" for name in kept)
    scored = stage(aligned.mapInArrow(score, f"{schema}, n_best long, count_sum long, rare array<long>"), "scored-links")
    rare = (
        scored.select("row", F.explode("rare").alias("link"))
        .join(counts, "link")
        .groupBy("row")
        .agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more"))
    )
    return scored.join(rare, "row", "left").select(
        *[name for name in kept if name != "row"],
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
    )
