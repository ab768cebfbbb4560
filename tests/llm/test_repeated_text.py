"""Removal of repeated passages against a plain search, on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from waybill.llm import repeated_text
from waybill.llm.repeated_text import LENGTH, refine_buckets, without_repeats


def plain_removal(rows):
    """For each doc_id: bytes, bytes removed, runs and bytes left."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - LENGTH + 1):
            passage = data[start : start + LENGTH]
            if passage in seen:
                gone[start : start + LENGTH] = b"\1" * LENGTH
            seen.add(passage)
        runs = sum(gone[k] > (gone[k - 1] if k else 0) for k in range(len(data)))
        results[doc_id] = (len(data), sum(gone), runs, bytes(b for b, cut in zip(data, gone, strict=True) if not cut))
    return results


def made_up_rows():
    """Edited copies, a line shorter than a passage in most texts, and a longer one in many."""
    random.seed(3)
    words = ["".join(random.choices("abcdeé", k=random.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(random.choices(words, k=random.randint(5, 200))) for _ in range(60)]
    short, long = (" ".join(random.choices(words, k=60))[:size] for size in (95, 130))
    rows = [(None, texts[0]), (1, None), (2, ""), (3, "a" * 99), (4, "a" * 1000), (5, "a" * 100), (6, "ab" * 300), (7, texts[0])]
    for k in range(8, 200):
        text = random.choice(texts).split(" ")
        for _ in range(random.randint(0, 6)):
            text[random.randrange(len(text))] = random.choice(words)
        text = " ".join(text)
        rows.append((k, text[:50] + short * (k % 2) + text[50:150] + long * (k % 3 > 0) + text[150:]))
    return rows


@pytest.mark.parametrize("copies", [1, 2])  # equal rows are one document
def test_removed_bytes_equal_a_plain_search(spark, copies):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows * copies], "doc_id long, text string, start int, gram string")
    got = {row[0]: (row[1], row[2], row[3], bytes(row[4])) for row in without_repeats(documents.repartition(5)).collect()}
    assert got == plain_removal(rows)


def test_a_text_longer_than_one_part(spark):
    random.seed(1)
    text = "".join(random.choices("abcdefgh ", k=repeated_text.PART + 5000))
    documents = spark.createDataFrame([(1, text), (2, "x" + text[-6000:])], "doc_id long, text string")
    got = {row.doc_id: (row.n_removed, bytes(row.kept)) for row in without_repeats(documents).collect()}
    assert got == {1: (0, text.encode()), 2: (6000, b"x")}


def test_an_empty_table_has_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_buckets_are_equal_where_the_strings_are():
    data = np.random.default_rng(0).integers(97, 99, 5000).astype(np.uint8)
    data[3000:3300] = data[100:400]
    bucket = refine_buckets(data, 20)
    strings = [data[k : k + 20].tobytes() for k in range(len(data) - 20)]
    assert len(set(zip(bucket.tolist(), strings, strict=False))) == len(set(strings)) == len(set(bucket[: len(strings)].tolist()))


def test_buckets_cut_between_parts_give_checksums(monkeypatch):
    """The first passages of a q-gram that reaches over a part's end are left to the last comparison."""
    monkeypatch.setattr(repeated_text, "PART", 500)
    text = bytes(range(97, 122)) * 5
    rows = pa.RecordBatch.from_pydict(
        {"doc_id": list(range(2000)), "text_hash": [1] * 2000, "core": [7] * 2000, "start": [0] * 2000, "passages": [1] * 2000, "text": [text[:100]] * 2000}
    )
    found = pa.Table.from_batches(repeated_text._refine(iter([rows])))
    firsts = [row for row in found.to_pylist() if row["passage"]]
    assert [row["doc_id"] for row in firsts] == [0, 1000] and len({row["passage"] for row in firsts}) == 1
    assert found.num_rows == 2000


def test_a_common_short_line_leaves_few_passages_to_compare(spark, monkeypatch):
    """Every text of the table holds the line between words of its own, so no passage repeats."""
    random.seed(5)
    line = "all orders placed before noon leave our store today"
    texts = ["".join(random.choices("abcdefgh ", k=150)) for _ in range(400)]
    documents = spark.createDataFrame([(k, text[:75] + line + text[75:]) for k, text in enumerate(texts)], "doc_id long, text string")
    stored, write = {}, repeated_text.stage
    monkeypatch.setattr(repeated_text, "stage", lambda df, label: stored.setdefault(label, write(df, label)))
    assert without_repeats(documents).where("n_removed > 0").isEmpty()
    assert stored["passages"].count() < 2000
