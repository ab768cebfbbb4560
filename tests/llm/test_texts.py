"""Text operators on small rows made up for the tests."""

import os
import random
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from waybill.llm import html_text, language_id, licenses, mixing, near_text, packing, quality_rank, token_store
from waybill.llm.batches import stage_from_texts
from waybill.llm.queries import TOKENIZER_FILE, tokenizer_json
from waybill.llm.tokens import TextEncoder
from waybill.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, block string"
ODD_TEXTS = [None, "", " ", "one", "a  b\n\nc ", "<|endoftext|> it's 3½ Ω_é\t!!", "word " * 30_000, "same", "same"]


def rows_of(spark, texts, **columns):
    """Documents with the texts; extra columns clash with names that operators use."""
    rows = [
        (k, t, (columns.get("lang") or {}).get(k), (columns.get("source") or {}).get(k), None, k, "x")
        for k, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def plain_encoder():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer(plain_encoder):
    random.seed(5)
    signs = [" ", "  ", "\n", "\t", "'s", "'", "a", "é", "½", "٣", "_", ".", "!!", "中", " ", "\x85", "B", "12", "😀"]
    encoder = TextEncoder(tokenizer_json(), cache_entries=50)
    for text in [t or "" for t in ODD_TEXTS] + ["".join(random.choices(signs, k=12)) for _ in range(3000)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_encoder(text)


def test_token_table_round_trip(spark, plain_encoder):
    path = new_run_dir(spark, "test-tokens")
    token_store.write_token_table(rows_of(spark, ODD_TEXTS).repartition(3), path, tokenizer_json())
    table = token_store.read_token_table(spark, path)
    sums = {r.doc_id: r.ids_crc32 for r in token_store.with_checksum(table).collect()}
    start = 0
    for row, text in zip(table.orderBy("doc_id").collect(), ODD_TEXTS, strict=True):
        ids = [*plain_encoder(text), 0]
        assert (row.start, row.n_tokens, row.token_ids) == (start, len(ids), ids)
        assert sums[row.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing_places_every_token_once(spark, plain_encoder):
    packed = packing.pack_documents(rows_of(spark, ODD_TEXTS), tokenizer_json(), capacity=64).toPandas()
    lengths = packed.groupby("doc_id")["length"].sum()
    assert lengths.tolist() == [len(plain_encoder(t)) + 1 for t in ODD_TEXTS]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 64
    assert packed["sequence_id"].nunique() == -(-packed["length"].sum() // 64)


def test_small_batches_end_with_the_job(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    sizes = spark.range(0, 25, 1, 1).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([len(b)])], names=["n"]) for b in batches), "n long"
    )
    assert sorted(row["n"] for row in stage_from_texts(sizes, "sizes", rows=10).collect()) == [5, 10, 10]
    assert spark.conf.get(setting) == before


def test_fullest_combination_against_all_subsets():
    random.seed(3)
    for _ in range(200):
        counts = {random.randint(1, 20): random.randint(1, 3) for _ in range(4)}
        room = random.randint(0, 40)
        sums = {0}
        for length, n in counts.items():
            sums |= {s + length * k for s in sums for k in range(1, n + 1)}
        chosen = packing.fullest_combination(counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def reshared(sizes, weights, most=3):
    """Targets by resharing what full sources leave over, round by round."""
    full = set()
    while True:
        rest = sum(sizes) - sum(most * sizes[k] for k in full)
        open_weight = sum(w for k, w in enumerate(weights) if k not in full)
        targets = [most * n if k in full else rest * weights[k] / open_weight for k, n in enumerate(sizes)]
        more = {k for k, n in enumerate(sizes) if targets[k] > most * n}
        if not more:
            return targets
        full |= more


def test_mix_comes_near_its_targets(spark):
    sources = {k: (["a"] + ["b"] * 6 + ["c"] + ["d"] * 3 + [None] * 5)[k % 16] for k in range(8000)}
    texts = [None if k % 97 == 0 else "w " * (k % 13) for k in range(8000)]
    mixed = mixing.mix_sources(rows_of(spark, texts, source=sources)).toPandas()
    assert len(mixed) == 8000 and (mixed["taken"] <= 3 * mixed["size"]).all()
    by = mixed.groupby("source", dropna=False).agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"}
    )
    assert by["size"].tolist() == by["source_size"].tolist()
    assert by["target"].tolist() == pytest.approx(reshared(by["size"].tolist(), [5, 2, 1, 5, 2]))
    assert by.loc["a", "target"] == 3 * by.loc["a", "size"]
    assert ((by["taken"] - by["target"]).abs() <= 13).all()


def test_empty_tables_give_empty_results(spark):
    none = rows_of(spark, [])
    assert mixing.mix_sources(none).count() == 0
    assert packing.pack_documents(none, tokenizer_json()).count() == 0
    assert near_text.near_duplicates(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert language_id.learn_languages(none, F.lit(True)) is None


def edited(words, places):
    return " ".join("changed" if k in places else w for k, w in enumerate(words))


def test_near_duplicates_group_copies_and_leave_others(spark):
    random.seed(11)
    base = [f"w{random.randint(0, 5000)}" for _ in range(300)]
    other = [f"w{random.randint(0, 5000)}" for _ in range(300)]
    texts = [
        " ".join(base), edited(base, {50}), " ".join(base).upper() + ".", " ".join(other), None, "", "...",
        " ".join(base[:60] + other[60:]), " ".join(base[150:] + base[:150]), "too short", "Too short!",
    ]
    found = {r.doc_id: r.class_id for r in near_text.near_duplicates(rows_of(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 0 if found[8] == 0 else 8, 9: 9, 10: 9}


@pytest.mark.parametrize("block", [near_text.BLOCK, 40])
def test_edited_copies_without_their_original_form_all_classes(spark, monkeypatch, block):
    monkeypatch.setattr(near_text, "BLOCK", block)
    random.seed(7)
    base = [f"w{k}" for k in range(300)]
    texts = []
    for _ in range(300):  # each changed word has a name of its own
        places = set(random.sample(range(300), random.randint(3, 6)))
        texts.append(" ".join(f"x{random.random()}".replace(".", "") if k in places else w for k, w in enumerate(base)))
    runs = [near_text.word_runs(near_text.word_hashes(pa.array([t]))[0]) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and near_text.aligned_share(runs[a], runs[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_text.near_duplicates(rows_of(spark, texts)).orderBy("doc_id").collect()
    assert 1 < len(set(group)) < 250
    assert [r.class_id for r in found] == group


def test_only_copies_are_dropped(spark):
    rows = [(None, "one text without an id"), (5, "some text"), (5, "quite another text"), (6, "Some text!"), (5, "some text")]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text.lower().strip("!") for r in kept) == ["one text without an id", "quite another text", "some text"]


def test_near_duplicates_without_spaces_between_words(spark):
    random.seed(9)
    base = [chr(0x4E00 + random.randint(0, 3000)) for _ in range(600)]
    changed = ["変" if k in (90, 200, 350, 500) else sign for k, sign in enumerate(base)]
    other = [chr(0x4E00 + random.randint(0, 3000)) for _ in range(600)]
    found = near_text.near_duplicates(rows_of(spark, ["".join(t) for t in (base, changed, other)])).collect()
    assert {r.doc_id: r.class_id for r in found} == {0: 0, 1: 0, 2: 2}


@pytest.mark.parametrize("name, keep", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_of_any_name(spark, name, keep):
    """Names that the operators use for columns of their own, and an empty table."""
    random.seed(1)
    text = lambda: " ".join("".join(random.choices("aeinrst", k=5)) for _ in range(40)) + "."
    extra = ["language", "quality_score", "row_key", "document", "size", "taken", "target", "copy"]
    rows = [(k, text(), "xa", "a", *(f"{name} {k}" for name in extra)) for k in range(40)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in extra)
    folder = new_run_dir(spark, "test-stages")
    spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    documents = spark.createDataFrame(rows, schema)
    kept = keep(spark, documents, folder)
    assert kept.schema.simpleString() == documents.schema.simpleString()
    assert kept.count() and {tuple(r) for r in kept.collect()} <= set(rows)
    assert keep(spark, documents.limit(0), folder).count() == 0


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for k, y in enumerate(b, 1):
            before, row[k] = row[k], before + 1 if x == y else max(row[k], row[k - 1])
    return row[-1]


def test_banded_alignment_against_the_full_table():
    random.seed(2)
    for _ in range(100):
        a = [random.randint(0, 40) for _ in range(60)]
        b = [x for x in a if random.random() > 0.06]
        common = longest_common(a, b)
        share = common / (len(a) + len(b) - common)
        if share >= 0.8:
            assert near_text.aligned_share(np.array(a), np.array(b)) == pytest.approx(share)


def test_word_hashes_ignore_case_and_signs():
    hashes, ends = near_text.word_hashes(pa.array(["One, two", None, " ONE two! ", "..."]))
    assert ends.tolist() == [2, 2, 4, 4]
    assert hashes[:2].tolist() == hashes[2:].tolist()


def test_licences(spark):
    texts = [
        "Prose.\nreleased under the MIT licence\nmore", "Released under the MIT License!", None, "all rights are reserved",
        "A.\nThis work is licensed under the GNU General Public License, version 3.\nB.", "ALL RIGHTS RESERVED",
    ]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(rows_of(spark, texts)).collect()}
    assert found == {(1, "MIT"), (4, "GPL-3.0"), (5, "all-rights-reserved")}


def test_licences_within_other_text(spark):
    texts = [  # made up for the test
        "Copyright (c) 2024 Jane Doe. All rights reserved.", "Thanks for reading. Released under the MIT License.",
        "Note: this work is licensed under the GNU General Public License,\nversion 2. Ask us for more about it, or for help.",
        "The rights are reserved for all.",
    ]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(rows_of(spark, texts)).collect()}
    assert found == {(0, "all-rights-reserved"), (1, "MIT"), (2, "GPL-2.0")}


def test_each_licence_gets_its_own_name(spark):
    """Every template alone, wrapped into lines behind comment signs, and within a line of other words."""
    texts, expected = [], set()
    for license_id, template in licenses.TEMPLATES:
        wrapped = "\n".join(" * " + line for line in textwrap.wrap(template, 70))
        for text in (template, f"int main;\n\n{wrapped}\n\nint x;", f"Copyright 2024 Jane Doe. {template} Thanks to Ann."):
            expected.add((len(texts), license_id))
            texts.append(text)
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(rows_of(spark, texts)).collect()}
    assert found == expected


def test_a_longer_licence_hides_the_one_it_begins_with(spark):
    begin, clause = (t for name, t in licenses.TEMPLATES if name.startswith("BSD"))
    texts = [f"{begin}\n\n1. Keep this notice.\n\n{clause}", begin, f"{'word ' * 100_000}\n{begin}", begin]
    documents = rows_of(spark, texts)
    found = licenses.find_licenses(documents.union(documents)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (0, "BSD-3-Clause"), (1, "BSD-2-Clause"), (2, "BSD-2-Clause"), (3, "BSD-2-Clause")
    ]


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Fish &amp; chips</h1><p>Short.<p>With a "
        "<a href=x>link</a><br>and\n more words in the line.<div class=ad>Buy now</div></article>"
        "<div id=comments><p>I liked this article very much indeed.</p></div><footer>Imprint</footer><!-- open"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>")], "page_id long, html string")
    found = {r.page_id: r.main_text for r in html_text.extract_main_text(pages).collect()}
    assert found == {1: "Fish & chips\nShort.\nWith a link and more words in the line.", 2: "", 3: "", 4: ""}


def test_page_text_after_links():
    tree = html_text.grow_tree(html_text.labelled_blocks())
    menu = "<nav><a href=/>Home</a><ul><li><a href=/n>News</a><li><a href=/a>About us</a></ul></nav>"
    long = " ".join(["word"] * 60)
    article = f"<h1>Fish and chips</h1><p>{long}</p><p><a href=x>Read the first part here</a></p><p>{long} more</p><p>The end.</p>"
    expected = f"Fish and chips\n{long}\nRead the first part here\n{long} more\nThe end."
    assert html_text.main_text(f"{menu}<article>{article}</article>", tree) == expected
    assert html_text.main_text(f"{menu}<article><p>{long}</p></article>", tree) == long
    linked = "<p><a href=x>Read the first part here</a></p><p>The end.</p>"
    assert html_text.main_text(f"<article><p>{long}</p>{linked}</article>", tree).endswith("\nThe end.")
    unnamed = "<ul><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
    assert html_text.main_text(f"{unnamed}<div><p>{long}</p><p>{long}</p></div>", tree) == f"{long}\n{long}"


LONG = " ".join(["word"] * 60)


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post category-social"><p>{LONG}</p></article>',
        f'<body class="single has-sidebar"><div class="post tag-menu"><p>{LONG}</p><p>{LONG}</p></div></body>',
        f'<svg class="logo" viewBox="0 0 1 1"/><article><p>{LONG}</p></article>',
        f"<title-bar>Site</title-bar><article><p>{LONG}</p></article>",
        f"<article><p>{LONG}</p><script>a()</script ><p>{LONG}</p></article>",
        f'<article><p>{LONG}</p></article><section id="comments"><article><p>{LONG} liked</p></article></section>',
        f'<main><article><p>{LONG}</p></article><article class="comment"><p>{LONG} liked</p></article></main>',
        f'<article><p>{LONG}</p><ol class="comment-list"><li><article id=c1><p>{LONG} liked</p></article></ol></article>',
    ],
)
def test_page_text_keeps_the_article_and_no_comments(page):
    text = html_text.main_text(page, html_text.grow_tree(html_text.labelled_blocks()))
    assert set(text.replace("Site\n", "").split("\n")) == {LONG}


def test_page_text_of_odd_tables(spark):
    long_page = f"<article>{'<p>' + LONG + '</p>'}{'<p>' + LONG + '</p>'}</article>".replace("</p><p>", "</p><p>x</p>" * 5000 + "<p>")
    pages = spark.createDataFrame([(1, long_page, 7)] * 2, "page_id long, html string, main_text int")
    first, second = [r.main_text for r in html_text.extract_main_text(pages).collect()]
    assert first == second and first.count("\n") == 5001
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_quality_on_held_out_texts(spark):
    random.seed(4)
    prose = lambda: " ".join("".join(random.choices("aeinrst", k=random.randint(2, 9))) for _ in range(random.randint(1, 80))) + "."
    texts = [prose() if k % 3 else prose().upper().replace(" ", "!! ") for k in range(600)] + [None, ""]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, quality int")
    documents = rows_of(spark, texts)
    ranking = quality_rank.learn_quality(documents, labels, F.lit(True))
    scores = [r.quality_score for r in quality_rank.score_quality(documents, ranking).orderBy("doc_id").collect()]
    assert sum((scores[k] >= 0.5) == (k % 3 > 0) for k in range(300, 600)) >= 290
    assert all(0 <= s <= 1 for s in scores)
    unlearnt = quality_rank.learn_quality(documents, labels.where("quality = 1"), F.lit(True))
    assert {r.quality_score for r in quality_rank.score_quality(documents, unlearnt).collect()} == {0.5}


def test_language_on_held_out_texts(spark):
    random.seed(6)
    parts = {"xa": ["the", "ing", "and", "wh"], "xb": ["der", "sch", "ung", "ß"]}
    text = lambda lang: " ".join("".join(random.choices(parts[lang], k=3)) for _ in range(20))
    langs = {k: ("xa", "xb")[k % 2] for k in range(200)}
    texts = [text(langs[k]) for k in range(200)] + [None, "", "123 !", "漢字漢字"]
    documents = rows_of(spark, texts, lang=langs)
    models = language_id.learn_languages(documents, F.col("doc_id") < 100)
    found = language_id.identify_language(documents, models).orderBy("doc_id").select("language.*").collect()
    assert [r.lang_pred for r in found[100:200]] == [langs[k] for k in range(100, 200)]
    assert [r.lang_pred for r in found[200:203]] == ["und"] * 3 and found[203].lang_pred != "und"
    assert [r.known for r in found[199:204]] == [True, False, False, False, False]
