"""Token alignment against the tokenizers themselves, on texts made up for the test."""

import hashlib
import os
import re
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from waybill.llm.queries import PIECE_FILE, TOKENIZER_FILE, piece_model, tokenizer_json
from waybill.llm.token_align import score_links

TEXTS = [
    None, "", " ", "  a", "one", "a  b\n\nc ", "<|endoftext|> it's 3½ Ω_é\t!! <s>", "x ▁ y", "<0x41>  中文字 ", "same here",
    "same here", "tab\tend\r\n x", "　wide　 space", "l'été d'un   naïf 😀😀", " 's it 'S", "\x1c x \x85 y", "a.\nB\n c \nd", "\nx\n",
    "unbelievable misalignment " * 3000,
]


def spans(pieces):
    ends = list(accumulate(map(len, pieces)))
    return list(zip([0, *ends[:-1]], ends, strict=True))


@pytest.fixture(scope="module")
def expected():
    """Counts, groups and links of each text, from comparing every token's bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    rows, counts = [], Counter()
    for text in TEXTS:
        full = (" " + (text or "")).encode()
        a = first.encode(full.decode(), add_special_tokens=False)
        b = second.encode(text or "")
        b_bytes = []
        for piece in map(second.id_to_piece, b):
            code = re.fullmatch("<0x(..)>", piece)
            b_bytes.append(bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode())
        if not text or b"".join(b_bytes) != full:
            rows.append(None)
            continue
        a_spans = spans([first.id_to_token(k) for k in a.ids])  # one symbol for each byte
        b_spans = spans(b_bytes)
        links, at = [], 0
        for (begin, end), k in zip(a_spans, a.ids, strict=True):
            while b_spans[at][1] <= begin:
                at += 1
            j = at
            while j < len(b) and b_spans[j][0] < end:
                links.append((k, b[j]))
                j += 1
        cuts = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
        groups, i, j = [], 0, 0
        for cut in cuts:
            sides = []
            for ids, places, k in ((a.ids, a_spans, i), (b, b_spans, j)):
                stop = k
                while stop < len(ids) and places[stop][1] <= cut:
                    stop += 1
                sides.append((stop, ",".join(map(str, ids[k:stop]))))
            (i, left), (j, right) = sides
            groups.append(f"{left}|{right}")
        counts.update(links)
        rows.append((len(a.ids), len(b), groups, links))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    return [
        row
        and (
            row[0], row[1], len(row[2]), len(row[3]), hashlib.sha256(";".join(row[2]).encode()).hexdigest(),
            sum(counts[link] == highest[link[1]] for link in row[3]), sum(counts[link] for link in row[3]),
        )
        or (0, 0, 0, 0, "", 0, 0)
        for row in rows
    ]


@pytest.mark.parametrize("held", [1000, 3])  # with 3, nearly all counts come through the join
def test_links_and_groups_equal_the_tokenizers(spark, expected, held):
    rows = [(k, text, "x", 1) for k, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, links string, row int")
    got = {row.doc_id: tuple(row)[1:] for row in score_links(documents, tokenizer_json(), piece_model(), held).collect()}
    assert [got[k] for k in range(len(TEXTS))] == expected


def test_an_empty_table_has_no_rows(spark):
    assert score_links(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json(), piece_model()).isEmpty()
