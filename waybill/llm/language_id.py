"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes long, holds how
often each byte followed. A byte is coded in its longest known context; where it
never followed there, an escape is coded and the next shorter context takes over,
without the bytes already ruled out. The statistics are frozen after learning, so
the exact code length of every byte in every context is a fixed number, looked up
when a text is scored. The language with the shortest code for a text is its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents of each language that the trees are learnt from, about.
DOCUMENTS_PER_LANGUAGE = 1_500

#: Longest context, in bytes.
ORDER = 3

UNKNOWN = "und"

#: Letters and bytes of non-ASCII characters stay, all else separates words.
_FOLD = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def fold(text: str) -> bytes:
    """A text's words in lower case, as bytes, after as many blanks as the order."""
    return b" " * ORDER + b" ".join(text.lower().encode("utf-8", "replace").translate(_FOLD).split()) + b" "


def has_letter(text: str, folded: bytes) -> bool:
    return folded.strip().isalpha() or any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModels:
    """Code lengths in bits by context, next byte and language.

    ``symbols`` numbers the known bytes (0: any other), ``contexts`` gives the row
    of each context of ORDER symbols, and ``bits`` has a line of languages for
    each row and symbol.
    """

    languages: list[str]
    symbols: np.ndarray
    contexts: np.ndarray
    bits: np.ndarray

    def code_lengths(self, folded: bytes) -> np.ndarray:
        """Bits that each language's tree needs for the text."""
        size = int(self.symbols.max()) + 1
        codes = self.symbols[np.frombuffer(folded, np.uint8)]
        context = np.zeros(len(codes) - ORDER, np.int64)
        for k in range(ORDER):
            context = context * size + codes[k : len(codes) - ORDER + k]
        rows = self.contexts[context] * size + codes[ORDER:]
        return self.bits[rows].sum(axis=0, dtype=np.float64)


def build_models(grams: pd.DataFrame) -> LanguageModels:
    """Build the models from ``lang``, ``gram`` (ORDER + 1 bytes as an integer) and ``n``."""
    languages = sorted(grams["lang"].unique())
    raw = np.stack([grams["gram"].to_numpy() >> (8 * k) & 255 for k in range(ORDER, -1, -1)], axis=1)
    known = np.unique(raw)
    symbols = np.zeros(256, np.int64)
    symbols[known] = np.arange(1, len(known) + 1)
    size = len(known) + 1
    coded, n = symbols[raw], grams["n"].to_numpy(np.float64)
    lang = grams["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()

    chance = np.full((1, len(languages), size), 1 / size)  # below all contexts: any symbol alike
    rows = np.zeros(1, np.int64)
    for order in range(ORDER + 1):
        keys = np.zeros(len(coded), np.int64)
        for k in range(ORDER - order, ORDER):
            keys = keys * size + coded[:, k]
        seen, place = np.unique(keys, return_inverse=True)
        counts = np.zeros((len(seen), len(languages), size))
        np.add.at(counts, (place, lang, coded[:, ORDER]), n)
        # A context continues the one without its first byte.
        shorter = chance[rows[seen % size ** max(order - 1, 0)]]
        met = counts > 0
        total, kinds = counts.sum(axis=2, keepdims=True), met.sum(axis=2, keepdims=True)
        left = np.where(met, 0, shorter)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        share = left / np.maximum(left.sum(axis=2, keepdims=True), 1e-12)
        found = np.where(met, counts / np.maximum(total + kinds, 1), escape * share)
        # Contexts never met keep the row of their shorter context.
        longer = rows[np.arange(size**order) % size ** max(order - 1, 0)]
        longer[seen] = len(chance) + np.arange(len(seen))
        chance, rows = np.concatenate([chance, found]), longer
    bits = -np.log2(np.maximum(chance, 1e-9)).transpose(0, 2, 1).reshape(-1, len(languages))
    return LanguageModels(languages, symbols, rows.astype(np.int32), np.ascontiguousarray(bits, np.float32))


def learn_languages(documents: DataFrame, usable: Column, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModels | None:
    """Learn from text and ``lang`` of ``documents`` where ``usable`` holds.

    A hash of the text chooses about ``per_language`` documents of each language,
    so what reaches the driver (counts of four-byte sequences in them) is bounded.
    Returns None where no document has both a text and a language.
    """
    known = documents.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    total = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("lang")]
    chosen = known.where(F.pmod(F.xxhash64("text"), total) < per_language)

    def count(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                raw = np.frombuffer(b"".join(map(fold, texts)), np.uint8).astype(np.int64)
                grams = sum(raw[k : len(raw) - ORDER + k] << 8 * (ORDER - k) for k in range(ORDER + 1))
                gram, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram), pa.array(n)], names=["lang", "gram", "n"])

    grams = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = grams.toPandas()
    return build_models(rows) if len(rows) else None


def identify_language(documents: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``documents`` with ``language``: a struct of lang_pred, score and known.

    ``lang_pred`` is the language whose tree codes the whole text in the fewest
    bits (ties: the first by name), ``score`` its posterior chance among the
    learnt languages. A null text or one without a letter is ``und`` with score 0.
    ``known`` is false for those and where even the best tree needs more bits
    than coding every byte alike: the text is in no learnt language.
    """

    def name(text: str | None) -> tuple[str, float, bool]:
        folded = fold(text or "")
        if models is None or not text or not has_letter(text, folded):
            return UNKNOWN, 0.0, False
        bits = models.code_lengths(folded)
        best = int(bits.argmin())
        alike = (len(folded) - ORDER) * np.log2(models.symbols.max() + 1)
        chance = 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()
        return models.languages[best], float(chance), bool(bits[best] <= alike)

    @F.pandas_udf("lang_pred string, score double, known boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([name(t) for t in texts], columns=["lang_pred", "score", "known"])

    return documents.withColumn("language", identify("text"))
