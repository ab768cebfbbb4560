"""Finding licence texts and notices in documents.

Each passage of a document (a line, or the lines between two blank ones) is
compared with every licence template by the Dice coefficient of their word pairs:
twice the pairs in common over the pairs of both. A passage can't reach the
threshold with a template of a much different length, so those aren't compared.
Notices can also share a line with other words: wherever a text has a telling word
of a template, the words that would be the template's are compared with it too.
Everything is built-in column functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Least Dice coefficient of a match.
SIMILARITY = 0.8

#: Licence notices and short licence texts by identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "LGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    (
        "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    (
        "CC-BY-NC-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
        "License.",
    ),
    ("all-rights-reserved", "All rights reserved."),
]

#: Licences whose text begins with that of a shorter one, which isn't reported beside them.
LONGER_TEXTS = {"BSD-2-Clause": "BSD-3-Clause"}


def normalized_words(text: Column) -> Column:
    """The text's words in lower case; signs separate words."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def word_pairs(words: Column) -> Column:
    """The different pairs of neighbouring words."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(pairs, lambda pair: pair.isNotNull()))


def passages(text: Column) -> Column:
    """A text's lines, and its paragraphs of several lines."""
    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda part: F.trim(part).contains("\n"))
    return F.concat(F.split(text, "\n"), paragraphs)


def template_words(template: str) -> list[str]:
    """The template's words in lower case."""
    return [word for word in re.split(r"[\W_]+", template.lower()) if word]


def telling_words(templates: list[tuple[str, str]], similarity: float) -> list[str]:
    """Words of which every matching passage holds at least one.

    A passage at the threshold holds at least similarity / (2 - similarity) of a
    template's word pairs. So for each template a few words suffice whose pairs
    are more than the rest: without any of them, too few pairs are left. The
    longest words are taken, since they are rare in other texts, after those that
    another template needs anyway.
    """
    chosen = set()
    for _, template in templates:
        words = template_words(template)
        pairs = set(zip(words, words[1:], strict=False))
        left = set(pairs)
        for word in sorted(set(words), key=lambda w: (w not in chosen, -len(w), w)):
            if len(left) < len(pairs) * similarity / (2 - similarity):
                break
            chosen.add(word)
            left = {pair for pair in left if word not in pair}
    return sorted(chosen)


def _windows(documents: DataFrame, templates: list[tuple[str, str]], telling: list[str], similarity: float) -> DataFrame:
    """Matches anywhere in a text: doc_id, found (passage_no, passage) and best (license, similarity).

    Each telling word is laid over each of its places in the templates. Of the
    windows around one place of a text, the most similar one counts.
    """
    places, span = [], 0
    for license_id, template in templates:
        words = template_words(template)
        span = max(span, len(words))
        places += [(license_id, template, len(words), k, word) for k, word in enumerate(words) if word in telling]
    known = documents.sparkSession.createDataFrame(
        places, "license string, template string, length int, offset int, word string"
    ).withColumn("template_pairs", word_pairs(normalized_words(F.col("template"))))
    numbered = F.transform("words", lambda word, k: F.when(word.isin(telling), k))
    first = F.greatest(F.col("place") - span, F.lit(0))
    start = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
    end = F.col("place") - F.col("offset") + F.col("length")
    common = F.size(F.array_intersect("pairs", "template_pairs"))
    return (
        documents.select("doc_id", normalized_words(F.col("text")).alias("words"), F.size(passages(F.col("text"))).alias("n"))
        .withColumn("places", F.filter(numbered, lambda k: k.isNotNull()))
        .withColumn("place", F.explode("places"))
        .select("doc_id", "n", "place", F.element_at("words", F.col("place") + 1).alias("word"), first.alias("first"),
                F.slice("words", first + 1, F.lit(2 * span + 1)).alias("near"))
        .join(F.broadcast(known), "word")
        .withColumn("start", start)
        .withColumn("window", F.slice("near", F.col("start") - F.col("first") + 1, end - F.col("start")))
        .withColumn("pairs", word_pairs(F.col("window")))
        .withColumn("similarity", 2 * common / (F.size("pairs") + F.size("template_pairs")))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "place")
        .agg(
            F.min_by(
                F.struct(
                    F.struct((F.col("n") + F.col("start")).alias("passage_no"), F.array_join("window", " ").alias("passage")).alias("found"),
                    F.struct("license", "similarity").alias("best"),
                ),
                F.struct(-F.col("similarity"), F.col("license"), F.col("start")),
            ).alias("top")
        )
        .select("doc_id", "top.found", "top.best")
    )


def find_licenses(
    documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY
) -> DataFrame:
    """The licences that each document names or contains.

    ``documents`` needs doc_id and text. Returns one row per document and licence:
    doc_id, license, similarity, and the passage most similar to one of its
        templates with its number (lines from 0, then paragraphs of several lines, then
    the places of words where a notice within other text begins). A
    passage counts for its most similar template (ties: the first identifier). A
    licence whose text begins a longer one that the document has too isn't reported,
    nor is one found only in a part of a passage that is more similar to another.
    Null, empty and unlicensed texts have no row, nor has an empty table; texts of
    any length are read whole, and repeated rows with one doc_id count as one document.
    The templates are a short list in the program, so they are sent to every task.
    """
    known = (
        documents.sparkSession.createDataFrame(templates, "license string, template string")
        .withColumn("template_no", F.monotonically_increasing_id())
        .withColumn("pairs", word_pairs(normalized_words(F.col("template"))))
        .select("license", "template_no", F.size("pairs").alias("template_pairs"), F.explode("pairs").alias("pair"))
    )
    words = telling_words(templates, similarity)
    telling = f"(?=[{''.join(sorted({word[0] for word in words}))}])(?:{'|'.join(words)})"
    documents = documents.where(F.lower("text").rlike(telling))
    # Twice the smaller count over both is the highest coefficient that two sizes allow.
    least = similarity / (2 - similarity)
    fits = (F.col("n_pairs") >= F.col("template_pairs") * least) & (F.col("template_pairs") >= F.col("n_pairs") * least)
    passage = F.struct("passage_no", "passage")
    whole = (
        documents.select("doc_id", F.posexplode(passages(F.col("text"))).alias("passage_no", "passage"))
        .where(F.lower("passage").rlike(telling))
        .withColumn("pairs", word_pairs(normalized_words(F.col("passage"))))
        .withColumn("n_pairs", F.size("pairs"))
        .select("doc_id", "passage_no", "passage", "n_pairs", F.explode("pairs").alias("pair"))
        .join(F.broadcast(known), "pair")
        .where(fits)
        .groupBy("doc_id", "passage_no", "passage", "n_pairs", "license", "template_no", "template_pairs")
        .count()
        .withColumn("similarity", 2 * F.col("count") / (F.col("n_pairs") + F.col("template_pairs")))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", passage.alias("found"))
        .agg(F.min_by(F.struct("license", "similarity"), F.struct(-F.col("similarity"), F.col("license"))).alias("best"))
    )
    longer = F.coalesce(*(F.when(F.col("license") == short, F.lit(long)) for short, long in LONGER_TEXTS.items()))
    beside = F.collect_list(F.struct("license", "similarity", "words")).over(Window.partitionBy("doc_id"))
    words_found = F.concat(F.lit(" "), F.array_join(normalized_words(F.col("passage")), " "), F.lit(" "))
    better = F.exists(
        "beside",
        lambda other: F.coalesce(other["license"] == longer, F.lit(False))
        | ((other["similarity"] > F.col("similarity")) & other["words"].contains(F.col("words"))),
    )
    return (
        whole.union(_windows(documents, templates, words, similarity))
        .groupBy("doc_id", "best.license")
        .agg(F.min_by(F.struct("found", "best"), F.struct(-F.col("best.similarity"), F.col("found.passage_no"))).alias("top"))
        .select("doc_id", "license", "top.best.similarity", "top.found.passage_no", "top.found.passage")
        .withColumn("words", words_found)
        .withColumn("beside", beside)
        .where(~better)
        .drop("words", "beside")
    )
