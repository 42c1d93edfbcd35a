"""Licences of files: notices compared with templates, and licences inherited from folders above.

A notice is a line or a paragraph (or a whole licence file).  Notices and templates are sparse TF-IDF
vectors; the inverse document frequencies come from the templates, and a word's n occurrences weigh
sqrt(n) times as much as one, so that long texts aren't judged by their articles.  A text is taken apart only if it
has a word that every close match must have, and if enough of its weight lies in words of templates.
All work is done by DataFrame functions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from itertools import count
from math import log, sqrt
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.llm.staging import staged

MIN_COSINE = 0.7
#: The licence of files under a licence file that fits no template.
UNKNOWN = "unknown"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)([.-][^/]*)?$"

#: The most frequent words of English.
FUNCTION_WORDS = frozenset("a and are as at be by for from in is it not of on or that the this to with you".split())
#: Words of ordinary texts, which say little on whether a text is a notice.
COMMON_WORDS = frozenset((
    "0 1 2 3 4 a above action all along also an and any are as at be but by code contents copy data deal details direct distribution either"
    " even event file files following for form free from general have hope however if in including international is it kind later"
    " library like list loss may more must name names not of on only or option or other others out own particular person persons possible"
    " program public published purpose received rights see sell services should so software source special subject such terms that the their"
    " there these this to under use used useful version way whether which who with without work you your").split())

_WARRANTY = (" is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
             " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received"
             " a copy of the GNU {0} along with this {1}. If not, see http://www.gnu.org/licenses/")
_AS_IS = (" THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE"
          " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR"
          " COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
          " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and"
        " the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_NO_ENDORSEMENT = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
                   " products derived from this software without specific prior written permission.")
_BSD_AS_IS = (" THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES,"
              " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
              " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
              " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
              " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,"
              " WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE"
              " OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
#: Licence, name, version and date in the title of its text, and what its header calls the work.
_GNU = (("GPL-1.0", "General Public License", "1", "February 1989", "program"),
        ("GPL-2.0", "General Public License", "2", "June 1991", "program"),
        ("GPL-3.0", "General Public License", "3", "29 June 2007", "program"),
        ("LGPL-2.0", "Library General Public License", "2", "June 1991", "library"),
        ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999", "library"),
        ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007", "library"),
        ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007", "program"))
_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))


def _gnu_notices() -> list[tuple[str, str]]:
    """The title of each text, and the usual header with and without what it says on warranty."""
    found = []
    for licence, name, version, date, work in _GNU:
        header = (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published"
                  f" by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
        found += [(licence, f"GNU {name} Version {version}, {date}"), (licence, header),
                  (licence, f"{header} This {work}{_WARRANTY.format(name, work)}")]
    return found


#: Usual notices of common licences, and titles that open their full texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files, to deal in the Software without restriction"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
            " files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy,"
            " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
            " Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission"
            " notice shall be included in all copies or substantial portions of the Software." + _AS_IS),
    ("BSD-2-Clause", _BSD + _BSD_AS_IS),
    ("BSD-3-Clause", _BSD + _NO_ENDORSEMENT + _BSD_AS_IS),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file"
                " except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *_gnu_notices(),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0") for short, _ in _CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"This work is licensed under the Creative Commons {name} 4.0 International License") for short, name in _CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International Public License") for short, name in _CREATIVE_COMMONS),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
            " provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
)
#: Starts a line that names the licence only; templates that start so aren't compared with notices that don't hold its first word.
_TAG = "SPDX-License-Identifier"
_TAGGED = (*sorted({licence for licence, _ in TEMPLATES}), *(f"{licence}-{which}" for licence, *_ in _GNU for which in ("only", "or-later")))
TEMPLATES += tuple((re.sub("-only$|-or-later$", "", tag), f"{_TAG}: {tag}") for tag in _TAGGED)


def _template_weights(templates: tuple[tuple[str, str], ...]) -> tuple[list[tuple[str, float, list[float]]], float]:
    """For each template word its inverse document frequency and its weight in every unit vector; and the frequency of unseen words."""
    counts = [Counter(re.findall("[a-z0-9]+", text.lower())) for _, text in templates]
    found_in = Counter(word for c in counts for word in c)
    idf = {word: log((1 + len(counts)) / (1 + n)) + 1 for word, n in found_in.items()}
    vectors = [{w: sqrt(n) * idf[w] for w, n in c.items()} for c in counts]
    norms = [sqrt(sum(x ** 2 for x in v.values())) for v in vectors]
    return [(w, idf[w], [v.get(w, 0.0) / norm for v, norm in zip(vectors, norms, strict=True)]) for w in sorted(idf)], log(1 + len(counts)) + 1


def _needed_words(words: list[tuple[str, float, list[float]]], min_cosine: float) -> list[str]:
    """Words of which a match must have one: a template's others together weigh too little."""
    needed = set()
    for k in range(len(words[0][2])):
        spare = 0.0
        for *_, weight, word in sorted((word not in FUNCTION_WORDS, word not in COMMON_WORDS, len(word), w[k], word) for word, _, w in words if w[k]):
            spare += weight ** 2
            if spare >= min_cosine ** 2:
                needed.add(word)
    return sorted(needed)


def _words(notice: Column) -> Column:
    return F.regexp_extract_all(F.lower(notice), F.lit("[a-z0-9]+"), F.lit(0))


def _squared_frequency(words: list[tuple[str, float, list[float]]]) -> Callable[[Column], Column]:
    """Looks up a word's squared inverse document frequency in a table without collisions; 0 for words of no template."""
    known = [word for word, *_ in words]
    size = next(n for n in count(16 * len(known)) if len({crc32(w.encode()) % n for w in known}) == len(known))
    table = ["0"] * size
    for word, idf, _ in words:
        table[crc32(word.encode()) % size] = repr(idf ** 2)
    squares = F.split(F.lit(",".join(table)), ",").cast("array<double>")
    return lambda word: F.when(word.isin(known), F.get(squares, (F.crc32(word.cast("binary")) % size).cast("int"))).otherwise(0.0)


def _length_if_close(notice: Column, words: list[tuple[str, float, list[float]]], unseen: float, min_cosine: float) -> Column:
    """Length of a notice's vector; null if so little of it lies in words of templates that none can be close."""
    start = F.struct(F.lit(0.0).alias("known"), F.lit(0).alias("others"))

    def add(state: Column, square: Column) -> Column:
        return F.struct((state["known"] + square).alias("known"), (state["others"] + (square == 0).cast("int")).alias("others"))

    def length(state: Column) -> Column:
        squared = state["known"] + state["others"] * unseen ** 2
        return F.when(state["known"] >= min_cosine ** 2 * squared, F.sqrt(squared))

    return F.aggregate(F.transform(_words(notice), _squared_frequency(words)), start, add, length)


def _own_licences(files: DataFrame, templates: tuple[tuple[str, str], ...], min_cosine: float) -> DataFrame:
    """``path``, best ``licence`` and its ``score`` for files with a notice of their own."""
    words, unseen = _template_weights(templates)
    needed = F.array(*map(F.lit, _needed_words(words, min_cosine)))
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    notices = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n"), whole))
    # No template can be closer to a notice than the part of its vector that lies in words of templates.
    pieces = (files.where(F.arrays_overlap(_words(F.col("text")), needed))
              .select("path", F.xxhash64("text").alias("text_hash"), F.posexplode(notices).alias("piece", "notice"))
              .where(F.arrays_overlap(_words(F.col("notice")), needed)).withColumn("norm", _length_if_close(F.col("notice"), words, unseen, min_cosine))
              .where("norm is not null")
              .dropDuplicates(["path", "text_hash", "piece"]))
    rows = [(word, [(k, idf * w) for k, w in enumerate(weights) if w]) for word, idf, weights in words]
    postings = files.sparkSession.createDataFrame(rows, "word string, found array<struct<template: int, product: double>>")
    tags = [k for k, (_, text) in enumerate(templates) if text.startswith(_TAG)]
    names = F.array(*[F.lit(licence) for licence, _ in templates])
    scored = (pieces.select("path", "text_hash", "piece", "norm", F.col("notice").rlike("(?i)spdx").alias("tagged"), F.explode(_words(F.col("notice"))).alias("word"))
              .groupBy("path", "text_hash", "piece", "norm", "tagged", "word").count()
              .join(F.broadcast(postings), "word")  # as many rows as the templates have words
              .select("path", "text_hash", "piece", "norm", "tagged", F.sqrt("count").alias("times"), F.inline("found"))
              .where(F.col("tagged") | ~F.col("template").isin(tags))
              .groupBy("path", "text_hash", "piece", "template").agg((F.sum(F.col("times") * F.col("product")) / F.max("norm")).alias("score")))
    # Rounded, so that equal scores tie whatever the order of summing.
    best = F.min(F.struct((-F.round("score", 9)).alias("order"), F.get(names, F.col("template")).alias("licence")))
    return (scored.where(F.col("score") >= min_cosine).groupBy("path").agg(best.alias("best"))
            .select("path", "best.licence", (-F.col("best.order")).alias("score")))


def find_licences(files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Add ``licence``, ``score``, ``origin`` and ``licence_path`` to files with ``path`` and ``text``.

    ``origin`` is ``own`` if a notice in the file matches a template, or ``inherited`` if a folder above
    has a licence file, of which the nearest counts; else all four are null.  A licence file that fits no
    template has the licence ``unknown``, without a score, and so have the files that inherit from it; one
    without text doesn't count.  Of several licence files in a folder the best match counts, then the
    smallest path; of licences with equal scores, the first in the alphabet.  Null texts have no notice;
    null paths inherit nothing.  Rows that share a path share its best notice.  Columns with these names
    are replaced.
    """
    placed = files.where("path is not null").select("path", "text")
    matched = _own_licences(placed, templates, min_cosine)
    foreign = (placed.where(F.col("path").rlike(LICENCE_FILE) & F.col("text").rlike(r"\S"))
               .select("path", F.lit(UNKNOWN).alias("licence"), F.lit(None).cast("double").alias("score")))
    best = F.max_by(F.struct("licence", "score"), F.coalesce("score", F.lit(-1.0)))
    own = staged(matched.unionByName(foreign).groupBy("path").agg(best.alias("own")).select("path", "own.*"), "own_licences")

    folder = F.regexp_replace("path", "(^|/)[^/]*$", "")
    of_folder = (own.where(F.col("path").rlike(LICENCE_FILE)).select(folder.alias("above"), "path", "licence", "score")
                 .groupBy("above").agg(F.min(F.struct((-F.coalesce("score", F.lit(-1.0))).alias("order"), "path", "licence")).alias("found")))
    parts = F.split("folder", "/")
    above = F.array_distinct(F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))))
    nearest = (placed.select(folder.alias("folder")).distinct()
               .select("folder", F.explode(above).alias("above")).join(of_folder, "above")
               .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "found")).alias("nearest"))
               .select("folder", F.col("nearest.found").alias("inherited")))
    columns = [c for c in files.columns if c not in ("licence", "score", "origin", "licence_path")]
    # The file's own columns travel as one, so that none of them clashes with those joined.
    found = (files.select(F.struct(*columns).alias("file"), "path", folder.alias("folder"))
             .join(own.select("path", F.struct("licence", "score").alias("own")), "path", "left").join(nearest, "folder", "left"))
    return found.select(
        "file.*", F.coalesce("own.licence", "inherited.licence").alias("licence"), F.col("own.score").alias("score"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("inherited.path")).alias("licence_path"))
