"""Whole licence texts and usual headers."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log, sqrt
from pathlib import Path

import pytest

from payledger.llm import licenses

TEXTS = Path(__file__).parent / "licence_files"
HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
code"""


def test_whole_texts_and_headers_are_told_apart(spark):
    expected = {"BSD": "BSD-3-Clause", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1"}
    rows = [(f"{name}/LICENSE", (TEXTS / f"{name}.txt").read_text(encoding="utf-8")) for name in expected]
    rows += [("by.txt", "Licensed under CC BY 4.0"), ("header.py", f"\n\n{HEADER}")]
    found = {r.path: r.licence for r in licenses.find_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"{k}/LICENSE": v for k, v in expected.items()} | {"by.txt": "CC-BY-4.0", "header.py": "GPL-3.0"}


def best_by_cosine(text: str, whole: bool) -> tuple[float, str] | None:
    """The closest template of any line, paragraph or whole text, worked out one by one."""
    vectors = [Counter(re.findall("[a-z0-9]+", t.lower())) for _, t in licenses.TEMPLATES]

    def idf(word: str) -> float:
        return log((1 + len(vectors)) / (1 + sum(word in v for v in vectors))) + 1

    def cosine(a: Counter, b: Counter) -> float:
        x, y = ({w: sqrt(n) * idf(w) for w, n in v.items()} for v in (a, b))
        return sum(n * y.get(w, 0) for w, n in x.items()) / sqrt(sum(n ** 2 for n in x.values()) * sum(n ** 2 for n in y.values()))

    pieces = [*text.split("\n"), *re.split(r"\n\s*\n", text), *[text] * whole]
    found = [(-round(cosine(words, v), 9), licence) for words in (Counter(re.findall("[a-z0-9]+", p.lower())) for p in pieces) if words
             for v, (licence, template) in zip(vectors, licenses.TEMPLATES, strict=True) if "spdx" in words or not template.startswith("SPDX")]
    order, licence = min(found, default=(0.0, ""))
    return (-order, licence) if -order >= licenses.MIN_COSINE else None


def test_scores_equal_cosines_worked_out_one_by_one(spark):
    choose = random.Random(5)
    rows = []
    for k in range(60):  # notices with some words lost and others put in, among other lines
        words = choose.choice(licenses.TEMPLATES)[1].split()
        kept = [w for w in words if choose.random() < 0.85] + choose.choices(["the", "license", "garden", "stone"], k=choose.randint(0, 4))
        rows.append((f"{k}/x.txt" if k % 2 else f"{k}/LICENSE", "\n".join(["the stone of the garden " * choose.randint(0, 30), " ".join(kept), "", "end"])))
    files = spark.createDataFrame(rows + rows[:5], "path string, text string")
    found = {r.path: (r.score, r.licence) for r in licenses.find_licences(files).collect()}
    for path, text in rows:
        expected = best_by_cosine(text, path.endswith("LICENSE"))
        if expected:
            assert found[path] == (pytest.approx(expected[0], abs=1e-8), expected[1])
        else:
            assert found[path] == (None, licenses.UNKNOWN if path.endswith("LICENSE") else None)


def test_unknown_licence_files_stop_inheritance(spark):
    rows = [("a/LICENSE", "Released under the MIT License"), ("a/x.py", "code"), ("a/b/LICENSE", "All rights reserved"), ("a/b/c/x.py", "code"),
            ("a/d/COPYING", " \n"), ("a/d/x.py", None), ("a/b/y.py", "// SPDX-License-Identifier: GPL-2.0-or-later\ncode"),
            ("a/b/z.py", "# SPDX-License-Identifier: MIT"), ("a/b/LICENSE", "All rights reserved")]
    files = spark.createDataFrame([(*row, "kept", 1) for row in rows], "path string, text string, folder string, own int")
    result = licenses.find_licences(files)
    found = {r.path: (r.licence, r.origin, r.licence_path) for r in result.collect()}
    assert result.columns == ["path", "text", "folder", "own", "licence", "score", "origin", "licence_path"] and result.count() == len(rows)
    assert found == {
        "a/LICENSE": ("MIT", "own", "a/LICENSE"), "a/x.py": ("MIT", "inherited", "a/LICENSE"), "a/b/LICENSE": ("unknown", "own", "a/b/LICENSE"),
        "a/b/c/x.py": ("unknown", "inherited", "a/b/LICENSE"), "a/d/COPYING": ("MIT", "inherited", "a/LICENSE"),
        "a/d/x.py": ("MIT", "inherited", "a/LICENSE"), "a/b/y.py": ("GPL-2.0", "own", "a/b/y.py"), "a/b/z.py": ("MIT", "own", "a/b/z.py")}
