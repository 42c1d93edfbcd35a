"""Personal data against plain patterns and planted keys; all identifiers are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from payledger.llm import pii

SCHEMA = "doc_id long, text string, _id int, spans string"


def by_plain_patterns(text: str) -> list[tuple[str, int, int]]:
    """The four forms, searched with one plain pattern each."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        found += [("card", *m.span())] if 12 <= len(digits) <= 19 and total % 10 == 0 else []
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_forms_are_found_like_plain_patterns():
    choose = random.Random(8)
    parts = ["1", "25", "4111 1111 1111 1111", "0", ".", ".", "@", "a", "-", "é", " ", "+", "(", "300", "x.y", "+1 535 555-7349"]
    for _ in range(20_000):
        text = "".join(choose.choices(parts, k=choose.randint(1, 14)))
        assert pii.find_by_form(text) == by_plain_patterns(text), text


def test_long_runs_take_seconds():
    started = time.monotonic()
    for text in ("7" * 1_000_000, "1.2 " * 250_000, "ab12345," * 100_000, "a@b.cd " * 100_000 + "12345 " * 100_000):
        pii._scan(pii.pa.array([text]))
    assert time.monotonic() - started < 60


def test_patterns_find_keys_and_labelled_numbers(spark):
    choose = random.Random(9)
    key = "".join
    rows = [(k, f'set {choose.choice(["token", "TOKEN"])} = "{key(choose.choices("0123456789abcdef", k=40))}"!! and go on', 1, "x") for k in range(30)]
    # The word before these varies, so only the label itself gives them away: first mail addresses, then numbers.
    names = [f"name{k}'s" for k in range(20)]
    rows += [(100 + k, f"{name} login: user{k}@mail.example.com", 1, "x") for k, name in enumerate(names)]
    rows += [(200, "somebody's login: QX-99-1234", 1, "x"), (201, 'token = "AB-7731-99"', None, None)]
    rows += [(300 + k, f"in the year 20{k:02d} there were {k}5000 people", 1, "x") for k in range(30)]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    texts = {r[0]: r[1] for r in rows}
    caught = {k: [texts[k][s.start:s.end] for s in spans if s.kind == pii.BY_CONTEXT] for k, spans in found.items()}
    assert all(len(caught[k]) == 1 and len(caught[k][0]) == 40 for k in range(30))
    assert caught[200] == ["QX-99-1234"] and caught[201] == ["AB-7731-99"]
    assert not any(caught[300 + k] for k in range(30))
    masked = {r.doc_id: r for r in pii.mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert masked[201].text == 'token = "[IDENTIFIER]"' and masked[200]["_id"] == 1
