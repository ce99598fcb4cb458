"""Personal data in invented texts: the rules against plain patterns, the model on numbers
that run together. All numbers, names and addresses are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from marketlake.llm import personal
from marketlake.llm.jobs import run_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(int(d) * (1 + i % 2), 10))
    return total % 10 == 0


def plain_spans(text):
    spans = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True, "ip": all(int(x) <= 255 for x in m.group().split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((m.start(), place, kind, m.end()))
    return [(start, end, kind) for start, _, kind, end in sorted(spans)]


def card(rng):
    digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return digits + next(d for d in "0123456789" if luhn(digits + d))


def phone(rng):
    return f"+1 ({rng.randrange(200, 900)}) 555-{rng.randrange(1000, 9999)}"


def address(rng):
    return f"{rng.choice(['jo', 'ana', 'kim'])}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com"


def ip(rng):
    return ".".join(str(rng.randrange(256)) for _ in range(4))


def test_rules_equal_the_plain_patterns():
    rng = random.Random(1)
    pieces = ["1", "22", "255", "256", "0300", ".", ".", "-", " ", "+", "+", "(", ")", "@", "@", "a", "b-c", "ü", "%", "\n", "4" * 9]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(20_000)]
    texts += [f"{a(rng)}{rng.choice(['', ' ', '.', '-', ', '])}{b(rng)}" for a in (card, phone, address, ip) for b in (card, phone, address, ip) for _ in range(50)]
    found = 0
    for text in texts:
        assert personal.find_by_rules(text) == plain_spans(text), text
        found += len(plain_spans(text))
    assert found > 1000


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    texts = [f"Some words, then {make(rng)} and more words in version {rng.randrange(9)}.0 of {rng.randrange(1900, 2030)}" for make in (card, phone, address, ip) for _ in range(60)]
    texts += [f"order {str(int(card(rng)) + 1)} came" for _ in range(60)]
    return [(i, text, "x") for i, text in enumerate(texts)]


def test_model_finds_what_runs_together(spark, docs, scratch):
    """Held-out documents: the rules find none of these spans, and nothing is to be found in
    clean ones."""
    rng = random.Random(3)
    planted, clean = {}, {}
    for i in range(1000, 1100):
        parts = [phone(rng), card(rng)] if i % 2 else [card(rng), card(rng)]
        text = f"I am at {parts[0]} {parts[1]} today"
        if not plain_spans(text):
            middle, end = 8 + len(parts[0]), 9 + len(parts[0] + parts[1])
            planted[i] = (text, f"{'phone' if i % 2 else 'card'}:8:{middle},card:{middle + 1}:{end}")
    for i in range(2000, 2100):
        clean[i] = f"On 20{i % 90 + 10}-01-31 12:30:45 we sold {i} of {i * 7}, order {int(card(rng)) + 1}, meet @ 10.30"
    odd = [(3000, None, "x"), (3001, "", "x"), (None, phone(rng), None), (5, docs[5][1], "x"), (3002, "ü " * 100_000 + ip(rng), "x")]
    rows = docs + [(i, text, "x") for i, (text, _) in planted.items()] + [(i, text, "x") for i, text in clean.items()] + odd
    spark.createDataFrame(rows, "doc_id long, text string, kind string").write.parquet(f"{scratch}/documents.parquet")
    result = run_personal_data(spark, scratch).collect()

    listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
    expected = sorted((i is None, i or 0, *(sum(k == kind for *_, k in own) for kind in personal.KINDS), hashlib.sha256(listed(own).encode()).hexdigest()) for i, text, _ in rows for own in [plain_spans(text or "")])
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in result) == expected
    spans = {r.doc_id: r.spans for r in result}
    assert sum(spans[i] == wanted for i, (_, wanted) in planted.items()) >= 0.9 * len(planted) > 40
    assert sum(spans[i] == listed(plain_spans(text)) for i, text in clean.items()) >= 0.97 * len(clean)


def test_without_finds_the_model_adds_nothing(spark):
    rows = spark.createDataFrame([(1, "4111 1111 1111 1112 4111 1111 1111 1112"), (2, None)], "doc_id long, text string")
    assert [r.spans for r in personal.find_personal_data(rows).collect()] == [[], []]
    assert personal.find_personal_data(rows.where("false")).count() == 0


def test_time_grows_with_the_length_of_a_text():
    start = time.time()
    for text in ("x" * 300_000, "9" * 300_000, "1.2." * 50_000, "a@" * 50_000, "+1 ((" * 50_000, "a.b" * 50_000 + "@c.de"):
        personal.find_by_rules(text)
    assert time.time() - start < 10
