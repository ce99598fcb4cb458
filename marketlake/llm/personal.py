"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed rules find what is written in the usual way. A semi-Markov conditional random field
finds what they miss, such as two numbers that run together or an address with its @ spelt
out. It scores whole spans, by their digits, separators, check digits and neighbours, and
dynamic programming over spans of bounded length picks boundaries and kinds together. The
rules' own finds teach it, as they stand and written in other ways.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Parts of a number or address that one span has at most.
MAX_PARTS = 8
#: Finds of each kind, and stretches without any, that teach the model at most, and about
#: how many documents they are looked for in.
EXAMPLES, SAMPLE_DOCS = 400, 50_000

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Equal to the plain patterns, but each digit is looked at a bounded number of times.
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
NO_DIGITS = re.compile(r"[^0-9]+")

#: Numbers with all that may stand within them.
STRETCH = re.compile(r"(?:\+ ?)?\(?[0-9][0-9 ().+/-]*+")
DIGITS = re.compile(r"[+(]*[0-9]+")
AT = re.compile(r" ?(?:@|\(at\)|\[at\]) ?")
BEFORE_AT = re.compile(r"(?:[A-Za-z0-9_%+-]+\.)*[A-Za-z0-9_%+-]+$")
AFTER_AT = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.| dot | ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]{1,63}){0,6}")
MAIL_PART = re.compile(r"[A-Za-z0-9_%+-]+")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def is_valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(map(is_byte, found.split(".")))
    digits = NO_DIGITS.sub("", found)
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def find_emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end, "email"
        at = text.find("@", at + 1)


def find_by_rules(text: str) -> list[Span]:
    """What the rules find, by place and then kind. Spans of one kind don't overlap."""
    found = list(find_emails(text))
    for kind, pattern in NUMBERS.items():
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if is_valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass
class Stretch:
    """Part of a text that may hold personal data, and the parts that spans are made of."""

    text: str
    start: int
    parts: list[tuple[int, int]]
    at: tuple[int, int] | None = None  # of an e-mail address
    before: str = ""  # the characters around it
    behind: str = ""

    def __post_init__(self) -> None:
        self.digits = [self.text[a:b].lstrip("+(") for a, b in self.parts]
        self.gaps = [self.text[a[1] : b[0]].strip("()") or "()" for a, b in zip(self.parts, self.parts[1:])]


def find_stretches(text: str) -> Iterator[Stretch]:
    for m in STRETCH.finditer(text):
        parts = [p.span() for p in DIGITS.finditer(m.group())]
        if sum(end - start for start, end in parts) >= 4:
            yield Stretch(m.group(), m.start(), parts, None, text[max(0, m.start() - 1) : m.start()], text[m.end() : m.end() + 1])
    if "@" not in text and "(at)" not in text and "[at]" not in text:
        return
    for m in AT.finditer(text):
        first = max(0, m.start() - 64)
        before, after = BEFORE_AT.search(text[first : m.start()]), AFTER_AT.match(text, m.end())
        if before and after:
            start = first + before.start()
            whole = text[start : after.end()]
            at = m.start() - start, m.end() - start
            parts = [p.span() for p in MAIL_PART.finditer(whole) if p.end() <= at[0] or p.start() >= at[1]]
            yield Stretch(whole, start, parts, at)


def features(stretch: Stretch, i: int, j: int) -> list[str]:
    """What a span from the i-th to the j-th part looks like as a whole."""
    parts = stretch.parts
    start, end = parts[i][0], parts[j][1]
    span = stretch.text[start:end]
    if stretch.at:
        domain = span[stretch.at[1] - start :]
        return [
            "address", f"at {stretch.text[slice(*stretch.at)].strip()}", f"blanks {stretch.at[1] - stretch.at[0] > 1}",
            f"dots {min(2, len(re.findall(r'[.]|dot', domain)))}", f"ends in letters {domain[-2:].isalpha()}", f"starts late {i > 0}", f"ends early {j < len(parts) - 1}",
        ]
    digits, gaps = "".join(stretch.digits[i : j + 1]), set(stretch.gaps[i:j])
    before = stretch.text[start - 1] if start else stretch.before
    behind = stretch.text[end] if end < len(stretch.text) else stretch.behind
    n, last = len(digits), len(stretch.digits[j])
    check = "none" if not 14 <= n <= 19 else "right" if passes_luhn(digits) else "wrong"
    return [
        "number", f"digits {n}", f"check digit {check}", f"plus {span[0] == '+'}", f"brackets {'(' in span and ')' in span}", f"parts {j - i + 1}", f"last {last}",
        f"between {''.join(sorted(gaps)) if len(gaps) < 3 else 'many'}", f"fours {last == 4 and n == 4 * (j - i + 1)}",
        f"within a word {before.isalnum() or before in tuple('.-_+/') or behind.isalnum() or behind in tuple('-_/@')}",
    ]


def possible_kinds(stretch: Stretch, i: int, j: int, digits: int) -> tuple[str, ...]:
    """Kinds that the span's parts allow. An address needs a dot and letters in the end."""
    if stretch.at:
        start, end = stretch.parts[j]
        whole = stretch.parts[i][0] < stretch.at[0] and stretch.parts[j - 1][0] >= stretch.at[1]
        return KINDS[:1] if j > i and whole and end - start > 1 and stretch.text[start:end].isalpha() else ()
    is_ip = j - i == 3 and stretch.gaps[i:j] == [".", ".", "."] and all(map(is_byte, stretch.digits[i : j + 1]))
    return ("ip",) * is_ip + ("card",) * (14 <= digits <= 19) + ("phone",) * (7 <= digits <= 15)


def candidates(stretch: Stretch) -> Iterator[tuple[int, int, tuple[str, ...], list[str]]]:
    """Spans of a bounded number of parts, the kinds they may be and their features."""
    n = len(stretch.parts)
    for i in range(n):
        digits = 0
        for j in range(i, min(n, i + MAX_PARTS)):
            digits += len(stretch.digits[j])
            if not stretch.at and digits > 19:
                break
            if kinds := possible_kinds(stretch, i, j, digits):
                yield i, j, kinds, features(stretch, i, j)


def examples(text: str, spans: list[Span]) -> Iterator[tuple[Stretch, set[Span]]]:
    """Stretches of a text with their known spans, by the numbers of their parts."""
    for stretch in find_stretches(text):
        firsts = {stretch.start + a: i for i, (a, _) in enumerate(stretch.parts)}
        lasts = {stretch.start + b: i for i, (_, b) in enumerate(stretch.parts)}
        inside = [s for s in spans if s[0] < stretch.start + len(stretch.text) and s[1] > stretch.start and (s[2] == "email") == bool(stretch.at)]
        known = {(firsts.get(a), lasts.get(b), kind) for a, b, kind in inside}
        covered = sum(len(NO_DIGITS.sub("", text[a:b])) for a, b, _ in inside)
        # numbers that run together are what the rules can't judge
        unclear = not stretch.at and len(NO_DIGITS.sub("", stretch.text)) - covered > 19
        if not unclear and all(i is not None and j is not None for i, j, _ in known) and len({i for i, _, _ in known}) == len(inside):
            yield stretch, known


def rewritten(found: list[tuple[str, str]]) -> Iterator[tuple[str, list[Span]]]:
    """Texts with the finds (text and kind) written in ways that the rules miss."""
    for i, (text, kind) in enumerate(found):
        other, other_kind = found[(i * 7 + 3) % len(found)]
        if kind == "email":
            name, _, domain = text.partition("@")
            for at, dot in ((" @ ", "."), (" (at) ", "."), ("[at]", "."), (" (at) ", " dot ")):
                changed = name + at + domain.replace(".", dot)
                yield f"to {changed}, or", [(3, 3 + len(changed), kind)]
            continue
        if kind == "phone":
            short = text.lstrip("+")
            yield f"call {short} now", [(5, 5 + len(short), kind)]
        if kind == "card":
            text = " ".join(text[j : j + 4] for j in range(0, len(text), 4)) if i % 2 and text.isdigit() else text
        if other_kind != "email":
            yield f"so {text} {other} and", [(3, 3 + len(text), kind), (4 + len(text), 4 + len(text) + len(other), other_kind)]


@dataclass
class SpanModel:
    """Weights of each feature by kind."""

    weights: dict[str, list[float]]

    def find(self, text: str, taken: list[Span]) -> list[Span]:
        """The best set of spans beside those taken, which are in order."""
        found, at, free = [], 0, []
        for start, end, _ in taken:
            free += [text[at:start], "\0" * (end - max(at, start))]
            at = max(at, end)
        text = "".join(free) + text[at:]
        for stretch in find_stretches(text) if self.weights else ():
            best = [(0.0, None)] * (len(stretch.parts) + 1)
            ending: dict[int, list] = {}
            for i, j, kinds, seen in candidates(stretch):
                rows = [self.weights[f] for f in seen if f in self.weights]
                for kind in kinds:
                    score = sum(row[KINDS.index(kind)] for row in rows)
                    if score > 0:
                        ending.setdefault(j, []).append((score, i, kind))
            if not ending:
                continue
            for j in range(len(stretch.parts)):
                options = [(best[i][0] + score, (i, j, kind)) for score, i, kind in ending.get(j, [])]
                best[j + 1] = max([(best[j][0], None), *options], key=lambda option: option[0])
            end = len(stretch.parts)
            while end:
                _, span = best[end]
                if span:
                    i, j, kind = span
                    found.append((stretch.start + stretch.parts[i][0], stretch.start + stretch.parts[j][1], kind))
                end = span[0] if span else end - 1
        return found


def fit(known: list[tuple[Stretch, set[Span]]], steps: int = 300, rate: float = 0.3, decay: float = 1e-3) -> SpanModel:
    """Raise the likelihood of the known segmentations among all possible ones."""
    names: dict[str, int] = {}
    edges, uses = [], []  # spans by stretch, start, end, kind and truth; features by span
    for number, (stretch, truth) in enumerate(known):
        for i, j, kinds, seen in candidates(stretch):
            for kind in kinds:
                uses += [(len(edges), names.setdefault(f, len(names))) for f in seen]
                edges.append((number, i, j + 1, KINDS.index(kind), (i, j, kind) in truth))
    if not edges:
        return SpanModel({})
    of, start, end, kind, true = np.array(edges).T
    edge, feature = np.array(uses).T
    cell = feature * len(KINDS) + kind[edge]
    size = max(len(stretch.parts) for stretch, _ in known) + 1
    last = np.array([len(stretch.parts) for stretch, _ in known])
    by_end, by_start = ([np.flatnonzero(x == i) for i in range(size)] for x in (end, start))
    weights, squares = np.zeros(len(names) * len(KINDS)), np.full(len(names) * len(KINDS), 1e-8)
    for _ in range(steps):
        chance = np.exp(np.clip(np.bincount(edge, weights[cell], len(edges)), -30, 30))
        ahead, behind = np.zeros((len(known), size)), np.zeros((len(known), size))
        ahead[:, 0] = 1
        for i in range(1, size):
            own = by_end[i]
            ahead[:, i] = ahead[:, i - 1] + np.bincount(of[own], ahead[of[own], start[own]] * chance[own], len(known))
        behind[np.arange(len(known)), last] = 1
        for i in range(size - 2, -1, -1):
            own = by_start[i]
            behind[:, i] += behind[:, i + 1] + np.bincount(of[own], behind[of[own], end[own]] * chance[own], len(known))
        expected = ahead[of, start] * chance * behind[of, end] / ahead[of, last[of]]
        slope = np.bincount(cell, (true - expected)[edge], len(weights)) / len(known) - decay * weights
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    table = weights.reshape(-1, len(KINDS))
    return SpanModel({name: table[i].tolist() for name, i in names.items()})


def learn(texts: DataFrame, per_kind: int) -> SpanModel:
    """Fit the model to at most ``per_kind`` different finds of the rules for each kind, and
    as many stretches without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text in batch["text"].to_pylist():
                spans = find_by_rules(text or "")
                for stretch, known in examples(text or "", spans):
                    start, end = stretch.start, stretch.start + len(stretch.text)
                    if len(stretch.text) <= 100:
                        rows.add((min((kind for *_, kind in known), default="none"), text[max(0, start - 1) : end + 1]))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in list(zip(*rows)) or [[], []]], ["kind", "text"])

    order = Window.partitionBy("kind").orderBy(F.xxhash64("text"), "text")
    seen = texts.mapInArrow(run, "kind string, text string").distinct().withColumn("place", F.row_number().over(order))
    known, found = [], []
    for row in sorted(seen.where(F.col("place") <= per_kind).select("kind", "text").collect()):
        spans = find_by_rules(row.text)
        known += examples(row.text, spans)
        found += [(row.text[a:b], kind) for a, b, kind in spans]
    for text, spans in rewritten(found):
        known += examples(text, spans)
    return fit(known)


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_kind: int = EXAMPLES, sample_docs: int = SAMPLE_DOCS
) -> DataFrame:
    """Personal data in every text: ``id``, ``by_rules`` and ``spans``, which holds those of
    the rules and those that the model adds. A span has ``start``, ``end`` (behind its last
    character) and ``kind``; spans are ordered by place, then kind.

    The model adds no span that overlaps one of the rules. It is fitted to at most
    ``per_kind`` different finds of each kind from about ``sample_docs`` documents, chosen by
    a hash, so repeated rows don't count. Without finds it adds nothing. Null and empty texts have no spans. Long texts are
    read whole, in time proportional to their length.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    one_in = max(1, docs.count() // sample_docs)
    model = learn(rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(one_in)) == 0).select("text"), per_kind)
    place = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_rules, spans = [], []
            for text in batch["text"].to_pylist():
                own = find_by_rules(text or "")
                more = model.find(text or "", own)
                by_rules.append(own)
                spans.append(sorted(own + more, key=lambda s: (s[0], KINDS.index(s[2]))) if more else own)
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in own] for own in column], pa.list_(place)) for column in (by_rules, spans)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "by_rules", "spans"])

    span = "array<struct<start: long, end: long, kind: string>>"
    return rows.mapInArrow(run, f"id long, by_rules {span}, spans {span}")
