"""Plain Python versions of the text operators, for comparison."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def contamination(docs, items, window=13):
    known = defaultdict(set)
    for item, text in items:
        words = ALNUM_WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            known[tuple(words[i : i + window])].add(str(item))
    result = {}
    for doc, text in docs:
        words = ALNUM_WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(k) for k in known}:
            for i in range(len(words) - size + 1):
                if own := known.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        result[doc] = (len(words), len(hit), sorted(found))
    return result


def shared_lines(docs, min_chars=40, min_docs=5):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    result = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or doc == max(holders[key(x)])]
        result[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def near_duplicates(docs, size=3, percent=90):
    sets, parent, holders = {}, {}, defaultdict(list)
    for doc, text in docs:
        words = BLANK_WORD.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        parent[doc] = doc

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for doc, own in sets.items():
        for other, common in Counter(o for s in own for o in holders[s]).items():
            if 100 * common >= percent * (len(own) + len(sets[other]) - common):
                a, b = sorted((root(doc), root(other)))
                parent[b] = a
        for s in own:
            holders[s].append(doc)
    return {doc: (len(own), root(doc)) for doc, own in sets.items()}
