"""64-bit hashes of all words of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.word_memo import chunks

#: Bytes hashed at once, to bound the memory for their powers.
HASHED_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
#: Puts a blank behind every text.
BLANK = pa.array(["", " "], pa.large_string())
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_case_marks() -> np.ndarray:
    """A random number for every byte, the same for A-Z and a-z."""
    marks = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
    marks[ord("A") : ord("Z") + 1] = marks[ord("a") : ord("z") + 1]
    return marks


MARKS = lower_case_marks()


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2 ** 64."""
    inverse = pow(MULTIPLIER, -1, 2**64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, x, np.uint64))) for x in (MULTIPLIER, inverse))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and where each text's begin and end. Words
    are what stands between ASCII white space; nulls have none."""
    words, _, ends = word_and_suffix_hashes(texts, 0)
    return words, ends


def word_and_suffix_hashes(texts: pa.Array, suffix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, with hashes of the last ``suffix`` bytes of each word."""
    words, suffixes, ends = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), size_limit=HASHED_BYTES):
        found, tails, stops = hash_part(part["text"], suffix)
        words.append(found)
        suffixes.append(tails)
        ends.append(stops[1:] + ends[-1][-1])
    return np.concatenate(words), np.concatenate(suffixes), np.concatenate(ends)


def hash_part(texts: pa.Array, suffix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    spaced = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), BLANK[0], BLANK[1])
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    gap = IS_SPACE[data]
    before = np.concatenate([[True], gap[:-1]])
    start, end = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
    forward, backward = powers(1 << int(len(data)).bit_length())
    sums = np.cumsum(np.append(np.uint64(0), MARKS[data] * forward[: len(data)]))
    tail = np.maximum(start, end - suffix)
    return (
        mix((sums[end] - sums[start]) * backward[start]),
        mix((sums[end] - sums[tail]) * backward[tail]) if suffix else start,
        np.searchsorted(start, offsets),
    )
