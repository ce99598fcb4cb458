"""Encode the words of many texts at once, each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by a Python worker, and the longest of them.
MEMO_WORDS = 300_000
MEMO_CHARS = 64
#: Bytes of text encoded together.
CHUNK_BYTES = 4 << 20


class WordMemo:
    """Token ids by word. ``encode`` gets new words and returns the ids of each as
    little-endian 32-bit integers. Words not seen again while ``size`` others
    were are forgotten."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], size: int = MEMO_WORDS):
        self.encode = encode
        self.size = size
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def look_up(self, words: list[str]) -> list[bytes]:
        found = list(map(self.recent.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            found[i] = self.older.get(words[i])
            if found[i] is None:
                new.append(i)
        if new:
            for i, ids in zip(new, self.encode([words[i] for i in new])):
                found[i] = ids
        if len(self.recent) > self.size:
            self.recent, self.older = {}, self.recent
        self.recent.update((words[i], found[i]) for i in missing if len(words[i]) <= MEMO_CHARS)
        return found

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts whose words are separated by single blanks: all ids, and
        where each text's begin and end."""
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        ids = self.look_up(coded.dictionary.to_pylist())
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        start = np.concatenate([[0], np.cumsum(length)])[:-1]
        word = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(length[word])])
        place = np.repeat(start[word] - ends[:-1], length[word]) + np.arange(ends[-1])
        offsets = words.offsets.to_numpy()
        return np.frombuffer(b"".join(ids), "<u4")[place], ends[offsets - offsets[0]]


def chunks(batch: pa.RecordBatch, column: str = "text", size_limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``size_limit`` bytes of text, or one row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + size_limit, side="right")))
        yield batch.slice(start, end - start)
        start = end
