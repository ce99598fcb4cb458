"""Encode and decode text with a SentencePiece model by batched Viterbi search.

Words of equal length advance together through one search: at every end position, the
hashes of all substrings that end there are looked up among the sorted hashes of the
model's pieces, and the best admissible piece is kept as a backpointer.

In a unigram model the best path has the largest sum of piece scores. In a BPE model it is
the one that merging by rank would give: a piece may follow another only if no merge
across their border would have come first, which leaves exactly one path.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from marketlake.llm.common import release_memory
from marketlake.llm.word_memo import WordMemo, chunks

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(1 << 40)
SIEVE = np.uint64(1 << 20)
#: Longer words are first cut where no piece of the model can lie across.
LONG_WORD = 24
#: Bytes of text encoded at once, to bound the memory for them.
PART_BYTES = 2 << 20
NORMAL, UNKNOWN, BYTE, UNIGRAM, BPE = 1, 2, 6, 1, 2


def character_hash(codes: np.ndarray) -> np.ndarray:
    x = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of equally long words, one word a row."""
    marks = character_hash(codes)
    hashes = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * BASE + marks[:, i]
    return hashes


def code_matrix(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


@dataclass
class PieceModel:
    """A model's pieces as arrays by id; the last row stands for unknown characters."""

    bpe: bool
    texts: list[bytes]
    byte_ids: np.ndarray
    unknown_id: int
    score: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    keys: np.ndarray  # sorted hashes of the normal pieces
    key_ids: np.ndarray
    pairs: np.ndarray  # hashes of two neighbouring characters within a piece, sorted
    space_id: int
    powers: np.ndarray
    sieve: np.ndarray  # whether any key has these last bits
    rank: np.ndarray = field(default_factory=lambda: np.empty(0))  # order of merging; -1: never merged
    halves: np.ndarray = field(default_factory=lambda: np.empty(0))  # the two pieces last merged
    runs: dict[int, list[int]] = field(default_factory=dict)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, or -1. Most hashes are no piece's, and their
        last bits show it before the search."""
        found = np.full(hashes.shape, -1)
        likely = np.nonzero(self.sieve[hashes % SIEVE])
        asked = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == asked, self.key_ids[at], -1)
        return found

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging by rank keeps a border between two neighbouring pieces.

        Merges are undone from the latest on; the border falls if at any time the pieces
        beside it could merge earlier than the merge undone last."""
        valid = np.ones(len(left), bool)
        at, limit = np.arange(len(left)), np.full(len(left), NEVER)
        unknown = len(self.rank) - 1
        while len(at):
            both = self.look_up(self.hash[left] * self.powers[self.length[right]] + self.hash[right])
            merged = np.where((both >= 0) & (left != unknown) & (right != unknown), self.rank[both], NEVER)
            broken = merged < limit
            valid[at[broken]] = False
            undo_left = self.rank[left] > self.rank[right]
            latest = np.where(undo_left, self.rank[left], self.rank[right])
            on = ~broken & (latest >= 0)
            at, left, right, undo_left, latest = at[on], left[on], right[on], undo_left[on], latest[on]
            # of equal merges the left one comes first
            limit = np.where(undo_left, latest, latest + 1)
            left, right = np.where(undo_left, self.halves[left, 1], left), np.where(undo_left, right, self.halves[right, 0])
        return valid

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best paths of equally long words: piece ids by position from the end of each
        word, and how many there are."""
        n, size = codes.shape
        hashes, longest, unknown = prefix_hashes(codes), int(self.length.max()), len(self.length) - 1
        last = np.full((n, size + 1), -1)
        best = np.full((n, size + 1), -np.inf)
        best[:, 0] = 0
        for end in range(1, size + 1):
            starts = np.arange(max(0, end - longest), end)
            piece = self.look_up(hashes[:, end, None] - hashes[:, starts] * self.powers[end - starts][None, :])
            piece[:, -1] = np.where(piece[:, -1] < 0, unknown, piece[:, -1])
            before = last[:, starts]
            if self.bpe:
                total = np.where((piece >= 0) & (starts == 0)[None, :], 0.0, -np.inf)
                word, start = np.nonzero((piece >= 0) & (before >= 0))
                total[word, start] = np.where(self.may_follow(before[word, start], piece[word, start]), 0.0, -np.inf)
            else:
                total = np.where(piece >= 0, best[:, starts] + self.score[piece], -np.inf)
            choice = total.argmax(axis=1)
            last[:, end], best[:, end] = piece[np.arange(n), choice], total[np.arange(n), choice]
        path, count, end, rows = np.zeros((n, size), np.int64), np.zeros(n, int), np.full(n, size), np.arange(n)
        while len(rows):
            piece = last[rows, end[rows]]
            path[rows, count[rows]] = piece
            count[rows] += 1
            end[rows] -= self.length[piece]
            rows = rows[end[rows] > 0]
        return path, count

    def cut(self, word: str) -> list[str]:
        """Parts of a long word that no piece can lie across."""
        codes = code_matrix([word])[0]
        pair = character_hash(codes[:-1]) * BASE + character_hash(codes[1:])
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        cuts = [0, *(np.flatnonzero(self.pairs[at] != pair) + 1).tolist(), len(word)]
        return [word[i:j] for i, j in zip(cuts, cuts[1:])]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a blank before it, as little-endian 32-bit integers."""
        parts = [self.cut(SPACE + w) if len(w) >= LONG_WORD and len(self.pairs) else [SPACE + w] for w in words]
        flat = [part for split in parts for part in split]
        by_size: dict[int, list[int]] = {}
        for i, part in enumerate(flat):
            by_size.setdefault(len(part), []).append(i)
        ids: list[bytes] = [b""] * len(flat)
        for size, own in by_size.items():
            step = max(1, 500_000 // size)
            for start in range(0, len(own), step):
                some = own[start : start + step]
                path, count = self.search(code_matrix([flat[i] for i in some]))
                used = np.arange(size)[None, ::-1] < count[:, None]
                pieces = path[:, ::-1][used]
                data, cuts = pieces.astype("<u4").tobytes(), np.concatenate([[0], np.cumsum(count)])
                for i, start, end in zip(some, (4 * cuts[:-1]).tolist(), (4 * cuts[1:]).tolist()):
                    ids[i] = data[start:end]
                for k in np.flatnonzero((path == len(self.length) - 1).any(axis=1)).tolist():
                    ids[some[k]] = self.with_bytes(flat[some[k]], pieces[cuts[k] : cuts[k + 1]])
        whole = iter(ids)
        return [b"".join(next(whole) for _ in split) for split in parts]

    def with_bytes(self, word: str, pieces: np.ndarray) -> bytes:
        """Ids of a word in which unknown characters are spelt out."""
        unknown = len(self.length) - 1
        result, at = [], 0
        for piece in pieces.tolist():
            if piece != unknown:
                result.append(piece)
            elif len(self.byte_ids):
                result.extend(self.byte_ids[list(word[at].encode("utf-8", "replace"))].tolist())
            else:
                result.append(self.unknown_id)
            at += int(self.length[piece])
        return np.array(result, "<u4").tobytes()

    def blank_run(self, n: int) -> list[int]:
        """Ids of n blanks in a row, merged last of all and from the left."""
        if n not in self.runs:
            if n > 4 * self.length.max():
                head = self.blank_run(int(2 * self.length.max()))[:1]
                return head + self.blank_run(n - int(self.length[head[0]]))
            run = [self.space_id] * n
            while len(run) > 1:
                made = self.look_up(self.hash[run[:-1]] * self.powers[self.length[run[1:]]] + self.hash[run[1:]])
                options = [(-self.score[m], i) for i, m in enumerate(made.tolist()) if m >= 0]
                if not options:
                    break
                i = min(options)[1]
                run[i : i + 2] = [int(made[i])]
            self.runs[n] = run
        return self.runs[n]

    def join_blanks(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge runs of single blanks within each text."""
        blank = ids == self.space_id
        follows = np.zeros(len(ids), bool)
        follows[1:] = blank[1:] & blank[:-1]
        follows[ends[ends < len(ids)]] = False
        if not follows.any():
            return ids, ends
        first = np.flatnonzero(blank & ~follows)
        size = np.diff(np.append(np.cumsum(follows)[first], follows.sum())) + 1
        keep, ids = np.ones(len(ids), bool), ids.copy()
        for start, n in zip(first[size > 1].tolist(), size[size > 1].tolist()):
            run = self.blank_run(n)
            ids[start : start + len(run)] = run
            keep[start + len(run) : start + n] = False
        return ids[keep], np.concatenate([[0], np.cumsum(keep)])[ends]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of lists of ids, each without the blank put before it."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        pieces = pa.array(self.texts, pa.binary()).take(ids.flatten())
        joined = pc.binary_join(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pieces), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # some ids spell no text
            texts = pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())
        return pc.if_else(ids.is_null(), None, pc.replace_substring_regex(texts, "^ ", "", max_replacements=1))


def last_merges(model: PieceModel, pieces: list[str]) -> np.ndarray:
    """The two pieces whose merge completes each piece, found by merging its characters."""
    halves = np.full((len(model.rank), 2), -1)
    by_text = {piece: i for i, piece in enumerate(pieces) if model.length[i]}
    for piece, i in by_text.items():
        if model.rank[i] < 0:
            continue
        parts = [[c, j - 1, j + 1] for j, c in enumerate(piece)]  # text, previous, next
        queue = []

        def offer(a: int, b: int) -> None:
            if 0 <= a and b < len(parts):
                both = by_text.get(parts[a][0] + parts[b][0])
                if both is not None:
                    heapq.heappush(queue, (model.rank[both], a, b, parts[a][0], parts[b][0]))

        for j in range(len(parts) - 1):
            offer(j, j + 1)
        while queue:
            _, a, b, left, right = heapq.heappop(queue)
            if (parts[a][0], parts[b][0]) != (left, right) or parts[a][2] != b:
                continue
            if left + right == piece:
                halves[i] = by_text.get(left, -1), by_text.get(right, -1)
            parts[a][0], parts[a][2], parts[b][0] = left + right, parts[b][2], ""
            if parts[b][2] < len(parts):
                parts[parts[b][2]][1] = a
            offer(parts[a][1], a)
            offer(a, parts[a][2])
    return halves


def load_model(content: bytes) -> PieceModel:
    """Read a .model file. It must leave text as it is but for the blank put before it."""
    proto = model_format.ModelProto.FromString(content)
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError("only models without text normalisation are supported")
    if proto.trainer_spec.model_type not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    pieces = [p.piece for p in proto.pieces]
    kind = np.array([p.type for p in proto.pieces])
    normal = np.flatnonzero(kind == NORMAL)
    if any(SPACE in pieces[i].lstrip(SPACE) for i in normal):
        raise ValueError("pieces that lie across blanks are not supported")
    texts = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
    byte_ids = np.zeros(256 if (kind == BYTE).any() else 0, np.int64)
    for i in np.flatnonzero(kind == BYTE):
        value = int(pieces[i][3:5], 16)
        byte_ids[value], texts[i] = i, bytes([value])
    length = np.zeros(len(pieces) + 1, np.int64)
    length[normal], length[-1] = [len(pieces[i]) for i in normal], 1
    hashes, pairs = np.zeros(len(length), np.uint64), [np.empty(0, np.uint64)]
    for size in np.unique(length[normal]):
        own = normal[length[normal] == size]
        codes = code_matrix([pieces[i] for i in own])
        hashes[own] = prefix_hashes(codes)[:, -1]
        pairs.append((character_hash(codes[:, :-1]) * BASE + character_hash(codes[:, 1:])).ravel())
    order = np.argsort(hashes[normal])
    sieve = np.zeros(int(SIEVE), bool)
    sieve[hashes[normal] % SIEVE] = True
    score = np.array([p.score for p in proto.pieces] + [min([p.score for p in proto.pieces], default=0.0) - 10])
    unknown = np.flatnonzero(kind == UNKNOWN)
    model = PieceModel(
        bpe=proto.trainer_spec.model_type == BPE, texts=texts, byte_ids=byte_ids, unknown_id=int(unknown[0]) if len(unknown) else 0,
        score=score, length=length, hash=hashes, keys=hashes[normal][order], key_ids=normal[order], pairs=np.unique(np.concatenate(pairs)),
        space_id=pieces.index(SPACE), powers=np.cumprod(np.append(np.uint64(1), np.full(int(length.max()), BASE))), sieve=sieve,
    )
    if model.bpe:
        model.rank = np.full(len(length), -1)
        merged = normal[length[normal] > 1]
        model.rank[merged] = np.unique(-score[merged], return_inverse=True)[1]
        model.halves = last_merges(model, pieces)
    return model


def encode_texts(model: PieceModel, memo: WordMemo, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and where each text's begin and end; nulls are empty texts."""
    ids, ends = memo.encode_texts(pc.fill_null(texts, ""))
    empty = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) == 0)
    if len(empty):  # an empty text has no ids, not even a blank
        keep = np.ones(len(ids), bool)
        keep[ends[empty]] = False
        ids, ends = ids[keep], np.concatenate([[0], np.cumsum(keep)])[ends]
    return model.join_blanks(ids, ends)


#: The memo of a Python worker, kept between tasks that use the same model.
@lru_cache(maxsize=1)
def worker_memo(content: bytes) -> tuple[PieceModel, WordMemo]:
    model = pickle.loads(content)
    return model, WordMemo(model.encode_words, size=200_000)


def encode_parts(model: PieceModel, memo: WordMemo, texts: pa.Array) -> Iterator[pa.Array]:
    """Lists of ids of all texts, a few megabytes of text at a time."""
    for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), size_limit=PART_BYTES):
        ids, ends = encode_texts(model, memo, part["text"])
        yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))


def shared_model(docs: DataFrame, model_file: str) -> Broadcast[bytes]:
    """A model file, read once on the driver, for all Python workers."""
    with open(model_file, "rb") as source:
        return docs.sparkSession.sparkContext.broadcast(pickle.dumps(load_model(source.read())))


def piece_codec(docs: DataFrame, model_file: str):
    """Column functions ``encode`` (text to array<int>) and ``decode`` (array<int> to
    text) for a SentencePiece model."""
    shared = shared_model(docs, model_file)

    def encode(texts: pa.Array) -> pa.Array:
        parts = list(encode_parts(*worker_memo(shared.value), texts))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def decode(ids: pa.Array) -> pa.Array:
        model, _ = worker_memo(shared.value)
        return model.decode(ids)

    for function, name in ((encode, "texts"), (decode, "ids")):
        function.__annotations__ = {name: pa.Array, "return": pa.Array}
    # Spark would encode once for every use of the ids
    return F.arrow_udf(encode, "array<int>").asNondeterministic(), F.arrow_udf(decode, "string")


def round_trip(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``piece_ids``, the ids of each text, and ``decoded``, the
    text that they give back. Both come from one pass through a single Python worker per
    task, which takes half the memory of encoding and decoding in turn."""
    shared = shared_model(docs, model_file)
    fields = pa.struct([("piece_ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def both(texts: pa.Array) -> pa.Array:
        model, memo = worker_memo(shared.value)
        parts = [pa.StructArray.from_arrays([ids, model.decode(ids)], fields=list(fields))
                 for ids in encode_parts(model, memo, texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], fields)

    both.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    coded = F.arrow_udf(both, "struct<piece_ids: array<int>, decoded: string>").asNondeterministic()
    return docs.withColumn("_coded", coded(F.col(text_col))).withColumns(
        {"piece_ids": F.col("_coded.piece_ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """All columns of ``docs`` with the ids of each text's pieces added as ``ids_col``,
    in place of a column of that name. Null and empty texts have no ids.

    Ids go back to Spark after every few megabytes of text, so that those of a whole batch
    are never in memory."""
    shared = shared_model(docs, model_file)
    schema = docs.withColumn(ids_col, F.lit(None).cast("array<int>")).schema
    text = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids in encode_parts(*worker_memo(shared.value), batch.column(text)):
                columns = dict(zip(batch.schema.names, batch.slice(done, len(ids)).columns)) | {ids_col: ids}
                yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema.names)
                done += len(ids)
        release_memory()

    return docs.mapInArrow(run, schema)
