"""Token ids in compressed binary files that readers open document by document.

A file is a row of independent Zstandard frames, one per document, each holding the
document's token ids as little-endian unsigned 32-bit integers. Two skippable frames
follow: the documents' ids, and the seek table of the public "seekable" Zstandard
format with every frame's compressed size, decompressed size and checksum (the low 32
bits of XXH64). Any Zstandard tool can decompress a whole file.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.common import work_path
from marketlake.llm.word_memo import WordMemo, chunks

IDS_MAGIC = 0x184D2A50
SEEK_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
#: Bytes of text encoded together: the more, the less often a word is looked up.
CHUNK_BYTES = 10 << 20
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or a local path."""
    return pa.fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (pa.fs.LocalFileSystem(), uri)


@lru_cache(maxsize=2)
def word_memo(tokenizer_file: str) -> WordMemo:
    """One memo for all tasks of a Python worker."""
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(words: list[str]) -> list[bytes]:
        encoded = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        cuts = np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(words) + 1)) * 4
        data = np.array(encoded.ids, "<u4").tobytes()
        return [data[i:j] for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    return WordMemo(encode, size=600_000)


def encode_texts(texts: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, and where each text's begin and end. The tokenizer must
    drop white space and never join tokens across it; nulls are empty texts."""
    return word_memo(tokenizer_file).encode_texts(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "))


def write_file(sink, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write documents, given as (id, ids as bytes), as they come; return their number
    and that of their tokens. Null ids must come first."""
    packer = zstandard.ZstdCompressor(level=1, write_content_size=True)
    ids, entries, nulls, tokens = [], [], 0, 0
    for doc_id, data in documents:
        frame = packer.compress(data)
        sink.write(frame)
        entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        ids.append(doc_id or 0)
        nulls += doc_id is None
        tokens += len(data) // 4
    named = struct.pack("<I", nulls) + np.array(ids, "<i8").tobytes()
    sink.write(struct.pack("<II", IDS_MAGIC, len(named)) + named)
    table = np.array(entries, ENTRY).tobytes() + struct.pack("<IBI", len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    sink.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)
    return len(entries), tokens


class TokenFile:
    """Reads single documents of a token file."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, os.SEEK_END)
        source.seek(end - 9)
        n, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing or of another kind")
        named = 4 + 8 * n
        source.seek(end - 9 - n * ENTRY.itemsize - 8 - named)
        self.nulls = struct.unpack("<I", source.read(4))[0]
        self.ids = np.frombuffer(source.read(8 * n), "<i8")
        source.seek(8, os.SEEK_CUR)
        self.entries = np.frombuffer(source.read(n * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.ids)

    def doc_id(self, i: int) -> int | None:
        return None if i < self.nulls else int(self.ids[i])

    def tokens(self, i: int) -> np.ndarray:
        """Token ids of the i-th document; a damaged frame raises ValueError."""
        self.source.seek(int(self.starts[i]))
        frame = self.source.read(int(self.entries["packed"][i]))
        size = int(self.entries["size"][i])
        data = self.unpacker.decompress(frame) if size else b""
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.entries["checksum"][i]:
            raise ValueError(f"document {i} doesn't match its checksum")
        return np.frombuffer(data, "<u4")

    def find(self, doc_id: int) -> list[int]:
        """Positions of the documents with this id."""
        named = self.ids[self.nulls :]
        return [self.nulls + i for i in range(*np.searchsorted(named, [doc_id, doc_id + 1]))]


def write_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    folder: str | None = None,
    files: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text, append ``end_id`` and write all documents in order of their
    id to token files in ``folder``, by default a new one in the shared folder.

    Returns the list of files, one row each, stored beside them: ``file``, ``part`` (its
    place in the order), ``docs`` and ``tokens``. A task that runs again writes a file of
    its own; only listed files belong to the result.

    Null and empty texts hold the end id alone. Null ids come first. Rows that share an
    id are all written, next to each other.
    """
    spark = docs.sparkSession
    folder = folder or work_path(docs, "tokens")
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens"

        def documents():
            batch = first
            while batch is not None:
                for part in chunks(batch, size_limit=CHUNK_BYTES):
                    ids, ends = encode_texts(part["text"], tokenizer_file)
                    for i, doc_id in enumerate(part["id"].to_pylist()):
                        yield doc_id, ids[ends[i] : ends[i + 1]].tobytes() + end
                batch = next(batches, None)

        with system.open_output_stream(f"{path}/{name}") as sink:
            n, tokens = write_file(sink, documents())
        part = first["part"][0].as_py()
        yield pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([part], pa.int32()), "docs": [n], "tokens": [tokens]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # limits from the ids alone; a range partitioning by Spark would read all texts for them
    shares = [i / files for i in range(1, files)] or [0.5]
    limits = rows.agg(F.percentile_approx("id", shares, 100 * files)).first()[0] or []
    part = F.size(F.filter(F.lit(sorted(set(limits))).cast("array<bigint>"), lambda limit: limit < F.col("id")))
    ordered = rows.withColumn("part", F.coalesce(part, F.lit(0))).repartitionById(files, "part").sortWithinPartitions("id")
    listing = ordered.mapInArrow(run, "file string, part int, docs long, tokens long")
    listing.write.parquet(f"{folder}/listing")
    return spark.read.schema(listing.schema).parquet(f"{folder}/listing").withColumn("folder", F.lit(folder))


def read_tokens(listing: DataFrame, summary, schema: str) -> DataFrame:
    """Open every listed file in a task of its own and return ``summary(file, start)``,
    an iterator of record batches with ``schema``. ``start`` is the number of tokens in
    all files before."""
    rows = sorted(listing.collect(), key=lambda r: r.part)  # one small row per file
    starts = np.concatenate([[0], np.cumsum([r.tokens for r in rows])])[:-1] if rows else []
    places = [(f"{r.folder}/{r.file}", int(s)) for r, s in zip(rows, starts)]
    spark = listing.sparkSession
    spread = spark.createDataFrame(places, "path string, start long").repartition(max(1, len(places)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, path = open_folder(path)
                with system.open_input_file(path) as source:
                    yield from summary(TokenFile(source), start)

    return spread.mapInArrow(run, schema)
