"""Token-id files: one independent zstandard frame for each document, with a trailing seek table.

A file holds, in this order:

* for each document one frame with its token ids, as little-endian unsigned
  integers of 16 bits where the vocabulary allows, else of 32;
* a skippable frame that lists the documents' ids (and the width of a token id);
* a skippable frame with the seek table of the public seekable format: compressed
  size, plain size and checksum of every frame.

So ordinary zstandard tools can unpack a file, and a reader that wants a few
documents reads the tail, then only their frames.  Documents lie in ascending order
of ``doc_id`` over all files, nulls first.  A null text has only the end token;
repeated rows are written one by one.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import keep, partitions
from forecourt.session import scratch_path

DIRECTORY_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CACHED_WORDS = 1_600_000  # per worker; about 200 bytes each
READ_BYTES = 8 << 20
LAST_MARK = re.compile(rb"(?<=[a-z0-9])([.,])(?![^\t-\r ])")


def checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary stream."""

    def __init__(self, out, vocabulary_size: int) -> None:
        self.out, self.kind = out, np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
        self.pack = zstandard.ZstdCompressor(level=1).compress
        self.frames, self.ids, self.nulls = array("I"), array("q"), 0

    def add(self, doc_id: int | None, token_ids: array) -> None:
        plain = np.frombuffer(token_ids, np.uint32).astype(self.kind).tobytes()
        frame = self.pack(plain)
        self.out.write(frame)
        self.frames.extend((len(frame), len(plain), checksum(plain)))
        self.ids.append(doc_id or 0)
        self.nulls += doc_id is None

    def finish(self) -> None:
        listed = struct.pack("<BI", self.kind.itemsize, self.nulls) + zstandard.compress(self.ids.tobytes())
        self.out.write(struct.pack("<II", DIRECTORY_MAGIC, len(listed)) + listed)
        table = self.frames.tobytes() + struct.pack("<IBI", len(self.ids), 0x80, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)


class TokenFileReader:
    """Reads documents from a stream that can seek."""

    def __init__(self, source) -> None:
        self.source = source
        end = source.size()
        n, _, magic = struct.unpack("<IBI", self._bytes(end - 9, 9))
        if magic != FOOTER_MAGIC:
            raise ValueError("not a token file: it has no seek table")
        table_at = end - 9 - 12 * n
        self.frames = np.frombuffer(self._bytes(table_at, 12 * n), "<u4").reshape(n, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 0], dtype=np.int64)])
        listed = self._bytes(int(self.starts[-1]) + 8, table_at - 8 - int(self.starts[-1]) - 8)
        width, nulls = struct.unpack("<BI", listed[:5])
        self.kind = f"<u{width}"
        ids = np.frombuffer(zstandard.decompress(listed[5:]), "<i8").tolist()
        self.doc_ids = [None] * nulls + ids[nulls:]
        self.unpack = zstandard.ZstdDecompressor().decompress

    def _bytes(self, start: int, length: int) -> bytes:
        self.source.seek(start)
        return self.source.read(length)

    def read(self, places: Iterable[int]) -> Iterator[tuple[int | None, np.ndarray]]:
        """The documents at the given ascending places, and no other frames but those between close neighbours."""
        held, low = b"", 0
        for k in places:
            start, size = int(self.starts[k]), int(self.frames[k, 0])
            if not low <= start <= start + size <= low + len(held):
                held, low = self._bytes(start, max(size, min(READ_BYTES, int(self.starts[-1]) - start))), start
            plain = self.unpack(held[start - low : start - low + size])
            if checksum(plain) != self.frames[k, 2]:
                raise ValueError(f"frame {k} is damaged: its checksum differs")
            yield self.doc_ids[k], np.frombuffer(plain, self.kind).astype("<u4")

    def find(self, doc_ids: Iterable[int]) -> Iterator[tuple[int | None, np.ndarray]]:
        wanted = set(doc_ids)
        return self.read(k for k, doc_id in enumerate(self.doc_ids) if doc_id in wanted)


class WordTokenizer:
    """Token ids of whole texts, with those of known words kept.

    It suits tokenizers that ignore case and white space and part letters from marks, so
    that a text's ids are those of its words, one after another, and a full stop or comma
    that ends a word is a word of its own.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.size = self.tokenizer.get_vocab_size()
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> Iterator[array]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        texts = [LAST_MARK.sub(rb" \1", text.lower()).split() for text in texts]
        words = list(chain.from_iterable(texts))
        parts = list(map(self.known.get, words))
        if missing := [k for k, part in enumerate(parts) if part is None]:
            new = list({words[k] for k in missing})
            found = self.tokenizer.encode_batch_fast([word.decode("utf-8", "replace") for word in new], add_special_tokens=False)
            self.known.update((word, array("I", x.ids).tobytes()) for word, x in zip(new, found, strict=True))
            for k in missing:
                parts[k] = self.known[words[k]]
        start = 0
        for text in texts:
            yield array("I", b"".join(parts[start : start + len(text)]))
            start += len(text)


@lru_cache(maxsize=2)
def shipped_tokenizer(name: str) -> WordTokenizer:
    """The tokenizer whose file the session has sent to the executors."""
    return WordTokenizer(SparkFiles.get(name))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode all documents into files in ``folder``, a path that all executors reach.

    Returns the list of files, in order: ``part``, ``path``, ``n_docs``, ``n_tokens``.
    A task that runs again writes a file of a new name, and the list holds only the
    files of the tasks that counted.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = shipped_tokenizer(name), TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, n_tokens = f"part-{part:06d}-{uuid.uuid4().hex[:8]}.tokens", 0
        with store.open_output_stream(f"{base}/{path}") as out:
            writer = TokenFileWriter(out, tokenizer.size)
            for batch in batches:
                for start in range(0, len(batch), 256):
                    ids, texts = (column.to_pylist() for column in batch.slice(start, 256).columns)
                    for doc_id, tokens in zip(ids, tokenizer.encode([text or b"" for text in texts]), strict=True):
                        tokens.append(end_id)
                        n_tokens += len(tokens)
                        writer.add(doc_id, tokens)
            writer.finish()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [len(writer.ids)], "n_tokens": [n_tokens]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    ordered = rows.repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id")
    return keep(ordered.mapInArrow(run, "part long, path string, n_docs long, n_tokens long"), "token-files").orderBy("part")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """All documents of the listed files: ``doc_id``, ``start`` (token ids before it,
    over all files), ``n_tokens`` and ``token_ids`` (little-endian, 32 bits each)."""
    listed, before = [], 0
    for row in files.collect():  # one row for each file
        listed.append((row.path, before))
        before += row.n_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for path, start in (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            with store.open_input_file(f"{base}/{path}") as source:
                reader, rows, held = TokenFileReader(source), [], 0
                for doc_id, ids in reader.read(range(len(reader.doc_ids))):
                    rows.append((doc_id, start, len(ids), ids.tobytes()))
                    start, held = start + len(ids), held + len(ids)
                    if held > READ_BYTES // 4:
                        yield document_batch(rows)
                        rows, held = [], 0
                yield document_batch(rows)

    spark = files.sparkSession
    todo = spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)), "path")
    return todo.mapInArrow(run, "doc_id long, start long, n_tokens long, token_ids binary")


def document_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "token_ids": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))


def token_digest(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the documents' token files, read them back and give each document's place and checksum."""
    folder = scratch_path(docs.sparkSession, "tokens")
    files = write_token_files(docs, folder, tokenizer_file, end_id)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
