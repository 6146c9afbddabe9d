"""Token ids of documents in seekable, checksummed binary files.

A file holds independent Zstandard frames of about ``frame_bytes`` of ids each
(little-endian 32-bit), a frame listing the documents, and a trailing seek table
in the Zstandard seekable format: compressed size, size and checksum per frame.
Any Zstandard reader can decompress the whole file. :func:`read_documents`
decompresses only the frames that hold the requested documents.

Files are written in ascending ``doc_id`` order, also from file to file. A null
text is an empty document (only its end id). Rows that share a ``doc_id`` are
kept, in order of their texts. A null ``doc_id`` comes first and reads back as null.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barflow.llm.encode import ID, encoder

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
LISTING = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
NO_ID = np.iinfo(np.int64).min
FILES = "file_no int, path string, n_docs long, n_tokens long"
SPANS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to one open file."""

    def __init__(self, out, frame_bytes: int):
        import zstandard

        self.out, self.frame_bytes = out, frame_bytes
        self.pack = zstandard.ZstdCompressor(level=1).compress
        self.entries: list[tuple[int, int, int]] = []
        self.listing: list[tuple[int, int]] = []
        self.held: list[bytes] = []
        self.held_bytes = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.listing.append((NO_ID if doc_id is None else doc_id, len(ids) // ID.itemsize))
        self.held.append(ids)
        self.held_bytes += len(ids)
        if self.held_bytes >= self.frame_bytes:
            self._frame()

    def _frame(self) -> None:
        data = b"".join(self.held)
        packed = self.pack(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), checksum(data)))
        self.held, self.held_bytes = [], 0

    def close(self) -> None:
        if self.held:
            self._frame()
        listing = self.pack(np.array(self.listing, LISTING).tobytes())
        self.out.write(struct.pack("<II", SKIPPABLE, len(listing)) + listing)
        self.entries.append((8 + len(listing), 0, checksum(listing)))
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, frame_bytes: int = 1 << 20) -> DataFrame:
    """Encode (doc_id, text) and write one file per task under ``folder`` (a path or URI all executors share).

    ``tokenizer`` is the tokenizer's JSON text. Each attempt writes a file of its
    own, and only files named in the result count, so a retried task does no
    harm. Store the result before using it: computing it again writes new files.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([end_id], ID).tobytes()
        task = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        path, n_tokens, writer = f"{root}/{task:06d}-{uuid.uuid4().hex}.tokens.zst", 0, None
        for batch in batches:
            if writer is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path, compression=None)
                writer = FrameWriter(out, frame_bytes)
            for i, text in zip(batch["doc_id"], batch["text"]):
                ids = encode([text.as_py()])[0] + end
                writer.add(i.as_py(), ids)
                n_tokens += len(ids) // ID.itemsize
        if writer is not None:
            writer.close()
            out.close()
            name = path.removeprefix(root).lstrip("/")
            yield pa.RecordBatch.from_pydict({
                "file_no": pa.array([task], pa.int32()), "path": [f"{folder.rstrip('/')}/{name}"],
                "n_docs": [len(writer.listing)], "n_tokens": [n_tokens]})

    placed = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return placed.mapInArrow(write, FILES)


def read_documents(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, ids) of a file's documents in order, or only of the ``wanted`` ones; verifies each frame it opens."""
    import zstandard

    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as f:
        size = f.size()

        def at(start: int, length: int) -> bytes:
            f.seek(start)
            return f.read(length)

        n, _, magic = FOOTER.unpack(at(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(at(size - FOOTER.size - n * ENTRY.itemsize, n * ENTRY.itemsize), ENTRY)
        starts = np.concatenate([[0], np.cumsum(table["packed"], dtype=np.int64)])
        unpack = zstandard.ZstdDecompressor().decompress
        listing = at(int(starts[-2]) + 8, int(table["packed"][-1]) - 8)
        if checksum(listing) != table["checksum"][-1]:
            raise ValueError(f"{path}: the list of documents is damaged")
        listing = np.frombuffer(unpack(listing), LISTING)
        ends = np.cumsum(listing["n_tokens"]) * ID.itemsize
        frame_ends = np.cumsum(table["size"][:-1], dtype=np.int64)
        frames = np.searchsorted(frame_ends, ends)
        open_frame, data = -1, b""
        for doc_id, length, end, k in zip(listing["doc_id"].tolist(), (listing["n_tokens"] * ID.itemsize).tolist(),
                                          ends.tolist(), frames.tolist()):
            doc_id = None if doc_id == NO_ID else doc_id
            if wanted is not None and doc_id not in wanted:
                continue
            if k != open_frame:
                data = unpack(at(int(starts[k]), int(table["packed"][k])))
                if checksum(data) != table["checksum"][k]:
                    raise ValueError(f"{path}: frame {k} is damaged")
                open_frame = k
            start = end - length - int(frame_ends[k] - table["size"][k])
            yield doc_id, data[start:start + length]


def token_spans(files: DataFrame) -> DataFrame:
    """Read written files back: where each document starts in the whole id sequence, its length and checksum.

    ``files`` is the stored result of :func:`write_token_files`, one row per file.
    """
    spark = files.sparkSession
    rows, start = [], 0
    for row in sorted(files.collect(), key=lambda r: r.file_no):
        rows.append((row.file_no, row.path, start))
        start += row.n_tokens

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                found = []
                for doc_id, ids in read_documents(path):
                    found.append((doc_id, start, len(ids) // ID.itemsize, zlib.crc32(ids)))
                    start += found[-1][2]
                columns = list(zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = spark.createDataFrame(rows, "file_no int, path string, start long")
    return placed.repartitionByRange(max(1, len(rows)), "file_no").mapInArrow(read, SPANS)
