"""Files of token ids that can be read document by document.

A file holds one range of documents, in ascending order of id:

* the ids of all its documents as one stream of unsigned 16- or 32-bit
  little-endian numbers, cut every 65,536 ids into independent zstandard frames;
* a skippable frame with the index: JSON with the width of an id and the number
  of documents, then (zstandard) their ids, token counts and null marks;
* a skippable frame with zstandard's public seek table: the packed size, size
  and checksum (low 32 bits of XXH64) of every frame before it.

Any zstandard tool unpacks the whole stream; :func:`read_documents` unpacks only
the frames that the wanted documents touch, and checks their sums.

A retried or doubled task writes a file of its own name; only those named in the
folder's manifest count.  Null texts count as empty, each document ends with
``end_id``, and repeated ids keep all their documents.
"""

from __future__ import annotations

import json
import os
import struct
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from sparkwright.llm.tables import documents
from sparkwright.llm.tokens import encoder, read_definition
from sparkwright.session import fresh_dir, ship_package

FRAME_IDS = 1 << 16
SEEK_MAGIC, SKIP_MAGIC, TABLE_MAGIC = 0x8F92EAB1, 0x184D2A50, 0x184D2A5E


def _files(folder: str):
    """The folder's file system, and its path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


class TokenWriter:
    """Writes one file, frame by frame."""

    def __init__(self, out, wide: bool):
        import zstandard

        self.out, self.kind = out, "<u4" if wide else "<u2"
        self.packer = zstandard.ZstdCompressor(level=3)
        self.seeks: list[bytes] = []
        self.waiting: list[np.ndarray] = []
        self.held = self.total = 0
        self.docs: list[int | None] = []
        self.counts: list[int] = []

    def _frame(self, data: bytes) -> None:
        import xxhash

        packed = self.packer.compress(data)
        self.out.write(packed)
        self.seeks.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc: int | None, ids: bytes) -> None:
        """Append a document, its ids given as unsigned 32-bit little-endian numbers."""
        self.docs.append(doc)
        self.counts.append(len(ids) // 4)
        self.waiting.append(np.frombuffer(ids, "<u4").astype(self.kind))
        self.held += self.counts[-1]
        self.total += self.counts[-1]
        if self.held >= FRAME_IDS:
            self._flush(self.held - self.held % FRAME_IDS)

    def _flush(self, upto: int) -> None:
        stream = np.concatenate(self.waiting) if self.waiting else np.zeros(0, self.kind)
        for i in range(0, upto, FRAME_IDS):
            self._frame(stream[i:min(i + FRAME_IDS, upto)].tobytes())
        self.waiting, self.held = [stream[upto:].copy()], self.held - upto

    def close(self) -> None:
        if self.held:
            self._flush(self.held)
        head = json.dumps({"ids": self.kind, "documents": len(self.docs)}).encode()
        index = self.packer.compress(np.array([d or 0 for d in self.docs], "<i8").tobytes()
                                     + np.array(self.counts, "<i8").tobytes()
                                     + np.array([d is None for d in self.docs], "u1").tobytes())
        body = struct.pack("<I", len(head)) + head + index
        self.out.write(struct.pack("<II", SKIP_MAGIC, len(body)) + body)
        self.seeks.append(struct.pack("<III", len(body) + 8, 0, 0))
        table = b"".join(self.seeks) + struct.pack("<IBI", len(self.seeks), 0x80, SEEK_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)


class TokenReader:
    """Reads documents of one file; unpacks a frame when a document in it is asked for."""

    def __init__(self, source):
        import zstandard

        self.source, self.unpacker = source, zstandard.ZstdDecompressor()
        size = source.size()
        n, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEK_MAGIC or flags != 0x80:
            raise ValueError("no seek table at the end of the token file")
        table = np.frombuffer(self._at(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3)
        self.sizes, self.sums = table[:-1, 1].astype("int64"), table[:-1, 2]
        ends = table[:, 0].astype("int64").cumsum()
        self.spots = np.concatenate([[0], ends])
        body = self._at(int(self.spots[-2]) + 8, int(table[-1, 0]) - 8)
        at = 4 + struct.unpack("<I", body[:4])[0]
        head = json.loads(body[4:at])
        self.kind, many = np.dtype(head["ids"]), head["documents"]
        index = self.unpacker.decompress(body[at:])
        self.docs = np.frombuffer(index, "<i8", many)
        self.counts = np.frombuffer(index, "<i8", many, 8 * many)
        self.nulls = np.frombuffer(index, "u1", many, 16 * many).astype(bool)
        self.starts = np.concatenate([[0], self.counts.cumsum()])
        self._last = (-1, np.zeros(0, self.kind))

    def _at(self, start: int, n: int) -> bytes:
        self.source.seek(start)
        return self.source.read(n)

    def frame(self, i: int) -> np.ndarray:
        import xxhash

        if self._last[0] != i:
            start, end = int(self.spots[i]), int(self.spots[i + 1])
            data = self.unpacker.decompress(self._at(start, end - start), max_output_size=int(self.sizes[i]))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.sums[i]:
                raise ValueError(f"frame {i} of the token file is damaged")
            self._last = (i, np.frombuffer(data, self.kind))
        return self._last[1]

    def ids(self, row: int) -> np.ndarray:
        """The ids of the file's document number ``row``, as unsigned 32-bit numbers."""
        start, end = int(self.starts[row]), int(self.starts[row + 1])
        parts = [self.frame(i)[max(0, start - i * FRAME_IDS):end - i * FRAME_IDS]
                 for i in range(start // FRAME_IDS, (end - 1) // FRAME_IDS + 1)]
        return np.concatenate(parts).astype("<u4")


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents in ascending order of id to token files in a new ``folder``.

    ``tokenizer`` is the definition, as read from a ``tokenizers`` file.
    Returns the manifest: part, file, documents and tokens of each file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    store, path = _files(folder)
    store.create_dir(path, recursive=True)

    def write(batches):
        store, path = _files(folder)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        words, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            file = TokenWriter(out, words.wide)
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    file.add(doc, words.encode(text.as_py() or "") + end)
            file.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": len(file.docs), "tokens": file.total}])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "part long, file string, documents long, tokens long")
     .write.parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """Rows (doc_id, start, ids): documents of a folder written by :func:`write_tokens`.

    ``start`` counts the ids of all documents before it, ``ids`` holds unsigned
    32-bit little-endian numbers.  With ``wanted``, only the frames that those
    documents touch are unpacked.
    """
    ship_package(spark)
    files = spark.read.parquet(f"{folder}/manifest").orderBy("part").collect()
    starts = np.cumsum([0, *(f["tokens"] for f in files)]).tolist()
    rows = [(f["file"], start) for f, start in zip(files, starts) if f["documents"]]
    asked = None if wanted is None else np.array(sorted(wanted), "int64")

    def read(batches):
        store, path = _files(folder)
        for batch in batches:
            for name, first in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{path}/{name}") as source:
                    file = TokenReader(source)
                    found = np.arange(len(file.docs)) if asked is None else np.flatnonzero(np.isin(file.docs, asked) & ~file.nulls)
                    for i in range(0, len(found), 256):
                        some = found[i:i + 256]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(file.docs[some], mask=file.nulls[some]), pa.array(file.starts[some] + first),
                             pa.array([file.ids(r).tobytes() for r in some.tolist()], pa.binary())],
                            ["doc_id", "start", "ids"])

    table = spark.createDataFrame(rows, "file string, first long").repartition(max(1, len(rows)))
    return table.mapInArrow(read, "doc_id long, start long, ids binary")


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and sum up what each holds."""
    folder = fresh_dir(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(documents(spark, data_dir), folder, read_definition(path))
    return read_documents(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
