"""Texts as binary files of token ids, and the way back.

A file holds the ids of its documents end to end, in blocks of ``BLOCK`` ids.
A block keeps its smallest id and, for every id, the difference to it, packed
at a width that fits most of them; the few that need more bits follow as
exceptions, each with its place.  Behind the blocks stand the place of every
block, the documents' ids and lengths, and three counts:

    block       minimum u32, width u8, exceptions u16, packed low bits,
                places u16[exceptions], high bits u32[exceptions]
    file        blocks, block starts u64[], doc_ids i64[], has_id u8[],
                lengths i64[], then blocks u64, documents u64, ids u64
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from cohortcast.session import materialize, new_work_dir

BLOCK = 4096
#: The width of a block fits this share of its ids.
FITTING = 0.95
_HEAD, _TAIL = "<IBH", "<QQQ"
#: A text may be cut after a run of letters and digits, and before white space
#: that follows other characters: no token of a byte-level tokenizer spans such
#: a place.
_PIECE = re.compile(r"\s*[^\W_]+|\s*(?:[^\w\s]|_)+(?:[^\W_]+)?|\s+")
#: Distinct pieces whose ids are remembered; beyond them the memory starts anew.
_KNOWN_PIECES = 1_000_000


def pack_block(ids: np.ndarray) -> bytes:
    """Up to ``BLOCK`` ids as one patched frame-of-reference block."""
    low = int(ids.min())
    above = (ids - np.uint32(low)).astype("<u4")
    width = int(np.partition(above, k := int((len(ids) - 1) * FITTING))[k]).bit_length()
    places = np.flatnonzero(above >> np.uint64(width)).astype("<u2")
    bits = np.unpackbits(above.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width)
    high = (above[places] >> np.uint64(width)).astype("<u4")
    return (struct.pack(_HEAD, low, width, len(places)) + np.packbits(bits, bitorder="little").tobytes()
            + places.tobytes() + high.tobytes())


def unpack_block(data: memoryview, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    low, width, exceptions = struct.unpack_from(_HEAD, data)
    at = struct.calcsize(_HEAD)
    size = -(-n * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), bitorder="little", count=n * width)
    padded = np.zeros((n, 32), np.uint8)
    padded[:, :width] = bits.reshape(n, width)
    ids = np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)
    places = np.frombuffer(data, "<u2", exceptions, at + size)
    ids[places] |= np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(low)


class PieceIds(dict):
    """Token ids of pieces of text as bytes, each asked of the tokenizer once."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class Encoder:
    """Token ids of whole texts as little-endian 32-bit integers.

    Texts are cut into short pieces, and the tokenizer sees every distinct
    piece once: the ids are those of the whole text.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known = PieceIds(self.tokenizer)
        # Names of special tokens stand for one id each and are never cut.
        names = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, names)) or "(?!)")

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            text = text or ""
            pieces = [text] if self.special.search(text) else _PIECE.findall(text)
            yield b"".join(map(self.known.__getitem__, pieces))
            if len(self.known) > _KNOWN_PIECES:
                self.known.clear()


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a worker process, with what it has learned."""
    return Encoder(tokenizer)


def arrow_uri(folder: str) -> str:
    """A folder's address as Arrow names it: ``s3a`` and ``s3n`` are Hadoop's names for S3."""
    return re.sub("^s3[an]://", "s3://", folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      file_bytes: int = 32 << 20) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files under ``folder``.

    ``tokenizer`` is the text of a tokenizer file; every document ends with
    ``end_id``.  Files cover consecutive ranges of ``doc_id``, null first, each
    about ``file_bytes`` of text.  Returns ``(file, path, start, documents,
    ids)`` in a stored table, with the number of ids in all earlier files as
    ``start``.  A task that runs again writes a file of its own; the table
    names the files that count.  A null text is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("doc_id"), F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        target, root = fs.FileSystem.from_uri(arrow_uri(folder))
        path = f"{root}/ids-{task.partitionId():06d}-{task.taskAttemptId()}.pfor"
        encoder, doc_ids, lengths, starts = shared_encoder(tokenizer), [], [], []
        end, rest = np.array([end_id], "<u4").tobytes(), b""
        target.create_dir(root)
        with target.open_output_stream(path) as out:
            def put(ids: bytes, all_of_it: bool) -> bytes:
                at = 0
                while at < len(ids) and (all_of_it or len(ids) - at >= 4 * BLOCK):
                    starts.append(out.tell())
                    out.write(pack_block(np.frombuffer(ids[at:at + 4 * BLOCK], "<u4")))
                    at += 4 * BLOCK
                return ids[at:]

            for batch in batches:
                doc_ids += batch.column("doc_id").to_pylist()
                for start in range(0, batch.num_rows, 500):
                    encoded = []
                    for ids in encoder.encode(batch.column("text").slice(start, 500).to_pylist()):
                        encoded += [ids, end]
                        lengths.append(len(ids) // 4 + 1)
                    rest = put(b"".join([rest, *encoded]), False)
            put(rest, True)
            out.write(np.array(starts, "<u8").tobytes())
            out.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes())
            out.write(np.array([x is not None for x in doc_ids], np.uint8).tobytes())
            out.write(np.array(lengths, "<i8").tobytes())
            out.write(struct.pack(_TAIL, len(starts), len(doc_ids), sum(lengths)))
        yield pa.RecordBatch.from_pydict({
            "file": [task.partitionId()], "path": [path], "documents": [len(doc_ids)],
            "ids": [sum(lengths)]})

    written = materialize(
        docs.repartitionByRange(max(1, -(-size // file_bytes)), *order).sortWithinPartitions(*order)
        .mapInArrow(write, "file long, path string, documents long, ids long"), "token-files")
    # One row per file: a running sum over the list of files.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_file(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, their lengths and all token ids of one file."""
    view = memoryview(data)
    blocks, documents, n = struct.unpack_from(_TAIL, view, len(view) - struct.calcsize(_TAIL))
    at = len(view) - struct.calcsize(_TAIL) - 17 * documents - 8 * blocks
    starts = np.frombuffer(view, "<u8", blocks, at)
    doc_ids = np.frombuffer(view, "<i8", documents, at := at + 8 * blocks)
    has_id = np.frombuffer(view, np.uint8, documents, at := at + 8 * documents)
    lengths = np.frombuffer(view, "<i8", documents, at + documents)
    ids = np.empty(n, np.uint32)
    for k, start in enumerate(starts):
        part = ids[k * BLOCK:(k + 1) * BLOCK]
        part[:] = unpack_block(view[int(start):], len(part))
    return [int(x) if y else None for x, y in zip(doc_ids, has_id)], lengths, ids


def token_documents(files: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` per document, read back from the
    files that :func:`write_token_files` listed."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, _ = fs.FileSystem.from_uri(arrow_uri(folder))
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with source.open_input_file(path) as file:
                    doc_ids, lengths, ids = read_token_file(file.read())
                ends = np.cumsum(lengths)
                ids = ids.astype("<u4", copy=False)
                sums = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(first + ends - lengths, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(1, files.count())
    return (files.select("path", "start").repartition(n, "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_table(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files in the shared work folder and return what
    :func:`token_documents` reads from them."""
    folder = new_work_dir(docs.sparkSession, "token-ids")
    with open(tokenizer_file, encoding="utf-8") as file:
        files = write_token_files(docs, folder, file.read(), end_id)
    return token_documents(files, folder)
