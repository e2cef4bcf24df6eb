"""Token-id files: Arrow streams of equal-length sequences for random access.

:func:`write_token_files` encodes documents in ascending id order and packs
their ids end to end into sequences of one length.  Each file is an Arrow
stream of record batches with two fixed-size-list columns, ``ids`` and
``mask`` (false where the last sequence is padded), so a reader can map a file
into memory and take sequence *i* without copying.  An index table beside the
files says where each document begins.

Defined cases: a null or empty text is a document of the end id alone; a
repeated id gives one entry per row; an empty table gives no file and an empty
index; input columns other than the id and the text are ignored.  A task that
runs twice writes two files, and the index names only the one that counts.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.shared import share
from tokenizers import Tokenizer

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
CACHE_ENTRIES = 1_000_000

# White space and the run of other characters after it.  A byte-level
# tokenizer never joins a character to white space that follows it, so these
# pieces can be encoded one by one.
PIECE = re.compile(r"\s*\S+|\s+")
# Characters that Python counts as white space and the tokenizer doesn't.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")


class PieceEncoder(dict):
    """Ids of whole texts, kept per white-space-delimited piece.

    The library's result is reproduced piece by piece because most pieces
    recur; the cache is emptied when it is full.  Tokenizers that are not
    byte-level, or that change the text first, encode whole texts.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                         and split.get("use_regex", True) and not spec.get("normalizer")
                         and not spec["model"].get("ignore_merges"))
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        if self.by_piece:
            # how the library writes the bytes of a space and of Latin letters
            self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
                            for c in map(chr, range(0x250)) if c == " " or c.isalpha()}

    def __missing__(self, piece: str) -> bytes:
        word, last = piece[1:], piece[-1]
        if piece[0] == " " and word.isalpha() and max(word) < "\u0250":
            ids = [token.id for token in self.tokenizer.model.tokenize(piece.translate(self.letters))]
        elif len(piece) > 2 and last in ",." and piece[-2].isalpha():
            self[piece] = found = self[piece[:-1]] + self[last]
            return found
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = found = np.array(ids, self.dtype).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned integers of ``dtype``."""
        if not self.by_piece or SEPARATOR_CONTROLS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        if len(self) > CACHE_ENTRIES:
            self.clear()
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri)


class SequenceWriter:
    """Packs ids into equal-length sequences and writes them as an Arrow stream."""

    def __init__(self, folder: str, dtype: str, length: int):
        system, path = open_folder(folder)
        system.create_dir(path)
        self.name = f"tokens-{uuid.uuid4().hex}.arrow"
        self.dtype, self.length, self.pending, self.size, self.written = dtype, length, [], 0, 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(np.dtype(dtype)), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = system.open_output_stream(f"{path}/{self.name}")
        self.stream = pa.ipc.new_stream(self.sink, self.schema)

    def add(self, ids: bytes) -> int:
        """Append one document; returns its first position in the file."""
        first = self.written + self.size
        self.pending.append(ids)
        self.size += len(ids) // np.dtype(self.dtype).itemsize
        if self.size >= self.length * BATCH_SEQUENCES:
            self.flush(self.length * BATCH_SEQUENCES)
        return first

    def flush(self, block: int) -> None:
        """Write all whole blocks of pending ids."""
        ids = np.frombuffer(b"".join(self.pending), self.dtype)
        whole = len(ids) // block * block
        for at in range(0, whole, block):
            self.write(ids[at:at + block], np.ones(block, bool))
        self.pending, self.size, self.written = [ids[whole:].tobytes()], len(ids) - whole, self.written + whole

    def write(self, ids: np.ndarray, mask: np.ndarray) -> None:
        self.stream.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        ids = np.frombuffer(b"".join(self.pending), self.dtype)
        if len(ids):
            padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
            padded[:len(ids)] = ids
            self.write(padded, np.arange(len(padded)) < len(ids))
        self.stream.close()
        self.sink.close()


class TokenFile:
    """Random access to one token file; local files are mapped, not read."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        local = isinstance(system, fs.LocalFileSystem)
        source = pa.memory_map(f"{path}/{name}") if local else system.open_input_file(f"{path}/{name}")
        table = pa.ipc.open_stream(source).read_all()
        self.blocks = [chunk.flatten().to_numpy() for chunk in table["ids"].chunks]
        self.block = len(self.blocks[0]) if self.blocks else 1

    def ids(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from position ``first``: a view unless they cross a batch."""
        parts, end = [], first + count
        for k in range(first // self.block, -(-end // self.block)):
            parts.append(self.blocks[k][max(0, first - k * self.block):end - k * self.block])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                      length: int = SEQUENCE_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode ``docs`` in ascending id order into ``folder`` (shared by all executors).

    Writes ``*.arrow`` token files and a Parquet ``index`` of (id, file, first
    position in the file, n_tokens); every document ends with ``end_id``.
    """
    shared = share(docs.sparkSession, PieceEncoder(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = shared(), None
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            writer = writer or SequenceWriter(folder, encoder.dtype, length)
            firsts, counts = [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "") + end
                firsts.append(writer.add(ids))
                counts.append(len(ids) // len(end))
            yield pa.record_batch([batch.column(0), pa.array([writer.name] * len(counts), pa.string()),
                                   pa.array(firsts, pa.int64()), pa.array(counts, pa.int64())],
                                  ["id", "file", "first", "n_tokens"])
        if writer:
            writer.close()

    (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encode, "id long, file string, first long, n_tokens long")
     .write.parquet(f"{folder}/index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(id, file, first, n_tokens, start): ``start`` counts the ids of all earlier documents."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.min("id").alias("lowest"), F.sum("n_tokens").alias("size"))
    # one row per file, so the running total over all of them is small
    before = files.selectExpr("file", "sum(size) OVER (ORDER BY lowest, file) - size AS before")
    return index.join(before, "file").select("id", "file", "first", "n_tokens",
                                             (F.col("before") + F.col("first")).alias("start"))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document's ids back from the files; adds their crc32 as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for wanted, first, count in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                if wanted != name:
                    name, file = wanted, TokenFile(folder, wanted)
                sums.append(zlib.crc32(file.ids(first, count).astype("<u4").tobytes()))
            yield pa.record_batch([batch.column(0), batch.column(4), batch.column(3), pa.array(sums, pa.int64())],
                                  ["id", "start", "n_tokens", "ids_crc32"])

    return read_index(spark, folder).mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")
