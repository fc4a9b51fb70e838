"""Token-id files: documents as token ids in independently compressed, checksummed frames.

A file holds the ids of consecutive documents as little-endian unsigned 32-bit integers:

    data frame ... data frame | document index | seek table

Data frames are ordinary Zstandard frames of `FRAME_IDS` ids each, so `zstd -d` gives all ids of a
file. The seek table follows the public "Zstandard seekable format": compressed size, size and
checksum (low half of XXH64) of each frame, in a skippable frame at the end. The document index
lists the ids and lengths of the documents, as a compressed Arrow stream in another skippable
frame. A reader fetches the tail of a file, then only those frames that hold the documents asked
for.

`write` sorts documents by id over the cluster and lets each task write one file, under a name of
its own for each attempt, through the file system that the folder's URI names. The manifest lists
only the files of attempts that succeeded, so lost executors and repeated tasks do no harm.
"""

from __future__ import annotations

import io
import json
import os
import string
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import Any
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mainbank.llm.tables import held, map_batches

FRAME_IDS = 1 << 18
INDEX_MAGIC = 0x184D2A50
SEEK_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")
_HEADER = struct.Struct("<II")
#: Words whose ids a Python worker remembers, and the length up to which it does (about 90 MB).
KNOWN_WORDS = 500_000
KNOWN_WORD_CHARS = 40
#: Words that the tokenizer gets at a time, since what it returns takes far more room than the ids.
PORTION = 512
MANIFEST = "part int, file string, documents long, tokens long"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _tokenizers(definition: str) -> tuple[Tokenizer, Tokenizer]:
    """The tokenizer, and one for runs of lower-case letters, which need no normalising or splitting."""
    parts = json.loads(definition)
    steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [parts["pre_tokenizer"]])
    to_bytes = {"type": "Sequence", "pretokenizers": [step for step in steps if step and step["type"] == "ByteLevel"]}
    return Tokenizer.from_str(definition), Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": to_bytes}))


def _packed(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    for at in range(0, len(texts), PORTION):
        ids = [encoding.ids for encoding in tokenizer.encode_batch_fast(texts[at : at + PORTION], add_special_tokens=False)]
        packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = np.cumsum([0, *map(len, ids)]) * 4
        yield from (packed[start:end] for start, end in pairwise(ends.tolist()))


class WordEncoder:
    """Encodes texts word by word, remembering the ids of the words it has met.

    Right only for tokenizers that bring text to NFC and lower case, whose tokens span neither white space
    nor the place where letters end and punctuation begins, and that drop the white space.
    """

    def __init__(self, definition: str):
        self._tokenizer, self._letters = _tokenizers(definition)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {"": b""}

    def _lowered(self, text: str) -> str | None:
        """The text as the tokenizer sees it, or None if it has to see the text itself."""
        lower = text.lower()
        # The lower case of a capital sigma depends on the letters around it, and the tokenizer does not look at them.
        plain = "\N{GREEK CAPITAL LETTER SIGMA}" not in text and not any(token in lower for token in self._special)
        return lower if plain and is_normalized("NFC", text) and is_normalized("NFC", lower) else None

    def _learn(self, words: set[str]) -> None:
        """Most new words are letters with a mark behind them; the letters are often known."""
        letters, others, marked = set(), set(), []
        for word in words:
            run = word.rstrip(string.punctuation)
            if not run.isalpha():
                others.add(word)
                continue
            letters.add(run)
            if len(run) < len(word):
                marks = word[len(run) :]
                others.add(marks)
                marked.append((word, run, marks))
        known = self._known
        for tokenizer, new in ((self._letters, list(letters.difference(known))), (self._tokenizer, list(others.difference(known)))):
            known.update(zip(new, _packed(tokenizer, new)))
        known.update([(word, known[run] + known[marks]) for word, run, marks in marked])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        if len(self._known) > KNOWN_WORDS:
            self._known = {"": b""}
        lowered = [self._lowered(text) for text in texts]
        split = [None if text is None else text.replace("\n", " ").split(" ") for text in lowered]
        new = set().union(*filter(None, split)).difference(self._known)
        self._learn(new)
        known = self._known
        result = [next(_packed(self._tokenizer, [text])) if words is None else b"".join(map(known.__getitem__, words)) for text, words in zip(texts, split)]
        for word in new:
            if len(word) > KNOWN_WORD_CHARS:
                del known[word]
        return result


def _encoder(definition: str) -> WordEncoder:
    """For a task, which has one core: threads of the tokenizer would only cost time and memory."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


class _FileWriter:
    def __init__(self, sink: Any):
        self._sink = sink
        self._pending = bytearray()
        self._frames: list[tuple[int, int, int]] = []
        self._ids: list[pa.Array] = []
        self._lengths: list[int] = []
        self._pack = zstandard.ZstdCompressor(level=3)

    def add(self, ids: pa.Array, encoded: list[bytes]) -> None:
        self._ids.append(ids)
        for document in encoded:
            self._lengths.append(len(document) // 4)
            self._pending += document
            while len(self._pending) >= 4 * FRAME_IDS:
                self._frame(bytes(self._pending[: 4 * FRAME_IDS]))
                del self._pending[: 4 * FRAME_IDS]

    def _frame(self, data: bytes) -> None:
        packed = self._pack.compress(data)
        self._frames.append((len(packed), len(data), _checksum(data)))
        self._sink.write(packed)

    def close(self) -> tuple[int, int]:
        """Writes the rest; returns the numbers of documents and ids."""
        if self._pending:
            self._frame(bytes(self._pending))
        index = io.BytesIO()
        table = pa.table({"doc_id": pa.chunked_array(self._ids, pa.int64()), "n_tokens": pa.array(self._lengths, pa.int64())})
        with pa.ipc.new_stream(index, table.schema) as stream:
            stream.write_table(table)
        packed = self._pack.compress(index.getvalue())
        self._sink.write(_HEADER.pack(INDEX_MAGIC, len(packed)) + packed)
        entries = np.array(self._frames, _ENTRY).tobytes()
        self._sink.write(_HEADER.pack(SEEK_MAGIC, len(entries) + _FOOTER.size) + entries)
        self._sink.write(_FOOTER.pack(len(self._frames), HAS_CHECKSUMS, FOOTER_MAGIC))
        return len(self._lengths), sum(self._lengths)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source: Any):
        """source: an open binary file that can seek."""
        self._source = source
        source.seek(0, io.SEEK_END)
        end = source.tell()
        frames, flags, magic = _FOOTER.unpack(self._read(end - _FOOTER.size, _FOOTER.size))
        if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file with frame checksums")
        table = end - _FOOTER.size - frames * _ENTRY.itemsize
        self._frames = np.frombuffer(self._read(table, frames * _ENTRY.itemsize), _ENTRY)
        self._at = np.concatenate(([0], np.cumsum(self._frames["packed"], dtype=np.int64)))
        index = int(self._at[-1])
        packed = self._read(index + _HEADER.size, table - _HEADER.size - index - _HEADER.size)
        self.index: pa.Table = pa.ipc.open_stream(zstandard.decompress(packed)).read_all()
        self._ends = np.concatenate(([0], np.cumsum(self.index["n_tokens"].to_numpy(), dtype=np.int64)))

    def _read(self, at: int, size: int) -> bytes:
        self._source.seek(at)
        return self._source.read(size)

    def _frame(self, number: int) -> bytes:
        packed, size, checksum = (int(x) for x in self._frames[number])
        data = zstandard.ZstdDecompressor().decompress(self._read(int(self._at[number]), packed), max_output_size=size)
        if _checksum(data) != checksum:
            raise ValueError(f"frame {number} is damaged")
        return data

    def documents(self, positions: Iterable[int] | None = None) -> Iterator[bytes]:
        """Packed ids of the documents at the given positions (all by default), each frame read once."""
        held, data = -1, b""
        for position in range(len(self.index)) if positions is None else positions:
            start, end = 4 * int(self._ends[position]), 4 * int(self._ends[position + 1])
            parts = []
            for number in range(start // (4 * FRAME_IDS), -(-end // (4 * FRAME_IDS))):
                if number != held:
                    held, data = number, self._frame(number)
                base = number * 4 * FRAME_IDS
                parts.append(data[max(0, start - base) : end - base])
            yield b"".join(parts)


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes all documents as token files below folder, in ascending order of id.

    tokenizer is the JSON definition of a tokenizer whose tokens do not span white space. end_id
    follows the ids of each document; a null or empty text has that id alone. Rows without an id
    come first, rows with equal ids are all kept, in order of their text. Other columns are not
    read. Returns the manifest (part, file, documents, tokens), itself a table below folder.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)
    last = np.array([end_id], "<u4").tobytes()

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        writer = sink = None
        encoder = held("encoder", lambda: _encoder(definition.value))
        for batch in batches:
            if writer is None:
                system, path = pafs.FileSystem.from_uri(folder)
                system.create_dir(path, recursive=True)
                name = f"part-{part:06d}-{uuid.uuid4().hex}.ids.zst"
                sink = system.open_output_stream(f"{path}/{name}", compression=None)
                writer = _FileWriter(sink)
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                texts = [text or "" for text in piece.column(1).to_pylist()]
                writer.add(piece.column(0), [ids + last for ids in encoder.encode(texts)])
        if writer:
            documents, tokens = writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "file": [name], "documents": [documents], "tokens": [tokens]}
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(rows, files, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_back(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files that write made.

    start counts the ids of all documents before it over all files.
    """
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                with system.open_input_file(f"{path}/{name}") as source:
                    file = TokenFile(source)
                    lengths = file.index["n_tokens"].to_numpy()
                    sums = [zlib.crc32(ids) for ids in file.documents()]
                    yield from pa.table(
                        {
                            "doc_id": file.index["doc_id"],
                            "start": start + np.cumsum(lengths) - lengths,
                            "n_tokens": lengths,
                            "ids_crc32": pa.array(sums, pa.int64()),
                        }
                    ).to_batches()

    each = max(1, manifest.count())
    return map_batches(files.repartition(each), rows, "doc_id long, start long, n_tokens long, ids_crc32 long")
