"""Token ids of documents in seekable, compressed files.

A file is a sequence of Zstandard frames. Each document is a frame of its own,
holding its ids as little-endian unsigned 32-bit integers. Two skippable
frames close the file: the documents' ids, and a seek table with the
compressed size, the plain size and a checksum of every frame. A reader finds
the table from the file's end and decompresses only the documents it wants.
Any Zstandard tool reads the whole file as one stream of ids.

Files are written and read by Spark, so they can lie in any store it knows.
Its text writer puts a separator after each frame, here an empty skippable frame.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arborcast.llm.expressions import text_or_empty
from arborcast.session import work_dir
from arborcast.sources.tables import read_table

SEPARATOR = "P*M\x18\x00\x00\x00\x00"  # an empty skippable frame
INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
SPACE = "\u0120"  # how byte-level vocabularies write a space
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# A Python worker keeps the ids of at most this many different words; the first ones it meets are the common ones.
MAX_CACHED_WORDS = 400_000


class WordEncoder:
    """Ids of texts as bytes, for a byte-level tokenizer that splits before single spaces.

    No token of such a tokenizer goes across a single space between two other
    characters, though one may start with it. So each different word is
    encoded once, and a text's ids are those of its words in a row. A text
    with other white space beside a space is cut only where this holds.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}  # by the word without the space before it
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens_word = np.zeros(max(tokens.values()) + 1, bool)
        self.opens_word[[i for token, i in tokens.items() if token.startswith(SPACE)]] = True

    def _ids(self, parts: list[str]) -> list[bytes]:
        ids = [c.ids for c in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        whole = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = [4 * n for n in accumulate(map(len, ids), initial=0)]
        return [whole[a:b] for a, b in pairwise(ends)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it.

        Many words go through the tokenizer as one text; a token that begins
        with a space begins a word.
        """
        runs = [" " + " ".join(words[i:i + 128]) for i in range(0, len(words), 128)]
        ids = np.fromiter(chain.from_iterable(c.ids for c in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)), "<u4")
        starts = np.flatnonzero(self.opens_word[ids])
        if len(starts) != len(words):
            return self._ids([" " + w for w in words])
        whole, ends = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return [whole[a:b] for a, b in pairwise(ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as little-endian unsigned 32-bit integers."""
        split = [t.split(" ") for t in texts]
        new = list(set().union(*(s[1:] for s in split)).difference(self.known))
        # A part that is empty or has white space at its edge can't stand by itself.
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        self.known.update(zip(plain, self._word_ids(plain)))
        firsts = self._ids([s[0] for s in split])
        encoded = [self._joined(text, first, s) for text, first, s in zip(texts, firsts, split)]
        if len(self.known) > MAX_CACHED_WORDS:
            for word in plain:
                del self.known[word]
        return encoded

    def _joined(self, text: str, first: bytes, split: list[str]) -> bytes:
        if split[0][-1:].isspace() or not split[0] and len(split) > 1:
            return self._by_safe_cuts(text)
        try:
            return first + b"".join(map(self.known.__getitem__, split[1:]))
        except KeyError:
            return self._by_safe_cuts(text)

    def _by_safe_cuts(self, text: str) -> bytes:
        first, *rest = SAFE_CUT.split(text)
        return b"".join(self._ids([first, *[" " + w for w in rest]]))


SAFE_CUT = re.compile(r"(?<!\s) (?!\s)")


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file; a Python worker keeps it from one task to the next."""
    return WordEncoder(path)


def skippable(magic: int, body: bytes) -> bytes:
    """A frame that decompressors pass over."""
    return struct.pack("<II", magic, len(body)) + body


def frame_file(encoded: Iterable[tuple[int | None, bytes]]) -> Iterator[bytes]:
    """The pieces of a file for documents given as (document id, ids): frames, index and seek table."""
    compressor, keys, entries = zstandard.ZstdCompressor(level=1), [], []
    for key, ids in encoded:
        frame = compressor.compress(ids)
        keys.append(-1 if key is None else key)
        entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        yield frame
    if entries:
        yield skippable(INDEX_MAGIC, np.array(keys, "<i8").tobytes())
        yield skippable(TABLE_MAGIC, np.array(entries, "<u4").tobytes() + struct.pack("<IBI", len(entries), 0x80, FOOTER_MAGIC))


class TokenFile:
    """A file's documents, each decompressed when asked for."""

    def __init__(self, content: bytes):
        gap = len(SEPARATOR)
        self.content, end = memoryview(content), len(content) - gap
        count, _, magic = struct.unpack("<IBI", self.content[end - 9:end])
        if magic != FOOTER_MAGIC:
            raise ValueError("the file has no seek table at its end; it is damaged or not of this format")
        table = end - 9 - 12 * count
        self.entries = np.frombuffer(self.content[table:end - 9], "<u4").reshape(count, 3)
        index = table - 8 - gap - 8 * count
        self.keys = np.frombuffer(self.content[index:index + 8 * count], "<i8")
        self.starts = np.concatenate(([0], np.cumsum(self.entries[:, 0].astype(np.int64) + gap)))
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.keys)

    def ids(self, k: int) -> bytes:
        """The ids of the file's document number ``k``, checked against its checksum."""
        start, (size, plain, checksum) = int(self.starts[k]), map(int, self.entries[k])
        ids = self.decompressor.decompress(self.content[start:start + size], max_output_size=max(plain, 1))
        if len(ids) != plain or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {int(self.keys[k])}: its frame doesn't match its checksum")
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> str:
    """Write the documents' ids below ``path`` in ascending order of ``id_col``, each with an end id.

    File names follow that order too. A null text counts as empty and has only
    the end id. Rows that repeat an id are written one by one; a null id comes
    first and is stored as -1. An empty table gives files without documents.
    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer).encode, struct.pack("<I", END_ID)

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    for key, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                        yield key, ids + end

        held: list[bytes] = []
        size = 0
        for piece in frame_file(encoded()):
            held.append(piece)
            size += len(piece)
            if size > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])

    pieces = ordered.mapInArrow(write, "value binary")
    pieces.select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR).text(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files below ``path``: its id, the ids before it, its ids' number and CRC-32."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                if not len(content.as_buffer()):
                    continue
                file = TokenFile(content.as_buffer())
                sizes = file.entries[:, 1].astype(np.int64) // 4
                crcs = np.fromiter((zlib.crc32(file.ids(k)) for k in range(len(file))), np.int64, len(file))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(file), pa.string()), pa.array(file.keys, pa.int64()),
                     pa.array(np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(crcs)],
                    ["path", "id", "before", "n_tokens", "ids_crc32"])

    listed = f"{work_dir(spark, 'tokens')}/documents"
    files.mapInArrow(read, "path string, id long, before long, n_tokens long, ids_crc32 long").write.parquet(listed)
    found = spark.read.parquet(listed)
    number = F.regexp_extract("path", r"part-([0-9]+)[^/]*$", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("path").agg(F.sum("n_tokens").alias("total")).select(
        "path", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_start"))
    return found.join(starts, "path").select("id", (F.col("_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids and list what the files hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = write_token_files(read_table(spark, data_dir, "documents"), f"{work_dir(spark, 'tokens')}/ids", tokenizer)
    return read_token_files(spark, path).withColumnRenamed("id", "doc_id")
