"""Web pages in WARC archives, written and read in parallel.

The writer stores a payload once and refers to it from later pages that have
the same one. The reader splits archives of any size over many tasks. A task
can't tell whether the mark of a record begins one or stands inside a page, so
it takes every mark as a candidate and notes where that record would end, thus
where the next one would start. Following these links from the start of the
file reaches exactly the real records.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arborcast.llm.expressions import text_or_empty
from arborcast.session import work_dir
from arborcast.sources.tables import read_table

MARK = "WARC/1.1\r\n"
END = "\r\n\r\n"

# A payload of at least this many bytes is stored once for all its pages.
MIN_SHARED_BYTES = 100

_LENGTH = re.compile(rb"(?i)(?:^|\r\n)Content-Length: *([0-9]+) *(?:\r\n|$)")
_RECORD = ("type string, record string, target string, refers_to string, payload_digest string, payload_bytes long, "
           "payload binary")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> str:
    """Write one record per page below ``path``.

    Of pages with equal payloads of ``MIN_SHARED_BYTES`` or more, the one with
    the smallest id is a response and the others are revisits that refer to
    it; shorter payloads are responses each time. A null page counts as empty
    and a null address is left out. An empty table gives archives without
    records.
    """
    spark, stored = pages.sparkSession, f"{work_dir(pages.sparkSession, 'payloads')}/shared"
    payload = text_or_empty(html_col)
    digest = F.sha2(payload.cast("binary"), 256)
    (pages.filter(F.octet_length(payload) >= MIN_SHARED_BYTES).select(digest.alias("_shared"), F.col(id_col).alias("id"))
     .groupBy("_shared").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
     .write.parquet(stored))
    listed = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\x00-\x20]", "").alias("url"),
                          payload.alias("payload"), digest.alias("digest"))
    joined = listed.join(spark.read.parquet(stored), F.col("digest") == F.col("_shared"), "left")
    revisit = F.coalesce(F.col("_first") != F.col("id"), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    line = lambda key, value: F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MARK), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", name("id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", F.when(revisit, name("_first"))), F.lit("Content-Type: application/http;msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)
    joined.select(record.alias("value")).write.option("lineSep", END).text(path)
    return path


def parse_record(head: bytes, content: bytes) -> tuple:
    """A record's type, id, address, reference, payload digest, payload size and payload.

    The digest and size are those of the payload itself; for a revisit, which
    has none, they are what its headers say of the full one.
    """
    fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode("utf-8", "replace").split("\r\n"))}
    http, _, payload = content.partition(END.encode())
    kind, digest, size = fields.get("warc-type"), hashlib.sha256(payload).hexdigest(), len(payload)
    if kind == "revisit":
        stated = _LENGTH.search(http)
        digest, size = fields.get("warc-payload-digest", "").removeprefix("sha256:"), int(stated[1]) if stated else None
    return kind, fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest, size, payload


class _Split:
    """The candidates in one split of a file; positions count from the split's first whole piece."""

    def __init__(self, file: str, block: int):
        self.file, self.block, self.at = file, block, 0
        self.next: dict[int, int] = {}
        self.parsed: dict[int, tuple] = {}
        self.open: list[tuple[int, bytes, list[bytes], int]] = []  # place, headers, content so far, bytes missing

    def add(self, piece: bytes) -> None:
        """Take the text after one mark, up to the next."""
        place, self.at = self.at, self.at + len(MARK) + len(piece)
        waiting, self.open = self.open, []
        for start, head, parts, missing in waiting:
            parts.append((MARK.encode() + piece)[:missing])
            self._hold(start, head, parts, missing - len(parts[-1]))
        if place == 0 and self.block == 0:
            return  # what stands before the file's first mark
        head, end, content = piece.partition(END.encode())
        length = _LENGTH.search(head)
        if end and length:
            size = int(length[1])
            self.next[place] = place + len(head) + size + 2 * len(END) + len(MARK)
            self._hold(place, head, [content[:size]], size - len(content[:size]))

    def _hold(self, place: int, head: bytes, parts: list[bytes], missing: int) -> None:
        if missing:
            self.open.append((place, head, parts, missing))
        else:
            self.parsed[place] = parse_record(head, b"".join(parts))

    def rows(self, payloads: bool) -> Iterator[tuple]:
        """A row for the split's length, then one per candidate.

        Candidates are strung into chains. Each row names its chain's first
        candidate, and the first one's row has the place where the chain
        leaves the split or joins an earlier chain.
        """
        yield self.file, self.block, None, self.at, None, *[None] * 7
        chain: dict[int, int] = {}
        for first in self.next:
            place = first
            while place in self.next and place not in chain:
                chain[place] = first
                place = self.next[place]
            if chain[first] == first:
                found = self.parsed.get(first, (None,) * 7)
                yield self.file, self.block, first, place, first, *found[:6], found[6] if payloads else None
            else:
                found = self.parsed.get(first, (None,) * 7)
                yield self.file, self.block, first, None, chain[first], *found[:6], found[6] if payloads else None


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Split, bytes | None]]:
    """Every piece of text with its split, and each split once more with None when it is complete."""
    split = None
    for batch in batches:
        for piece, file, block in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if split is None or (split.file, split.block) != (file, block):
                if split:
                    yield split, None
                split = _Split(file, block)
            yield split, piece.as_py()
    if split:
        yield split, None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``, with its payload unless ``payloads`` is false.

    Marks inside payloads make no records. What follows a damaged record in
    its file can't be trusted and is left out. Archives must not be compressed.
    """
    raw = spark.read.option("lineSep", MARK).text(path).select(
        F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    stored = work_dir(spark, "archives")
    schema = f"file string, block long, place long, next long, chain long, {_RECORD}"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.string(), *[pa.int64()] * 4, *[pa.string()] * 5, pa.int64(), pa.binary()]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, piece in _splits(batches):
            if piece is not None:
                split.add(piece)
                continue
            rows = list(split.rows(payloads))
            for start in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[start:start + 1000]), kinds)], names)

    raw.mapInArrow(candidates, schema).write.parquet(f"{stored}/candidates")
    found = spark.read.parquet(f"{stored}/candidates")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = found.filter("place is null").select("file", "block", F.coalesce(F.sum("next").over(earlier), F.lit(0)).alias("base"))
    placed = found.filter("place is not null").join(bases, ["file", "block"]).withColumns(
        {c: F.col(c) + F.col("base") for c in ("place", "next", "chain")})
    reached = _reached_chains(placed, f"{stored}/chains")
    real = placed.join(reached, ["file", "chain"]).filter("place >= entry")
    fields = [x.split()[0] for x in _RECORD.split(", ")]
    whole = real.filter("type is not null").select(*fields)
    cut = real.filter("type is null").select("file", "place")
    if not cut.isEmpty():
        whole = whole.union(_rejoined(raw, bases, cut, payloads).select(*fields))
    return whole if payloads else whole.drop("payload")


def _reached_chains(placed: DataFrame, stored: str) -> DataFrame:
    """(file, chain, entry): the chains that the file's first record leads to, and where they are entered.

    Each pass doubles the links that are followed at once. A file has few
    chains, about one for each of its splits.
    """
    spark, first = placed.sparkSession, len(MARK)
    links = placed.filter("place = chain").select("file", F.col("chain").alias("from"), F.col("next").alias("entry"))
    jumps = links.join(placed.select("file", F.col("place").alias("entry"), "chain"), ["file", "entry"])
    jumps.select("file", "from", "chain", "entry").write.parquet(f"{stored}/jumps-0")
    jumps = spark.read.parquet(f"{stored}/jumps-0")
    reached = placed.filter(F.col("place") == first).select("file", "chain", F.col("place").alias("entry"))
    step = 0
    while not jumps.isEmpty():
        step += 1
        onward = reached.select("file", F.col("chain").alias("from")).join(jumps, ["file", "from"]).select("file", "chain", "entry")
        reached.union(onward).distinct().write.parquet(f"{stored}/reached-{step}")
        reached = spark.read.parquet(f"{stored}/reached-{step}")
        further = jumps.select("file", F.col("chain").alias("via"), "from").join(
            jumps.select("file", F.col("from").alias("via"), "chain", "entry"), ["file", "via"])
        further.select("file", "from", "chain", "entry").write.parquet(f"{stored}/jumps-{step}")
        jumps = spark.read.parquet(f"{stored}/jumps-{step}")
    return reached


def _rejoined(raw: DataFrame, bases: DataFrame, cut: DataFrame, payloads: bool) -> DataFrame:
    """Records whose payload has marks in it and goes on in another split, put together from their pieces."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, piece in _splits(batches):
            if piece is not None:
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (split.file, split.block, split.at)]
                                                 + [pa.array([piece], pa.binary())], ["file", "block", "at", "piece"])
                split.at += len(MARK) + len(piece)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch.column(0).to_pylist():
                head, _, content = MARK.encode().join(parts).partition(END.encode())
                found = parse_record(head, content[:int(_LENGTH.search(head)[1])])
                rows.append((*found[:6], found[6] if payloads else None))
            names = [x.split()[0] for x in _RECORD.split(", ")]
            kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    ends = F.regexp_extract(F.col("piece").cast("string"), r"(?i)Content-Length: *([0-9]+)", 1)
    text = (raw.mapInArrow(pieces, "file string, block long, at long, piece binary").join(bases, ["file", "block"])
            .withColumn("at", F.col("at") + F.col("base")).drop("base", "block"))
    heads = text.join(cut.withColumnRenamed("place", "at"), ["file", "at"]).select(
        "file", F.col("at").alias("start"), (F.col("at") + F.length("piece") + ends.try_cast("long")).alias("end"))
    inside = text.join(heads, "file").filter("at >= start and at < end")
    joined = inside.groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("parts"))
    return joined.select(F.transform("parts", lambda p: p["piece"]).alias("parts")).mapInArrow(parse, _RECORD)


def page_of(name: str) -> Column:
    """The page id in a record's name."""
    return F.regexp_extract(name, r"^<urn:page:(-?[0-9]+)>$", 1)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    path = write_archives(read_table(spark, data_dir, "pages"), f"{work_dir(spark, 'warc')}/pages")
    records = read_archives(spark, path, payloads=False)
    return records.select(page_of("record").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("type").alias("record_type"),
                          F.when(F.col("refers_to").isNotNull(), page_of("refers_to")).try_cast("long").alias("refers_to"),
                          F.col("target").alias("url"))
