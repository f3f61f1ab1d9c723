"""WARC archives of pages, written and read back in parallel.

Writing: pages with equal payloads are stored once. The page with the largest
page_id carries the payload in a ``response`` record, the others become
``revisit`` records that name it.

Reading: archives are cut into ranges, one per task. A record begins with the
WARC version line, but so may any line inside a payload. So each task lists all
candidate records of its range and follows their lengths to the first successor
outside it. Pointer jumping over these links, starting at the beginning of each
file, finds which candidate each range really begins with; everything not on
that chain is payload. Each range is then read from its proven first record.

Defined cases: a null html is an empty payload, a null url an empty target;
equal payloads count from ``dedup_bytes`` on; rows that repeat the largest
page_id are all responses, and so are rows without a page_id; an empty table
gives an empty archive; other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.files import file_at
from changeflow.llm.storage import stored

VERSION = b"WARC/1.1\r\n"
#: Bytes of an archive that one task reads.
RANGE_BYTES = 16 << 20
_END = b"\r\n\r\n"
_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)")


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base32: eight digits for every ten of hex."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", dedup_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to WARC
    files in the new folder ``path``."""
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
        base32_sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("size"),
    )
    first = (
        rows.where(F.col("size") >= dedup_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    # Written first: its size is then known, and the pages stay where they are.
    first = stored(pages.sparkSession, first, "warc-repeated")
    told = rows.join(first, "digest", "left").withColumn("again", F.expr("coalesce(page_id < first, false)"))
    target = F.regexp_replace("url", r"[\r\n]", " ")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(F.col("again"), "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(VERSION.decode() + "WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(F.col("again"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), "first", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block,
    )
    # Every record ends with two line ends, which the text writer puts there.
    told.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _next(data: bytes, at: int) -> int | None:
    """Where the record at ``at`` ends, if its header is whole and well formed."""
    head = data.find(_END, at)
    length = _LENGTH.search(data, at, head) if head > 0 else None
    return head + 4 + int(length[1]) + 4 if length else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, size, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            store, local = file_at(file)
            with store.open_input_file(local) as source:
                data = source.read_at(min(end, size) - start, start)
                places = [m.start() for m in re.finditer(re.escape(VERSION), data + source.read_at(len(VERSION) - 1, end))]
                # The last header may go on behind the range.
                while places and (more := start + len(data)) < size and data.find(_END, places[-1]) < 0:
                    data += source.read_at(1 << 16, more)
            leads: dict[int, int] = {}
            for at in reversed(places):
                if (after := _next(data, at)) is not None and start + after <= size:
                    leads[start + at] = leads.get(start + after, start + after)
            yield pa.RecordBatch.from_pydict(
                {"file": [file] * len(leads), "at": list(leads), "next": list(leads.values())},
                schema=pa.schema({"file": pa.string(), "at": pa.int64(), "next": pa.int64()}),
            )


def _proven(spark: SparkSession, ranges: DataFrame) -> DataFrame:
    """The first real record of every range that has one: file and ``at``.

    Each round doubles how far a link leads and adds what the proven records
    lead to, so a file of n ranges takes log n rounds."""
    links = stored(spark, ranges.mapInArrow(_candidates, "file string, at long, next long"), "warc-links")
    proven = links.where("at = 0").select("file", "at")
    while True:
        reached = proven.join(links, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = reached.join(links.select("file", "at"), ["file", "at"], "left_semi")
        grown = stored(spark, proven.union(reached).distinct(), "warc-proven")
        if grown.count() == proven.count():
            return grown
        ahead = links.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        links = stored(spark, links.join(ahead, ["file", "next"], "left").select(
            "file", "at", F.coalesce("after", "next").alias("next")), "warc-links")
        proven = grown


_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def field(head: bytes, name: bytes) -> bytes | None:
        found = re.search(rb"\r\n" + name + rb": ([^\r]*)", head)
        return found and found[1]

    def number(name: bytes | None) -> int | None:
        digits = name and name[len(b"<urn:page:") : -1]
        return int(digits) if digits else None

    for batch in batches:
        for file, at, end in zip(*(batch[n].to_pylist() for n in ("file", "at", "end")), strict=True):
            store, local = file_at(file)
            rows, held = [], 0
            with store.open_input_file(local) as source:
                size = source.size()
                data, base = b"", at
                while at < min(end, size):
                    while (after := _next(data, at - base)) is None or after > len(data):
                        more = source.read_at(max(1 << 20, (after or 0) - len(data)), base + len(data))
                        if not more:
                            raise ValueError(f"{file}: the record at {at} is cut off")
                        data = data[at - base :] + more
                        base = at
                    head, _, block = data[at - base : after - 4].partition(_END)
                    http, _, payload = block.partition(_END)
                    again = field(head, b"WARC-Type") == b"revisit"
                    told = field(head, b"WARC-Payload-Digest").removeprefix(b"sha1:").decode()
                    if not again and base64.b32encode(hashlib.sha1(payload).digest()).decode() != told:
                        raise ValueError(f"{file}: the payload at {at} doesn't have its digest")
                    rows.append((
                        number(field(head, b"WARC-Record-ID")), field(head, b"WARC-Target-URI").decode(),
                        "revisit" if again else "response", number(field(head, b"WARC-Refers-To")),
                        int(field(http, b"Content-Length")), told, None if again else payload,
                    ))
                    held += len(block)
                    at = base + after
                    if held > 8 << 20 or at >= min(end, size):
                        yield _batch(rows)
                        rows, held = [], 0


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in _RECORD.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows, strict=True), fields, strict=True)], names=[n for n, _ in fields]
    )


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the WARC files in ``path``: page_id, url, record_type,
    refers_to, payload_bytes, payload_digest and payload (null for revisits)."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.col("length").alias("size"))
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = files.where("size > 0").select("file", "size", starts.alias("start"))
    ranges = stored(spark, ranges.withColumn("end", F.col("start") + range_bytes), "warc-ranges")
    spread = max(1, ranges.count())
    proven = _proven(spark, ranges.repartition(spread, "file", "start"))
    begins = proven.withColumn("end", (F.floor(F.col("at") / range_bytes) + 1) * range_bytes)
    return begins.repartition(spread, "file", "at").mapInArrow(_records, _RECORD)
