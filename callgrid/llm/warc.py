"""Write pages to WARC archives and read them back, salvaging what damaged files still hold.

Each record is a gzip member of its own, so damage to one leaves the others
readable.  Archives are written by Spark's text writer, so they can lie in any
store that Spark writes; their names end in .txt.  The writer puts a separator
after each row, which here is the zero byte that ends every gzip member of less
than 16 MiB.  A page whose payload equals another's is written as a revisit
without the payload.

The reader checks each record's length, end mark and payload digest.  Where a
check fails it looks for the next gzip member or version line that starts a
valid record, and reports the bytes in between as a gap.  Of a damaged member it
keeps the valid records before the damage.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from callgrid.llm.common import checkpoint_dir, checkpointed, read_table

LEAST_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 20_000
BROADCAST_ROWS = 200_000

_END = b"\r\n\r\n"
_GZIP = b"\x1f\x8b\x08"
_CHUNK = 1 << 16
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
COLUMNS = {"archive": pa.string(), "member": pa.int64(), "start": pa.int64(), "length": pa.int64(), "error": pa.string(), "page_id": pa.string(),
           "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "payload_digest": pa.string(),
           "payload_bytes": pa.int64(), "payload": pa.binary()}
SCHEMA = from_arrow_schema(pa.schema(COLUMNS))


@F.pandas_udf(BinaryType())
def _members(records: pd.Series) -> pd.Series:
    """Each record as a gzip member, less the zero byte that the writer adds; after a larger member that byte is padding."""
    return records.map(lambda record: zlib.compress(record, wbits=31).removesuffix(b"\0" if len(record) < 1 << 24 else b""))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row (page_id, url, html) as gzip archives in the new folder ``folder``.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` the one with the largest
    page_id is a response and the others revisit it.  A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                         F.octet_length(html).alias("size"))
    copied = checkpointed(pages.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
                          .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    if copied.count() <= BROADCAST_ROWS:
        copied = F.broadcast(copied)
    pages = pages.join(copied, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    block = F.when(revisit, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "html"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))
    fields = [("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", urn("page_id")),
              ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              ("WARC-Target-URI", F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")),
              ("WARC-Refers-To", F.when(revisit, urn("first"))),
              ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("X-Payload-Length", F.col("size").cast("string")),
              ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]  # null, and so left out, where the value is null
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"))
    (pages.select(_members(record.cast("binary")).cast("string").alias("value")).write.option("lineSep", "\0")
     .option("compression", "none").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _record(data: bytes, start: int) -> tuple[int, dict] | None:
    """The end and the contents of the valid record that starts here, if one does."""
    head = data.find(_END, start)
    if not data.startswith(b"WARC/1.", start) or head < 0:
        return None
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    end = head + 4 + int(size) if size.isdecimal() else -1
    if end < 0 or data[end:end + 4] != _END:
        return None
    kind, block = fields.get("warc-type"), data[head + 4:end]
    payload = block.partition(_END)[2] if kind == "response" else b""
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        return None
    page = lambda name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
    length = fields.get("x-payload-length", "")
    return end + 4, {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
                     "refers_to": page("warc-refers-to"), "payload_digest": digest,
                     "payload_bytes": int(length) if length.isdecimal() else len(payload), "payload": payload}


def salvage_records(data: bytes) -> Iterator[dict]:
    """Records and gaps of uncompressed archive bytes, each with its start and length."""
    at = gap = 0
    while at < len(data):
        found = _record(data, at)
        if found:
            if gap < at:
                yield {"start": gap, "length": at - gap, "error": "no valid record"}
            yield {"start": at, "length": found[0] - at} | found[1]
            at = gap = found[0]
        else:
            at = data.find(b"WARC/1.", at + 1)
            at = len(data) if at < 0 else at
    if gap < len(data):
        yield {"start": gap, "length": len(data) - gap, "error": "no valid record"}


def _inflate(data: bytes, at: int) -> tuple[bytes, int | None]:
    """What the gzip member that starts here holds, up to any damage, and its end if it is whole."""
    member, out = zlib.decompressobj(31), []
    for start in range(at, len(data), _CHUNK):
        before = member.copy()
        try:
            out.append(member.decompress(data[start:start + _CHUNK]))
        except zlib.error:
            # The failed call returns nothing, so its input is read again up to the damaged byte.
            try:
                for i in range(start, len(data)):
                    out.append(before.decompress(data[i:i + 1]))
            except zlib.error:
                pass
            break
        if member.eof:
            return b"".join(out), min(start + _CHUNK, len(data)) - len(member.unused_data)
    return b"".join(out), None


def salvage_archive(data: bytes) -> Iterator[dict]:
    """Records and gaps of an archive, plain or gzip.

    In a gzip archive ``member`` is where a record's gzip member starts, and
    ``start`` and ``length`` count the member's uncompressed bytes.  Gaps between
    members have no ``member`` and count the archive's own bytes.
    """
    if _GZIP not in data[:3] and not (data.find(_GZIP) >= 0 and b"WARC/1." not in data[:1 << 16]):
        yield from salvage_records(data)
        return
    at = gap = 0
    while at < len(data):
        out, end = _inflate(data, at)
        if b"WARC/1." in out[:2 * _CHUNK]:
            if gap < at:
                yield {"start": gap, "length": at - gap, "error": "no gzip member"}
            for row in salvage_records(out):
                yield row | {"member": at}
            gap = at
        if end:
            while data[end:end + 1] == b"\0":  # padding
                end += 1
            at = gap = end
        else:
            at = data.find(_GZIP, at + 1)
            at = len(data) if at < 0 else at
    if gap < len(data):
        yield {"start": gap, "length": len(data) - gap, "error": "damaged gzip member"}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record and every gap in a folder of archives; ``error`` is null for records."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"]):
                rows = [r | {"archive": path.as_py()} | ({} if payloads else {"payload": None})
                        for r in salvage_archive(data.as_py())]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(COLUMNS))

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and report each as it is read back."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).where("error is null").select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
