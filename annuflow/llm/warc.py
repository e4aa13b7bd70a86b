"""Writing web pages to WARC archives and reading them back, with segments, chunked framing and revisits.

Archives are gzip files with one member per record, written and read by tasks as streams. A long response is cut
into segments: a first record and continuation records that name it as their origin and may lie in another
archive. Reading groups segments by origin, orders them by number and checks the stated total length. Of pages with
equal payloads only one is stored; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuflow.llm.arrow import ddl, record_batch, slices
from annuflow.llm.corpus import stored
from annuflow.session import new_run_dir
from annuflow.sources.tables import read_table

#: Payloads shorter than this are always stored themselves.
SHORTEST_REVISIT = 1_000
#: Bytes of an HTTP message per record, per chunk of its body, and of an archive before the next one begins.
SEGMENT, CHUNK, ARCHIVE = 16_384, 8_192, 1 << 30

HEADER = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)\r?$", re.MULTILINE)


def chunked(body: bytes) -> bytes:
    """``body`` in chunked transfer framing."""
    parts = [body[at : at + CHUNK] for at in range(0, len(body), CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def body_of(message: bytes) -> bytes:
    """The body of an HTTP message, without chunked framing if its headers declare it."""
    head, _, body = message.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked\b", head):
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk ends early")
        at = end + 2 + size + 2


def record(headers: dict[str, object], block: bytes) -> bytes:
    """A WARC record as a gzip member of its own. Headers without a value are left out."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    text = f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return packer.compress(text) + packer.flush()


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and block of every record of an open archive, one at a time."""
    rest, parts, member = b"", [], zlib.decompressobj(31)
    while data := rest or stream.read(1 << 20):
        parts.append(member.decompress(data))
        rest = member.unused_data
        if member.eof:
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            headers = {name.decode().lower(): value.decode() for name, value in HEADER.findall(head)}
            yield headers, block[: int(headers["content-length"])]
            parts, member = [], zlib.decompressobj(31)
    if parts:
        raise ValueError("an archive ends within a record")


def page_records(page: dict, date: str) -> Iterator[bytes]:
    """The records of one page: ``page_id, url, payload, digest, refers_to``."""
    name = f"<urn:page:{uuid.uuid4() if page['page_id'] is None else page['page_id']}>"
    url = re.sub(r"\s", "%20", page["url"] or "") or None
    digest = "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()
    shared = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": digest}
    shared |= {"Content-Type": "application/http; msgtype=response", "WARC-Page-ID": page["page_id"]}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if page["refers_to"] is not None:
        profile = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
        origin = {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": profile}
        yield record({"WARC-Type": "revisit"} | shared | origin, head)
        return
    message = head + chunked(page["payload"])
    if len(message) <= SEGMENT:
        yield record({"WARC-Type": "response"} | shared, message)
        return
    yield record({"WARC-Type": "response"} | shared | {"WARC-Segment-Number": 1}, message[:SEGMENT])
    for number, at in enumerate(range(SEGMENT, len(message), SEGMENT), 2):
        last = len(message) if at + SEGMENT >= len(message) else None
        part = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date}
        part |= {"WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": last}
        yield record(part, message[at : at + SEGMENT])


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to archives in ``folder``; returns their ``path`` and ``records``.

    A null html is an empty payload. Of pages with equal payloads of at least 1,000 bytes, that with the largest
    id is stored. Ids must be unique but for equal rows, which read back as one page; a null id is kept. The files are
    written once, here. A repeated task writes files of new names, and only those of the successful one are returned.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    long = digested.where(F.octet_length("payload") >= SHORTEST_REVISIT)
    kept = long.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    planned = digested.join(kept, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = {"path": "string", "records": "bigint"}

    def write(batches):
        from pyarrow.fs import FileSystem

        system, base = FileSystem.from_uri(folder)
        series = f"{base}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        out, written, done = None, 0, []
        for batch in slices(batches):
            for page in batch.to_pylist():
                for packed in page_records(page, stamp):
                    if out is None or out.tell() >= ARCHIVE:
                        if out:
                            out.close()
                            done.append((path, written))
                        path, written = f"{series}-{len(done):05d}.warc.gz", 0
                        out = system.open_output_stream(path, compression=None)
                    out.write(packed)
                    written += 1
        if out:
            out.close()
            done.append((path, written))
        yield record_batch(done, fields)

    return stored(planned.mapInArrow(write, ddl(fields)), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The pages in ``archives`` (``path``): ``page_id, url, record_type, payload, stated_digest, refers_to, complete``.

    ``payload`` is null for revisits and where segments are missing or do not add up to the stated total length; only
    then is ``complete`` false. Only segments are shuffled, each page's own together.
    """
    fields = {"page_id": "bigint", "url": "string", "record_type": "string", "stated_digest": "string", "refers_to": "bigint"}
    whole, part = fields | {"payload": "binary"}, fields | {
        "origin": "string", "number": "int", "total": "bigint", "block": "binary"
    }

    def reader(segments: bool):
        def read(batches):
            from pyarrow.fs import FileSystem

            system, _ = FileSystem.from_uri(folder)
            for path in (path for batch in batches for path in batch.column(0).to_pylist()):
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for headers, block in records(stream):
                        number = headers.get("warc-segment-number")
                        if (number is not None) != segments:
                            continue
                        row = _described(headers)
                        if segments:
                            origin = headers.get("warc-segment-origin-id", headers["warc-record-id"])
                            row += origin, int(number), _number(headers.get("warc-segment-total-length")), block
                        else:
                            row += (None if headers["warc-type"] == "revisit" else body_of(block),)
                        rows.append(row)
                        size += len(block)
                        if size > 1 << 24:
                            yield record_batch(rows, part if segments else whole)
                            rows, size = [], 0
                yield record_batch(rows, part if segments else whole)

        return read

    paths = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "path")
    unsegmented = paths.mapInArrow(reader(False), ddl(whole)).withColumn("complete", F.lit(True))
    segments = paths.mapInArrow(reader(True), ddl(part))
    known = [F.max(name).alias(name) for name in ("page_id", "url", "stated_digest", "refers_to", "total")]
    parts = F.array_distinct(F.sort_array(F.collect_list(F.struct("number", "block"))))
    grouped = segments.groupBy("origin").agg(*known, F.max(F.when(F.col("number") == 1, F.col("record_type"))).alias("record_type"), parts.alias("parts"))

    def join(batches):
        for batch in slices(batches):
            rows = []
            for total, blocks in zip(batch.column(len(fields)).to_pylist(), batch.column(len(fields) + 1).to_pylist()):
                message = b"".join(blocks)
                rows.append((body_of(message) if len(message) == total else None, len(message) == total))
            made = record_batch(rows, {"payload": "binary", "complete": "boolean"})
            yield pa.RecordBatch.from_arrays(batch.columns[: len(fields)] + made.columns, [*whole, "complete"])

    joined = grouped.select(*fields, "total", F.col("parts.block")).mapInArrow(join, ddl(whole | {"complete": "boolean"}))
    return unsegmented.unionByName(joined)


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def _described(headers: dict[str, str]) -> tuple:
    """``page_id, url, record_type, stated_digest, refers_to`` from a record's headers."""
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    refers_to = headers.get("warc-refers-to", "").removeprefix("<urn:page:").removesuffix(">")
    return (
        _number(headers.get("warc-page-id")), headers.get("warc-target-uri"), headers["warc-type"],
        base64.b32decode(digest).hex() if digest else None, int(refers_to) if refers_to else None,
    )


def archived_payloads(archives: DataFrame, folder: str) -> DataFrame:
    """Per page ``page_id, payload_bytes, payload_digest, record_type, refers_to, complete``, both measures of the full payload.

    They are taken from the payload read back; a revisit has those of the page it refers to.
    """
    pages = read_archives(archives, folder).withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
    measured = stored(pages.withColumn("payload_digest", F.sha1("payload")).drop("payload", "url"), "payloads")
    responses = measured.where("record_type = 'response'").drop("stated_digest").distinct()
    revisits = measured.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest", "complete").distinct()
    origin = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest", "complete")
    found = revisits.join(origin, "refers_to", "left").withColumn(
        "complete", F.coalesce(F.col("complete") & (F.col("stated_digest") == F.col("payload_digest")), F.lit(False))
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete"]
    return responses.select(columns).union(found.select(columns))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to archives and read back."""
    folder = new_run_dir(spark, "warc")
    return archived_payloads(write_archives(read_table(spark, base_dir, "pages"), folder), folder)
