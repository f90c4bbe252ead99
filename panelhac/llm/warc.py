"""Web archives: pages written as WARC files and read back record by record."""

from __future__ import annotations

import base64
import hashlib
import io
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved, scratch_path, ship_package

DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One record as a gzip member: a response, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {urllib.parse.quote(url or 'urn:page:%s' % page_id, safe='%:/?#[]@!$&()*+,;=~' + chr(39))}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream, chunk: int = 1 << 16) -> Iterator[bytes]:
    """Contents of the gzip members of a stream, one after the other."""
    data = stream.read(chunk)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(chunk)
        data = data or stream.read(chunk)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(stream) -> Iterator[dict]:
    """Records of one archive: header fields, payload, the payload's full length, and whether digests hold.

    The block is what Content-Length frames.  A revisit has no payload of its
    own; its length is what its HTTP header states.
    """
    for member in members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if len(block) < length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{fields.get('warc-record-id')}: the record is not framed by its length")
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        sound = fields["warc-block-digest"] == f"sha1:{digest(block)}" and (
            revisit or fields["warc-payload-digest"] == f"sha1:{digest(payload)}"
        )
        size = int(_fields(http)["content-length"]) if revisit else len(payload)
        yield {"fields": fields, "payload": None if revisit else payload, "payload_bytes": size, "verified": sound}


def with_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest id with an equal payload, where that is another page's.

    Payloads below ``least_bytes`` refer to nothing.
    """
    html = F.coalesce(pages[html_col], F.lit("")).cast("binary")
    keyed = pages.withColumn("_payload", F.struct(F.sha2(html, 256).alias("sha"), F.octet_length(html).alias("n")))
    last = keyed.groupBy("_payload").agg(F.max(id_col).alias("refers_to"), F.count("*").alias("_n"))
    last = last.where((F.col("_n") > 1) & (F.col("_payload.n") >= least_bytes)).drop("_n")
    joined = keyed.drop("refers_to").join(last, "_payload", "left").drop("_payload")
    return joined.withColumn("refers_to", F.when(F.col("refers_to") != F.col(id_col), F.col("refers_to")))


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    archive_bytes: int = 32 << 20,
) -> DataFrame:
    """Write ``pages`` (with ``refers_to``) as .warc.gz files of about ``archive_bytes``; returns the list of files.

    ``folder`` is a URI that every executor can write to.  A repeated task
    writes files of its own; only those in the returned list (``file``,
    ``records``) belong to the result.  A null page is an empty payload, a null
    URL is replaced by the record's name.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder) if ":/" in folder else (pyarrow.fs.LocalFileSystem(), folder)
        store.create_dir(path, recursive=True)
        held, count = io.BytesIO(), 0

        def close() -> pa.RecordBatch:
            name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(held.getvalue())
            return pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([count], pa.int64())})

        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                payload = (html.as_py() or "").encode()
                held.write(record(page_id.as_py(), url.as_py(), payload, refers_to.as_py()))
                count += 1
                if held.tell() >= archive_bytes:
                    yield close()
                    held, count = io.BytesIO(), 0
        if count:
            yield close()

    return saved(pages.select(id_col, url_col, html_col, "refers_to").mapInArrow(run, "file string, records long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """Records of archives given as rows of ``content`` (as the ``binaryFile`` source reads them).

    Columns: ``record_id``, ``record_type``, ``url``, ``payload`` (null for a
    revisit), ``payload_bytes``, ``payload_digest``, ``refers_to`` (a record id)
    and ``verified``.
    """
    ship_package(files.sparkSession)
    names = ["record_id", "record_type", "url", "payload", "payload_bytes", "payload_digest", "refers_to", "verified"]
    types = [pa.string()] * 3 + [pa.binary(), pa.int64(), pa.string(), pa.string(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for r in read_records(pa.BufferReader(content.as_buffer())):
                    f = r["fields"]
                    rows.append((f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"), r["payload"],
                                 r["payload_bytes"], f["warc-payload-digest"].removeprefix("sha1:"),
                                 f.get("warc-refers-to"), r["verified"]))
                    held += len(r["payload"] or b"")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return files.select("content").mapInArrow(
        run,
        "record_id string, record_type string, url string, payload binary, payload_bytes long,"
        " payload_digest string, refers_to string, verified boolean",
    )


def archived(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write ``pages`` to new archives in the shared scratch folder and return their records, read back."""
    spark = pages.sparkSession
    folder = scratch_path(spark, "warc")
    listed = write_archives(with_revisits(pages, id_col, html_col), folder, id_col, url_col, html_col)
    if listed.isEmpty():
        return read_archives(spark.createDataFrame([], "content binary"))
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    return read_archives(found.join(listed.select("file"), name == F.col("file"), "left_semi"))
