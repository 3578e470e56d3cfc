"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC file begins with a version block that names the fields of the header
lines after it: version 1 has five, version 2 ten. Each header line declares
how many bytes follow. The converter reads an archive by these lengths and
writes one WARC file for it, with record ids, dates, types and digests made
from what the ARC record holds. Of captures with equal payloads, one becomes a
response and the others revisits that point to it.

Archives are read as streams, a record at a time, with every file in one task.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import sys
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.workspace import fresh_location, stage
from starmart.sources.filesystems import arrow_filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shorter payloads are stored again each time.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Header fields by ARC version, the length always last.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}


class ArcRecord(NamedTuple):
    number: int  # from 0 within its file
    fields: dict[str, str]
    http: bytes  # status line and headers, up to and with the blank line
    payload: bytes


def open_archive(path: str) -> BinaryIO:
    """A stream of an archive's plain bytes."""
    fs, inside = arrow_filesystem(path)
    raw = fs.open_input_stream(inside, compression=None)
    return gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """(headers, payload); a block that is no HTTP response is all payload."""
    end = block.find(b"\r\n\r\n") + 4
    return (block[:end], block[end:]) if block.startswith(b"HTTP/") and end > 3 else (b"", block)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The captures of an ARC archive, without its version block. A cut-off last record raises ``EOFError``."""
    fields, number = None, 0
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").split()
        length = int(values[-1])
        block = stream.read(length)
        if len(block) < length:
            raise EOFError(f"record {number} declares {length} bytes and has {len(block)}")
        if fields is None:
            fields = ARC_FIELDS[block.split(None, 1)[0].decode()]
            continue
        yield ArcRecord(number, dict(zip(fields, values, strict=True)), *split_http(block))
        number += 1


def header_value(http: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", http)
    return found[1].decode("utf-8", "replace").strip() if found else None


def record_id(archive: str, number: int) -> str:
    """The same id each time for a record of an archive, so that a repeated conversion changes nothing."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}>"


def warc_date(arc_date: str) -> str:
    """``20240131235959`` as ``2024-01-31T23:59:59Z``; missing digits are those of the first moment."""
    digits = arc_date + "00000101000000"[len(arc_date):]
    return "{}-{}-{}T{}:{}:{}Z".format(digits[:4], *(digits[i:i + 2] for i in range(4, 14, 2)))


def warc_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_warc(path: str, archive: str, records: Iterator[tuple[ArcRecord, str | None]]) -> int:
    """Write (record, id of the equal response if it is a revisit) as a gzip member each; returns how many.

    The file appears under its name once it is complete.
    """
    fs, inside = arrow_filesystem(path)
    fs.create_dir(inside.rpartition("/")[0], recursive=True)
    written = 0
    with fs.open_output_stream(inside + ".part", compression=None) as out:
        for record, refers_to in records:
            headers = {
                "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id(archive, record.number),
                "WARC-Target-URI": record.fields["url"], "WARC-Date": warc_date(record.fields["date"]),
                "WARC-IP-Address": record.fields["ip"], "WARC-Payload-Digest": f"sha256:{hashlib.sha256(record.payload).hexdigest()}",
                "WARC-Profile": REVISIT_PROFILE if refers_to else None, "WARC-Refers-To": refers_to,
                "Content-Type": "application/http; msgtype=response" if record.http else record.fields["content_type"],
            }
            member = zlib.compressobj(1, zlib.DEFLATED, 31)
            out.write(member.compress(warc_record(headers, record.http + (b"" if refers_to else record.payload))) + member.flush())
            written += 1
    fs.move(inside + ".part", inside)
    return written


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers by lower-case name, block) of each record of a WARC archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def convert(archives: DataFrame, id_header: str) -> DataFrame:
    """Convert ARC archives to WARC; returns one row for each WARC file: path, records.

    ``archives`` has a column ``path``. ``id_header`` names the HTTP header in
    which the crawler noted a capture's number: of equal payloads of
    ``MIN_REVISIT_BYTES`` or more, the capture with the lowest becomes the
    response, and among equal numbers the first in the archives. Captures
    without a number come after all others.

    Archives are read twice: for their digests, then to be written, so that no
    payload is shuffled. The WARC files lie in a new folder below the shared
    one; files that a failed task leaves there are not in the result.
    """
    spark = archives.sparkSession
    folder = fresh_location(spark, "warc")
    files = archives.select("path").distinct()

    def index(batches):
        import pyarrow as pa

        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_archive(path) as stream:
                    rows = [
                        (path, r.number, int(n) if re.fullmatch(r"-?[0-9]+", n := header_value(r.http, id_header) or "") else None,
                         len(r.payload), hashlib.sha256(r.payload).digest())
                        for r in read_arc(stream)
                    ]
                kinds = pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
                columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["path", "number", "id", "bytes", "digest"])

    captures = stage(
        spread_files(files).mapInArrow(index, "path string, number long, id long, bytes long, digest binary"), "arc-index"
    )
    place = F.struct(F.col("id").isNull().alias("unnumbered"), "id", "path", "number")
    first = (
        captures.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("times"))
        .where("times > 1").select("digest", F.col("first.path").alias("first_path"), F.col("first.number").alias("first_number"))
    )
    revisits = captures.join(first, "digest").where("path != first_path or number != first_number")
    plan = captures.select("path").distinct().join(
        revisits.groupBy("path").agg(F.collect_list(F.struct("number", "first_path", "first_number")).alias("revisits")), "path", "left"
    )

    def write(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                refers = {r["number"]: record_id(r["first_path"], r["first_number"]) for r in row["revisits"] or ()}
                out = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                with open_archive(row["path"]) as stream:
                    rows.append((out, write_warc(out, row["path"], ((r, refers.get(r.number)) for r in read_arc(stream)))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], ["path", "records"]
            )

    return stage(spread_files(plan).mapInArrow(write, "path string, records long"), "warc-files")


def spread_files(files: DataFrame) -> DataFrame:
    """A partition for every few files: each file is work for a task by itself."""
    return files.repartition(max(1, min(files.count(), 100_000)), "path")


def records(archives: DataFrame) -> DataFrame:
    """Every record of WARC archives (column ``path``), without its payload.

    Columns: record_id, record_type, uri, date, refers_to (a record id), http
    (status line and headers), payload_bytes, payload_digest (hexadecimal
    SHA-256). The last two are of the payload as stored; a revisit stores none
    and has the declared digest of the full payload and null bytes.
    """
    fields = ("record_id", "record_type", "uri", "date", "refers_to", "http", "payload_bytes", "payload_digest")

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with open_archive(path) as stream:
                    for head, block in read_warc(stream):
                        http, payload = split_http(block)
                        stored = head["warc-type"] != "revisit"
                        rows.append((
                            head["warc-record-id"], head["warc-type"], head.get("warc-target-uri"), head.get("warc-date"),
                            head.get("warc-refers-to"), http.decode("utf-8", "replace"), len(payload) if stored else None,
                            hashlib.sha256(payload).hexdigest() if stored else head["warc-payload-digest"].rpartition(":")[2],
                        ))
                columns = zip(*rows) if rows else [[]] * len(fields)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if f == "payload_bytes" else pa.string()) for f, c in zip(fields, columns)], list(fields)
                )

    schema = ", ".join(f"{f} {'long' if f == 'payload_bytes' else 'string'}" for f in fields)
    return spread_files(archives.select("path")).mapInArrow(read, schema)


def captures_by_number(archives: DataFrame, id_header: str) -> DataFrame:
    """What the archives say of each numbered capture, revisits completed from the response they point to.

    Columns: number, payload_bytes, payload_digest, record_type, refers_to (the response's number).
    """
    number = F.regexp_extract("http", rf"(?im)^{id_header}:[ \t]*(-?\d+)", 1)
    found = stage(records(archives).withColumn("number", F.when(number != "", number).cast("long")), "warc-records")
    original = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("number").alias("first"), F.col("payload_bytes").alias("first_bytes")
    )
    return found.join(original, "refers_to", "left").select(
        "number", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("first").alias("refers_to")
    )
