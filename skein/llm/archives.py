"""Convert legacy ARC web archives to WARC files, and read WARC files.

An ARC file begins with a record that says which version its header lines
follow.  A header line gives a record's address, date, type and length; the
converter derives WARC's identifiers, timestamps, record types and payload
digests from them.  Broken records are told apart with their file and the
reason, and do not touch their neighbours.  Of equal payloads one is kept whole, and the others are
written as revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.storage import stored
from skein.operators.common import lookup_join

#: What follows the address in a header line by ARC version; an address or a type may hold spaces, the date tells the fields apart.
_FIELDS = {b"1": rb" (\S+) (\d{4,14}) ([^\n]*\S) (\d+)\r?\n", b"2": rb" (\S+) (\d{4,14}) ([^\n]*\S) \S+ \S+ \S+ \S+ \S+ (\d+)\r?\n"}
ARC_HEADERS = {version: re.compile(rb"([A-Za-z][\w+.-]*:[^\n]*)" + fields) for version, fields in _FIELDS.items()}
#: The next header line after broken bytes, which may run into it without a line feed.
_NEXT_HEADERS = {version: re.compile(rb"(^[A-Za-z][\w+.-]*:[^\n]*|(?:https?|ftp|dns):(?:(?!https?:)[^\n])*)" + fields, re.M) for version, fields in _FIELDS.items()}
_DESCRIPTION = re.compile(rb"filedesc://[^\n]* (\d+)\r?\n")
#: Payload bytes of the records that go to Spark together.
TOGETHER = 4 << 20
_GZIP = b"\x1f\x8b\x08"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "file string, url string, ip string, date string, type string, http binary, payload binary, digest string, fault string"


def unpacked(content: bytes) -> bytes:
    """The bytes of an ARC file, which may be gzipped as a whole or record by record.

    Of a damaged gzip member the part before the damage is kept, followed by a
    line that is no header and so counts as a fault; reading goes on at the next
    member.
    """
    if not content.startswith(_GZIP):
        return content
    parts, at = [], 0
    while at >= 0:
        member, rest = zlib.decompressobj(wbits=31), memoryview(content)[at:]
        try:
            while rest and not member.eof:
                parts.append(member.decompress(rest[:TOGETHER]))
                rest = rest[TOGETHER:]
        except zlib.error:
            pass
        done = len(content) - len(rest) - len(member.unused_data) if member.eof else at + 1
        if not member.eof:
            parts.append(b"\n(damaged gzip member)\n")
        at = content.find(_GZIP, done)
    return b"".join(parts)


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file: header fields, the HTTP header if there is one, and the payload.

    A record that does not end where its length says, or bytes without a header
    line, come as a row that has only a ``fault`` and, if known, an address.
    Reading goes on at the next header line, so the neighbours of a broken
    record are kept.  Nothing is read after an unknown version number.
    """
    content = unpacked(content)
    at, version = 0, b"1"
    while at < len(content):
        if content[at] in b"\r\n":
            at += 1
            continue
        described = _DESCRIPTION.match(content, at)
        found = described or ARC_HEADERS[version].match(content, at)
        if not found:
            yield {"fault": f"no header line at byte {at}"}
        else:
            begin, end = found.end(), found.end() + int(found[found.re.groups])
            if end <= len(content) and (content[end : end + 1] in (b"", b"\n", b"\r") or ARC_HEADERS[version].match(content, end)):
                block, at = content[begin:end], end
                if described:
                    version = block.split(b" ", 1)[0]
                    if version not in ARC_HEADERS:
                        yield {"fault": f"unknown ARC version {version[:20].decode('utf-8', 'replace')!r}"}
                        return
                    continue
                head, gap, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                fields = zip(("url", "ip", "date", "type"), found.groups())
                yield {k: v.decode("utf-8", "replace") for k, v in fields} | {"http": head + gap, "payload": body}
                continue
            url = None if described else found[1].decode("utf-8", "replace")
            yield {"url": url, "fault": f"the record at byte {at} does not end after its {end - begin} bytes"}
            if described and content[begin : begin + 1] in ARC_HEADERS:
                version = content[begin : begin + 1]
            at = begin - 1
        following = _NEXT_HEADERS[version].search(content, at + 1)
        at = following.start() if following else len(content)


def iso_date(arc_date: str) -> str:
    """``YYYYMMDDhhmmss`` as WARC writes it; parts that a short date lacks are the first ones possible."""
    full = arc_date + "00000101000000"[len(arc_date) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def record_id(url: str, date: str, digest: str) -> str:
    """The same identifier each time a record is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest}')}>"


def _batches(records: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record.get("payload") or b"") + 200
        if size > TOGETHER:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_arc(archives: DataFrame, content_column: str = "content", name_column: str | None = None) -> DataFrame:
    """One row for each record of ARC files given as binary values, such as those of Spark's ``binaryFile`` source; a null holds none.

    Files may be gzipped.  Broken records have a ``fault`` that says what is
    wrong, and no payload; ``file`` is the value of ``name_column``.
    """
    schema = pa.schema([(c, pa.binary() if c in ("http", "payload") else pa.string()) for c in ("file", "url", "ip", "date", "type", "http", "payload", "digest", "fault")])

    def row(name: str | None, r: dict) -> dict:
        return {"file": name} | r | ({} if "fault" in r else {"date": iso_date(r["date"]), "digest": hashlib.sha1(r["payload"]).hexdigest()})

    def records(batches):
        files = ((name.as_py(), x.as_py()) for b in batches for name, x in zip(b.column("file"), b.column("content")))
        yield from _batches((row(name, r) for name, content in files if content for r in arc_records(content)), schema)

    name = F.col(name_column) if name_column else F.lit(None)
    return archives.select(name.cast("string").alias("file"), F.col(content_column).alias("content")).mapInArrow(records, _RECORD)


def _warc_record(r: dict) -> bytes:
    """A record without its last line feed, which the text writer adds."""
    digest = "sha1:" + base64.b32encode(bytes.fromhex(r["digest"])).decode()
    head = {"WARC-Type": "response" if r["http"] else "resource", "WARC-Record-ID": record_id(r["url"], r["date"], r["digest"]), "WARC-Date": r["date"], "WARC-Target-URI": r["url"], "WARC-IP-Address": r["ip"], "WARC-Payload-Digest": digest, "Content-Type": "application/http; msgtype=response" if r["http"] else r["type"]}
    block = r["http"] + r["payload"]
    if r["whole"]:
        head |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT, "WARC-Refers-To": record_id(r["whole"]["url"], r["whole"]["date"], r["digest"]), "WARC-Refers-To-Target-URI": r["whole"]["url"], "WARC-Refers-To-Date": r["whole"]["date"], "WARC-Payload-Length": str(len(r["payload"]))}
        block = r["http"]
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r"


def write_warc(records: DataFrame, path: str, latest: Column, least_bytes: int = 1000, records_per_file: int = 20_000) -> None:
    """Write the records of :func:`read_arc` as gzipped WARC files.

    Of records with equal payloads of ``least_bytes`` or more, the one with the
    largest ``latest`` is written whole and the others as revisits of it.
    Records with a ``fault`` are left out.
    """
    records = records.where("fault is null").drop("file", "fault")
    known = records.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max(F.struct(latest.alias("latest"), "url", "date")).alias("whole"), F.count("*").alias("n"))
    repeated = stored(known.where("n > 1").drop("n"))
    joined = lookup_join(records, repeated, "digest", max_broadcast_bytes=64 << 20)
    is_whole = F.struct(latest.alias("latest"), "url", "date") == F.col("whole")
    marked = joined.withColumn("whole", F.when((F.octet_length("payload") >= least_bytes) & ~is_whole, F.col("whole").dropFields("latest")))

    def lines(batches):
        for batch in batches:
            yield pa.record_batch({"value": pa.array([_warc_record(r) for r in batch.to_pylist()], pa.binary())})

    text = marked.mapInArrow(lines, "value binary").select(F.col("value").cast("string"))
    text.write.option("maxRecordsPerFile", records_per_file).text(path, compression="gzip", lineSep="\n")


def warc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Headers (names in lower case) and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:80]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        yield head | {"block": stream.read(int(head["content-length"]))}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of gzipped WARC files.

    Gives ``url``, ``date``, ``record_id``, ``record_type``, ``refers_to_url``,
    ``payload`` (null for a revisit), and the payload's full length and SHA-1
    in hexadecimal digits, for a revisit those of the payload it stands for.
    """
    names = ["url", "date", "record_id", "record_type", "refers_to_url", "payload", "payload_bytes", "payload_digest"]
    schema = pa.schema([(c, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(c, pa.string())) for c in names])

    def row(r: dict) -> dict:
        known = {"url": r.get("warc-target-uri"), "date": r.get("warc-date"), "record_id": r.get("warc-record-id"), "record_type": r.get("warc-type"), "refers_to_url": r.get("warc-refers-to-target-uri")}
        if r.get("warc-type") == "revisit":
            digest = base64.b32decode(r["warc-payload-digest"].removeprefix("sha1:")).hex()
            return known | {"payload": None, "payload_bytes": int(r["warc-payload-length"]), "payload_digest": digest}
        payload = r["block"].partition(b"\r\n\r\n")[2] if r["block"].startswith(b"HTTP/") else r["block"]
        return known | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}

    def records(batches):
        contents = (x.as_py() for b in batches for x in b.column("content"))
        yield from _batches((row(r) for content in contents for r in warc_records(gzip.GzipFile(fileobj=io.BytesIO(content)))), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(records, "url string, date string, record_id string, record_type string, refers_to_url string, payload binary, payload_bytes long, payload_digest string")
