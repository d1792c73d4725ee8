"""WARC archives compressed with Zstandard: writing pages to them and reading records back.

An archive starts with a skippable frame that holds a dictionary, followed by
one Zstandard frame per record.  A reader can therefore start at any record
once it knows the dictionary.  Archives travel as rows with their bytes in a
``content`` column, which is also what Spark's ``binaryFile`` source gives
for archive files on any storage.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm.batches import slices, stored

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_DICTIONARY = b"\x37\xa4\x30\xec"
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
ARCHIVE_BYTES = 8 << 20
DICTIONARY_BYTES = 16 << 10
SAMPLE_BYTES = 1 << 20
#: Identifiers of written records; a page without an id gets ``none``.
RECORD_ID = "urn:page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to_id", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("reason", pa.string()),
    ]
)
RECORDS_DDL = (
    "record_id string, record_type string, target_uri string, refers_to_id string, "
    "payload_digest string, payload_bytes long, payload binary, reason string"
)


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _lines(fields: list[tuple[str, object]]) -> bytes:
    """Header lines; line breaks inside a value become spaces, since they would end the field."""
    return "".join(f"{k}: {' '.join(str(v).splitlines())}\r\n" for k, v in fields).encode("utf-8", "surrogatepass")


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One uncompressed record: a response with its payload, or a revisit that names the response with the same one."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines([("Content-Type", "text/html; charset=UTF-8"), ("Content-Length", len(payload))]) + b"\r\n"
    block = http if refers_to is not None else http + payload
    fields: list[tuple[str, object]] = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD_ID}{'none' if page_id is None else page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", url))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>"), ("WARC-Profile", IDENTICAL)]
    return b"WARC/1.1\r\n" + _lines(fields) + b"\r\n" + block + b"\r\n\r\n"


def write_archive(records: list[bytes]) -> bytes:
    """An archive of ``records``: the dictionary frame (absent if too little repeats to train one), then a frame each."""
    import zstandard

    samples, size = [], 0
    for record in records:
        if size < SAMPLE_BYTES:
            samples.append(record[: 64 << 10])
            size += len(samples[-1])
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        dictionary = None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=True)
    head = b"" if dictionary is None else struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes()
    return head + b"".join(map(compressor.compress, records))


def _text(line: bytes) -> str:
    """A header line: UTF-8, or Latin-1 where it isn't that, as older servers send it."""
    try:
        return line.decode("utf-8", "surrogatepass")
    except UnicodeDecodeError:
        return line.decode("latin-1")


def _headers(block: bytes, start: int) -> tuple[str, dict[str, str], int]:
    """First line, fields by lower-case name, and where the header's blank line ends.

    A line that starts with a space or tab continues the one before it.
    """
    end = block.find(b"\r\n\r\n", start)
    if end < 0:
        raise ValueError("a header without an end")
    first, *lines = map(_text, block[start:end].split(b"\r\n"))
    fields, name = {}, None
    for line in lines:
        if line[:1] in (" ", "\t") and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"a header line without a colon: {line[:80]!r}")
        name = name.strip().lower()
        fields[name] = value.strip()
    return first, fields, end + 4


def digest_matches(labelled: str, payload: bytes) -> bool:
    """Whether ``algorithm:value`` is the payload's digest, in base32 or hexadecimal.

    A digest whose algorithm isn't known here can't be checked and counts as right.
    """
    name, _, value = labelled.rpartition(":")
    name = (name or "sha1").lower().replace("-", "")
    if name not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return True
    digest = hashlib.new(name, payload).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def _bare_digest(labelled: str) -> str | None:
    """SHA-1 digests as bare base32; others keep the name of their algorithm."""
    name, _, value = labelled.rpartition(":")
    if name.lower().replace("-", "") not in ("", "sha1"):
        return labelled
    try:
        return base64.b32encode(binascii.unhexlify(value)).decode() if len(value) == 40 else value.upper() or None
    except binascii.Error:
        return value


def parse_record(record: bytes) -> dict[str, object]:
    """The parts of one record, after checking its version, lengths and payload digest."""
    version, fields, at = _headers(record, 0)
    if not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:20]!r}")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"missing header fields: {sorted(missing)}")
    length = int(fields["content-length"])
    if len(record) != at + length + 4 or record[-4:] != b"\r\n\r\n":
        raise ValueError(f"the block should have {length} bytes and end the record")
    block, kind = record[at : at + length], fields["warc-type"]
    payload, size = block, length
    if fields.get("content-type", "").startswith("application/http"):
        _, http, body = _headers(block, 0)
        payload = block[body:]
        size = int(http.get("content-length", len(payload)))
        if kind != "revisit" and size != len(payload):
            raise ValueError(f"the payload should have {size} bytes and has {len(payload)}")
    digest = fields.get("warc-payload-digest", "")
    if kind == "revisit":
        payload = None
    elif digest and not digest_matches(digest, payload):
        raise ValueError("the payload doesn't match its digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to_id": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": _bare_digest(digest),
        "payload_bytes": size,
        "payload": payload,
    }


def _frame(content: memoryview, at: int, dictionary: object) -> tuple[bytes, int]:
    """The decoded frame that starts at ``at`` and where it ends."""
    import zstandard

    frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
    parts = []
    while not frame.eof:
        if at == len(content):
            raise ValueError("the archive ends inside a record")
        try:
            parts.append(frame.decompress(content[at : at + (64 << 10)]))
        except zstandard.ZstdError as damage:
            raise ValueError(f"a damaged frame: {damage}") from damage
        at = min(at + (64 << 10), len(content))
    return b"".join(parts), at - len(frame.unused_data)


def read_archive(content: bytes, keep_damaged: bool = False) -> Iterator[dict[str, object]]:
    """The records of one archive in order, one decoded at a time.

    A damaged record raises ``ValueError``.  With ``keep_damaged`` it gives a
    row with nothing but a ``reason``, and reading goes on at the next frame that can be decoded.
    """
    import zstandard

    at, dictionary, lost = 0, None, False
    view = memoryview(content)
    try:
        if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_MAGIC:
            at = 8 + struct.unpack_from("<I", content, 4)[0]
            data = content[8:at]
            if data[:4] != ZSTD_DICTIONARY:  # the dictionary may itself be compressed
                data, _ = _frame(memoryview(data), 0, None)
            dictionary = zstandard.ZstdCompressionDict(data)
    except ValueError as damage:
        if not keep_damaged:
            raise
        yield {"reason": f"no dictionary: {damage}"}
        return
    while at < len(content):
        try:
            record, end = _frame(view, at, dictionary)
        except ValueError as damage:
            if not keep_damaged:
                raise
            if not lost:  # one row for a damaged stretch, however many frames seem to start in it
                yield {"reason": str(damage)}
            at, lost = content.find(ZSTD_FRAME, at + 1), True
            if at < 0:
                return
            continue
        at, lost = end, False
        try:
            parsed = parse_record(record)
        except ValueError as damage:
            if not keep_damaged:
                raise
            parsed = {"reason": str(damage)}
        yield parsed


def write_archives(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Pages (page_id, url, html) as archives: one row each, with its bytes in ``content``.

    A null html is an empty payload.  Of pages with equal payloads the one
    with the largest ``page_id`` is the response and the others revisit it;
    rows that repeat that id are responses too, and so is a page without an
    id whose payload no identified page has.  A page larger than
    ``archive_bytes`` gets an archive of its own.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    newest = rows.groupBy("digest").agg(F.max("page_id").alias("response_id")).withColumnRenamed("digest", "same")
    linked = rows.join(newest, F.col("digest") == F.col("same")).select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id")).alias("refers_to")
    )

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"content": pa.array([write_archive(held)], pa.binary())})

        for part in slices(batches, 64):
            for row in zip(*(part[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                record = write_record(*row)
                if held and size + len(record) > archive_bytes:
                    yield batch()
                    held, size = [], 0
                held.append(record)
                size += len(record)
        if held:
            yield batch()

    return linked.mapInArrow(archives, "content binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of archives given by a ``content`` column, such as ``binaryFile`` rows; null contents hold none.

    A record that can't be read gives a row with only a ``reason``, which is null for all others.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            held, size = [], 0
            for record in read_archive(part["content"][0].as_py() or b"", keep_damaged=True):
                held.append(record)
                size += len(record.get("payload") or b"")
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(held, schema=RECORDS)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema=RECORDS)

    return archives.select("content").mapInArrow(records, RECORDS_DDL)


def _page_id(column: str) -> Column:
    return F.expr(f"try_cast(substring({column}, {len(RECORD_ID) + 1}) AS bigint)")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to an archive and read back from it."""
    pages = spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet")
    return read_archives(stored(write_archives(pages), "archives")).select(
        _page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page_id("refers_to_id").alias("refers_to"),
    )
