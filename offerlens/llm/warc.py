"""Web archives (``.warc.zst``): one zstandard frame per record.

An archive starts with a skippable frame that holds the dictionary all its
records were compressed with, so even a short page compresses well by itself
and can be read by itself.  Every page is one record.  Of pages with equal
payloads only the first is stored; the others are short ``revisit`` records
that name it.

Archives are written and read by the tasks as streams: a task holds one record
and a few buffers, however long the archive is.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import beside_texts, keep, slices
from offerlens.sources.stored import qualified

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that holds a dictionary
FRAME = b"\x28\xb5\x2f\xfd"  # how a compressed frame starts
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16

ARCHIVE = pa.schema([("path", pa.string()), ("n_records", pa.int64())])
RECORD = pa.schema([
    ("archive", pa.string()), ("record_no", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string()),
])


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path, as Spark writes it, and the path there."""
    local = re.match(r"file:/+(.*)", path)
    return (fs.LocalFileSystem(), "/" + local[1]) if local else fs.FileSystem.from_uri(path)


def train_dictionary(payloads: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes, or none if there is too little to learn from."""
    try:
        return zstandard.train_dictionary(size, payloads, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The record of one page; with ``refers_to``, a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of every page whose payload of at
    least ``least_bytes`` a page with a smaller id has too."""
    light = keep(pages.select("page_id", "digest", F.octet_length("text").alias("size")), "page-digests")
    long = light.where(F.col("size") >= least_bytes)
    groups = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    groups = keep(groups.select("digest", "refers_to"), "repeated-pages")
    found = long.join(beside_texts(groups, F.lit(100)), "digest").where("page_id <> refers_to")
    return keep(found.select("page_id", "digest", "refers_to").distinct(), "revisits")


def write_archives(
    pages: DataFrame, target: str, least_bytes: int = 100, archive_bytes: int = 1 << 30, dictionary_bytes: int = 1 << 15,
    date: str | None = None,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives in the folder
    ``target``; returns their ``path`` and ``n_records``.

    A null html is an empty payload.  Pages with equal payloads of at least
    ``least_bytes`` revisit the one with the smallest id; shorter payloads, rows
    that repeat that id and rows without an id are stored in full.  No pages
    give no archives.  A new archive starts after ``archive_bytes``.  Each task
    learns its dictionary from its first pages, about 2 MB.  Files of tasks that
    failed and ran again may stay in the folder; the returned table leaves them out.
    """
    spark = pages.sparkSession
    target = qualified(spark, target)
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce("html", F.lit("")).alias("text"))
    pages = pages.withColumn("digest", F.sha2("text", 256))
    revisits = first_copies(pages, least_bytes)
    pages = pages.join(beside_texts(revisits, F.lit(100)), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(target)
        store.create_dir(root, recursive=True)
        press = dictionary = out = None
        for batch in slices(batches):
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "text", "digest", "refers_to")]
            payloads = [text.encode() for text in columns[2]]
            if press is None:
                dictionary = train_dictionary(payloads, dictionary_bytes)
                press = zstandard.ZstdCompressor(
                    level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
            for page_id, url, payload, digest, refers_to in zip(*columns[:2], payloads, *columns[3:]):
                if out is None:
                    name, n = f"pages-{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    if dictionary:
                        out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
                out.write(press.compress(make_record(page_id, url, payload, digest, refers_to, date)))
                n += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"path": f"{target}/{name}", "n_records": n}], ARCHIVE)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{target}/{name}", "n_records": n}], ARCHIVE)

    return keep(pages.mapInArrow(write, "path string, n_records bigint"), "archives")


def list_archives(spark: SparkSession, source: str) -> DataFrame:
    """The ``path`` of every archive in the folder ``source``; no file is read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(source).select("path")


def read_frames(stream) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary of
    its leading skippable frame if it has one."""
    unpress, held, first = zstandard.ZstdDecompressor(), b"", True
    while True:
        while len(held) < 8 and (more := stream.read(READ_BYTES)):
            held += more
        if not held:
            return
        if held[1:4] == b"\x2a\x4d\x18" and held[0] >> 4 == 5:
            size = int.from_bytes(held[4:8], "little")
            body = held[8:] + stream.read(max(0, size + 8 - len(held)))
            if len(body) < size:
                raise ValueError("skippable frame cut short")
            if first and int.from_bytes(held[:4], "little") == DICTIONARY_FRAME:
                words = body[:size]
                words = zstandard.ZstdDecompressor().decompressobj().decompress(words) if words[:4] == FRAME else words
                unpress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            held = body[size:]
        else:
            frame = unpress.decompressobj()
            parts = [frame.decompress(held)]
            while not frame.eof:
                if not (more := stream.read(READ_BYTES)):
                    raise ValueError("frame cut short")
                parts.append(frame.decompress(more))
            held = frame.unused_data
            yield b"".join(parts)
        first = False


def plain_digest(digest: str) -> tuple[str, str]:
    """Algorithm and lower-case hex value of a digest written in hex or base 32."""
    name, _, value = digest.partition(":")
    name = name.lower().replace("-", "")
    if len(value) == 2 * hashlib.new(name).digest_size:
        return name, value.lower()
    return name, base64.b32decode(value.upper()).hex()


def read_record(raw: bytes) -> dict:
    """The parts of one record; ``ValueError`` says what is wrong with it."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not re.fullmatch(r"WARC/1\.\d", version):
        raise ValueError("no version line")
    if any(":" not in line for line in lines):
        raise ValueError("header line without a name")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    for name in REQUIRED:
        if not fields.get(name):
            raise ValueError(f"no {name}")
    if not re.fullmatch("[0-9]+", fields["content-length"]):
        raise ValueError("content-length is no number")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("content-length differs from the record")
    payload, size = rest[:length], length
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*([0-9]+)\s*$", http)
        size = int(told[1]) if told else len(payload)
    revisit = fields["warc-type"] == "revisit"
    if not revisit and size != len(payload):
        raise ValueError("payload length differs from the response's")
    digest = None
    if "warc-payload-digest" in fields:
        name, digest = plain_digest(fields["warc-payload-digest"])
        if not revisit and hashlib.new(name, payload).hexdigest() != digest:
            raise ValueError("payload differs from its digest")
    return {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"].strip("<>"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "target_uri": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
            "payload": None if revisit else payload}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives that the column ``path`` names.

    ``payload_bytes`` and ``payload_digest`` (hex) are those of the full payload,
    for revisits too; ``payload`` is null for revisits and without ``payloads``.
    A record with wrong headers, lengths or digest has only its place and
    ``problem``; an archive that cannot be decoded further ends with such a row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, name = open_store(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, held, no, frames = [], 0, 0, read_frames(stream)
                while True:
                    place = {"archive": path, "record_no": no}
                    try:
                        raw = next(frames, None)
                    except (ValueError, zstandard.ZstdError) as error:
                        rows.append(place | {"problem": str(error)})
                        break
                    if raw is None:
                        break
                    try:
                        rows.append(place | read_record(raw) | ({} if payloads else {"payload": None}))
                    except ValueError as error:
                        rows.append(place | {"problem": str(error)})
                    no, held = no + 1, held + len(raw)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    # One archive per task where there are cores enough, whatever files the list itself came in.
    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(
        read, "archive string, record_no bigint, record_type string, record_id string, refers_to string, "
              "target_uri string, payload_bytes bigint, payload_digest string, payload binary, problem string")
