"""Web archives in seekable Zstandard bundles.

A bundle holds WARC records in independent frames of several records each and
ends with the frames' seek table (Zstandard's seekable format), so any frame can
be decompressed alone. An index maps each record to its bundle, its frame and its
place in the frame's decompressed bytes.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline import storage
from sightline.llm.tables import require, stored

FRAME_BYTES = 1 << 20
#: Payloads shorter than this are always stored whole.
LEAST_SHARED_BYTES = 100
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX_SCHEMA = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def record_id(page_id: int, digest: str) -> str:
    """The same for equal payloads of one page only."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record with the payload, or a revisit record that names another page's."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Target-URI": "".join((url or "").split()) or f"urn:page:{page_id}",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "text/html",
    }
    if refers_to is not None:
        payload = b""
        fields["WARC-Refers-To"] = record_id(refers_to, digest)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = str(len(payload))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, rest[: int(fields["Content-Length"])]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists (compressed, decompressed) bytes of each frame."""
    entries = b"".join(struct.pack("<II", *frame) for frame in frames)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)


def read_seek_table(file) -> list[tuple[int, int]]:
    """(compressed, decompressed) bytes of each frame, from the end of a seekable file."""
    size = file.seek(0, 2) or file.tell()
    file.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * frames)
    return list(struct.iter_unpack("<II", file.read(8 * frames)))


def first_pages(pages: DataFrame) -> DataFrame:
    """One row per page and payload digest with refers_to, the smallest page with the same payload, if another.

    Takes page_id, html and digest.
    """
    size = F.octet_length(F.coalesce("html", F.lit("")))
    digests = stored(pages.select("page_id", "digest", size.alias("bytes")).distinct(), "payload-digests")
    shared = digests.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
    found = digests.join(shared.where("n > 1").drop("n"), "digest", "left")
    return found.select("page_id", "digest", F.when(F.col("first_page") != F.col("page_id"), F.col("first_page")).alias("refers_to"))


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page into bundles under ``folder`` and return their index.

    Takes page_id, url and html; null html is an empty payload. Of pages with
    equal payloads of at least 100 bytes, that with the smallest page_id is
    stored and the others refer to it. Each row has its own record, also where
    rows repeat a page_id. A task that is run again writes a bundle
    of its own; only bundles that the index names belong to the archive.
    """
    require(pages, "page_id", "url", "html")

    def write(batches):
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, packer = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(level=3)
        frames, start, held, index = [], 0, bytearray(), []

        def end_frame() -> pa.RecordBatch:
            nonlocal start
            data = packer.compress(bytes(held))
            file.write(data)
            rows = [(page_id, name, start, len(data), at, size) for page_id, at, size in index]
            frames.append((len(data), len(held)))
            start += len(data)
            held.clear()
            index.clear()
            return pa.RecordBatch.from_pydict(dict(zip(_INDEX_NAMES, map(pa.array, zip(*rows)))))

        first = next(batches, None)
        if first is None:
            return
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in _with_first(first, batches):
                for k in range(batch.num_rows):
                    page_id, url, html, digest, refers_to = (c[k].as_py() for c in batch.columns)
                    record = warc_record(page_id, url, (html or "").encode(), digest, refers_to)
                    index.append((page_id, len(held), len(record)))
                    held += record
                    if len(held) >= FRAME_BYTES:
                        yield end_frame()
            if held:
                yield end_frame()
            file.write(seek_table(frames))

    named = pages.where("page_id is not null").select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    named = named.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256))
    records = named.join(first_pages(named), ["page_id", "digest"])
    return stored(records.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, INDEX_SCHEMA), "archive-index")


_INDEX_NAMES = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]


def _with_first(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names; each frame is fetched and decompressed once.

    Returns page_id, record_id, record_type, refers_to (a record id), payload and
    payload_digest, computed from what was read, or taken from a revisit's header.
    """

    def read(batches):
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        unpacker, at, frame, file, opened = zstandard.ZstdDecompressor(), None, b"", None, None
        for batch in batches:
            rows = []
            for page_id, bundle, frame_start, frame_bytes, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if (bundle, frame_start) != at:
                    if bundle != opened:
                        file, opened = store.open_input_file(f"{root}/{bundle}"), bundle
                    frame = unpacker.decompress(file.read_at(frame_bytes, frame_start))
                    at = bundle, frame_start
                fields, payload = parse_record(frame[start : start + size])
                revisit = fields["WARC-Type"] == "revisit"
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                rows.append((page_id, fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"), None if revisit else payload, digest))
                if len(rows) == 500:
                    yield _records(rows)
                    rows = []
            if rows:
                yield _records(rows)

    ordered = index.repartition("bundle", "frame_start").sortWithinPartitions("bundle", "frame_start", "record_start")
    return ordered.select(*_INDEX_NAMES).mapInArrow(
        read, "page_id long, record_id string, record_type string, refers_to string, payload binary, payload_digest string"
    )


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.string()]
    names = ["page_id", "record_id", "record_type", "refers_to", "payload", "payload_digest"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archive back and describe each page's payload.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, the
    page_id whose record holds the payload. Pages without a page_id are left out.
    """
    folder = storage.work_dir(pages.sparkSession, "warc")
    read = read_records(write_archive(pages, folder), folder)
    read = stored(read.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload"), "archived-records")
    held = read.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("held_by"), F.col("payload_bytes").alias("held_bytes")
    ).distinct()
    return read.join(held, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("held_by").alias("refers_to")
    )
