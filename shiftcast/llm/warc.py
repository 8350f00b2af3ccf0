"""Write pages as WARC archives and read them back.

The writer is deterministic: the same pages give the same files. Records are sorted by page id over all files, a file
ends when its compressed size reaches a limit, and equal payloads are stored once. Tasks write under temporary names;
only files that a finished task reported are renamed, and a manifest lists them, so lost executors leave no trace in
what readers see.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.session import materialize, ship_package

FILE_BYTES = 64 << 20
SHARD_RECORDS = 4_096
#: More tasks than this would not be started faster than they end; beyond it, shards grow.
MAX_SHARDS = 25_000
MIN_REVISIT_BYTES = 0
RECORD_DATE = "2024-01-01T00:00:00Z"
MANIFEST = "manifest.jsonl"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BOUND_SAMPLE = 500_000
_BATCH_BYTES = 16 << 20


def open_store(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder that the driver and all executors share, and the path in it."""
    if "://" not in folder and not folder.startswith("file:"):
        return pafs.LocalFileSystem(), folder
    return pafs.FileSystem.from_uri(folder.replace("s3a://", "s3://"))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = RECORD_DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response holding it."""
    http = _HTTP.format(len(payload)).encode()
    body = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _id(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", " ".join((url or "").split()) or f"urn:page:{page_id}"), ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    if refers_to is not None:
        fields[1:1] = [("WARC-Refers-To", _id(refers_to)),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + body + b"\r\n\r\n"


def _bounds_up_to(bounds: list[int], value: Column) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    listed = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    # Steps beyond the list find null, which counts as greater.
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                       lambda at, step: F.when(F.get(listed, at + step - 1) <= value, at + step).otherwise(at))


def _write_shards(folder: str, file_bytes: int):
    """Write sorted records; each record is a gzip member of its own. A row with ``refers_to`` precedes the page it marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        attempt, shard, number, out, refers_to = uuid.uuid4().hex, None, 0, None, None
        done: list[tuple] = []

        def close():
            out.close()
            done.append((f"part-{shard:06d}-{number:05d}.warc.gz", temporary, records, size))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "page_id", "url", "html", "refers_to"))):
                if row[4] is not None:
                    refers_to = row[4]
                    continue
                if out and (row[0] != shard or size >= file_bytes):
                    close()
                    number, out = (number + 1 if row[0] == shard else 0), None
                if not out:
                    shard, records, size = row[0], 0, 0
                    temporary = f"_temporary-{attempt}-{shard:06d}-{number:05d}"
                    out = store.open_output_stream(f"{root}/{temporary}", compression=None)
                data = gzip.compress(record(row[1], row[2], row[3] or b"", refers_to), 6, mtime=0)
                out.write(data)
                records, size, refers_to = records + 1, size + len(data), None
        if out:
            close()
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * 4, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                              ["file", "temporary", "records", "bytes"])
    return run


def write_pages(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> str:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder`` that all executors share; return it.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the smallest id is stored as a
    response and the others as revisits to it. Null html is an empty payload. ``page_id`` is unique and not null.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.encode("html", "UTF-8").alias("html"))
    keys = materialize(pages.select("page_id", F.sha1(F.coalesce("html", F.lit(b""))).alias("digest"),
                                    F.coalesce(F.length("html"), F.lit(0)).alias("n")), "payload-digests")
    firsts = (keys.where(F.col("n") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
              .where("copies > 1"))
    revisits = keys.join(firsts, "digest").where("page_id > refers_to").select("page_id", "refers_to")

    # Shard bounds come from a sample by hash, so they depend on the ids alone.
    rows = keys.count()
    shards = min(MAX_SHARDS, ceil(rows / SHARD_RECORDS))
    every = ceil(rows / _BOUND_SAMPLE)
    sampled = keys.where(F.pmod(F.xxhash64("page_id"), F.lit(max(every, 1))) == 0).select("page_id").toArrow()
    sample = sorted(sampled.column("page_id").to_pylist())
    bounds = sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []
    shard = _bounds_up_to(bounds, F.col("page_id"))
    # Revisit marks travel beside the pages and meet them in the sort, so every payload is shuffled once.
    sorted_pages = (pages.unionByName(revisits, allowMissingColumns=True).withColumn("shard", shard)
                    .repartitionById(len(bounds) + 1, "shard")
                    .sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last()))

    store, root = open_store(folder)
    store.create_dir(root)
    written = sorted_pages.mapInArrow(_write_shards(folder, file_bytes), "file string, temporary string, records long, bytes long").collect()
    written.sort(key=lambda r: r["file"])
    for r in written:
        store.move(f"{root}/{r['temporary']}", f"{root}/{r['file']}")
    with store.open_output_stream(f"{root}/_temporary-manifest") as out:
        for r in written:
            out.write((json.dumps({"file": r["file"], "records": r["records"], "bytes": r["bytes"]}) + "\n").encode())
    store.move(f"{root}/_temporary-manifest", f"{root}/{MANIFEST}")
    return folder


def parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and HTTP payload of every record of an open, unpacked archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        body = stream.read(int(fields["Content-Length"]))
        yield fields, body.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else body


def _read_files(folder: str, with_html: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64())] + [("html", pa.string())] * with_html)
        page = lambda name: int(name[len("<urn:page:"):-1])
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows: list[tuple] = []
                held = 0
                with store.open_input_stream(f"{root}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, payload in parse(stream):
                        revisit = fields["WARC-Type"] == "revisit"
                        size = int(payload.split(b"Content-Length: ")[1].split(b"\r\n")[0]) if revisit else len(payload)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if not revisit and payload_digest(payload) != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {file}")
                        rows.append((page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                                     page(fields["WARC-Refers-To"]) if revisit else None, digest, size)
                                    + ((None if revisit else payload.decode(),) if with_html else ()))
                        held += len(payload) * with_html
                        if len(rows) == 1_000 or held >= _BATCH_BYTES:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
    return run


def read_pages(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """Read the archives that the manifest of ``folder`` lists, and check every stored payload against its digest.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and, unless
    it is not wanted, ``html``, which is null for revisits.
    """
    ship_package(spark)
    store, root = open_store(folder)
    with store.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        files = [(json.loads(line)["file"],) for line in manifest.read().splitlines()]
    listed = spark.createDataFrame(files, "file string").repartition(max(1, len(files)))
    return listed.mapInArrow(_read_files(folder, with_html), "page_id long, url string, record_type string, refers_to long, "
                                                             "payload_digest string, payload_bytes long" + ", html string" * with_html)
