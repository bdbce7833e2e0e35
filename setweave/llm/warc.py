"""WARC archives of web pages: a deterministic sharded writer, and a reader.

Files hold gzip members, one per record, so any record can be read by itself.
Names and bytes of the files depend only on the pages and the parameters, not on
partitions, retries or the time of the run.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setweave.llm.ranks import number_rows, stored
from setweave.llm.words import limit_batches
from setweave.session import scratch_dir
from setweave.sources.files import _file_system, delete_folder

FILE_BYTES = 64 << 20  # a file is closed once its compressed size reaches this
# Pages in a row that one task writes: some 50 MB compressed for usual pages. The driver
# and each task hold the first id of every block, 4 MB for a billion pages.
BLOCK_PAGES = 2048
DATE = "2000-01-01T00:00:00Z"  # the pages carry no crawl date; a fixed one keeps archives reproducible
NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "warc-record")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, str(page_id))}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record as a gzip member.

    A revisit keeps the HTTP head of its page, with the length of the full
    payload, and names the record that holds the same payload.
    """
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", "".join(c for c in url or "about:blank" if c not in "\r\n")),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        ("X-Page-ID", str(page_id)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[4:4] = [
            ("WARC-Profile", PROFILE),
            ("WARC-Refers-To", record_id(refers_to)),
            ("X-Refers-To-Page-ID", str(refers_to)),
        ]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", mtime=0)


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def read_records(stream: io.RawIOBase) -> Iterator[Record]:
    """The records of an archive, read one after another."""
    with gzip.open(stream) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record starts with {line[:40]!r}")
            headers = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = file.read(int(headers["Content-Length"]))
            if file.read(4) != b"\r\n\r\n" or len(block) != int(headers["Content-Length"]):
                raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
            yield Record(headers, block)


def mark_revisits(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """page_id, key and refers_to, the smallest page_id with an equal payload, of pages other than that one.

    Payloads are compared by their SHA-256, the key, and length, and only those
    are shuffled. Payloads below ``smallest`` bytes never refer to another.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keys = pages.select("page_id", F.unhex(F.sha2(payload, 256)).alias("key"), F.octet_length(payload).alias("size"))
    keys = keys.where(F.col("size") >= smallest)
    first = keys.groupBy("key", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(first, ["key", "size"]).where("page_id > refers_to").select("page_id", "key", "refers_to").distinct()


def blocks_of(pages: DataFrame, size: int) -> Callable[[str], Column]:
    """A function from page_id to the number of its block, a run of about ``size`` pages in the order of page_id.

    Every ``size``-th page_id starts a block, so blocks follow from the ids alone.
    Rows that share a page_id share a block.
    """
    starts = number_rows(pages.select("page_id"), ["page_id"]).where(F.col("row_number") % size == 0)
    starts = np.unique([r.page_id for r in starts.select("page_id").collect()]).astype(np.int64)
    shared = pages.sparkSession.sparkContext.broadcast(starts)

    @F.arrow_udf("long")
    def block(page_id: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared.value, page_id.to_numpy(zero_copy_only=False), side="right") - 1)

    return block


def write_archives(
    pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, smallest: int = 0, block_pages: int = BLOCK_PAGES
) -> DataFrame:
    """Write one record per page (page_id, url, html) below ``folder``; returns the manifest of its files.

    Pages are sorted by page_id and cut into blocks of ``block_pages``. Each
    block is written as one or more files, a new one starting when the compressed
    size reaches ``file_bytes``. A task writes to names of its own attempt; when
    all are done, the files of the successful attempts get their final names, and
    the manifest (path, records, bytes, first_page, last_page) is written last. A
    lost or repeated task therefore leaves nothing in the archive. Use a new
    ``folder`` for each archive.

    A null html is an empty payload, a null page_id is left out, since records
    need an id. Every row of a repeated page_id gets a record. An empty table gives
    an empty manifest.
    """
    limit_batches(pages.sparkSession)
    folder = folder.rstrip("/")
    attempts = f"{folder}/_attempts-{uuid.uuid4().hex}"
    system, base = _file_system(attempts)
    system.create_dir(base, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _file_system(attempts)
        attempt, out, row, files, marked, marks = uuid.uuid4().hex, None, None, [], None, {}
        block, part = None, 0
        for batch in batches:
            for at, page_id, url, html, key, refers_to in batch.itertuples(index=False, name=None):
                if page_id != marked:
                    marked, marks = page_id, {}
                if key is not None:
                    marks[bytes(key)] = int(refers_to)
                    continue
                if out is not None and (at != block or row[3] >= file_bytes):
                    out.close()
                    files.append(row)
                    out = None
                if out is None:
                    block, part = at, part + 1 if at == block else 0
                    name = f"pages-{block:08d}-{part:04d}.warc.gz"
                    out = system.open_output_stream(f"{base}/{attempt}-{name}", compression=None)
                    row = [f"{attempts}/{attempt}-{name}", f"{folder}/{name}", 0, 0, page_id, page_id]
                payload = (html or "").encode()
                record = build_record(page_id, url, payload, marks.get(hashlib.sha256(payload).digest()) if marks else None)
                out.write(record)
                row[2], row[3], row[5] = row[2] + 1, row[3] + len(record), page_id
        if out is not None:
            out.close()
            files.append(row)
        yield pd.DataFrame(files, columns=["written", "path", "records", "bytes", "first_page", "last_page"])

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for written, path in zip(batch.written, batch.path):
                system, source = _file_system(written)
                target = _file_system(path)[1]
                try:
                    system.move(source, target)
                except OSError:  # an earlier attempt of this task has moved it
                    system.open_input_file(target).close()
            yield batch.drop(columns="written")

    rows = pages.where(F.col("page_id").isNotNull()).select(F.col("page_id").cast("long"), "url", "html")
    none = F.lit(None).cast("string")
    # The mark of a revisit comes as a row of its own before its page, so that pages are moved once only.
    marks = mark_revisits(rows, smallest).select("page_id", none.alias("url"), none.alias("html"), "key", F.col("refers_to").cast("string"))
    rows = rows.select("*", F.lit(None).cast("binary").alias("key"), none.alias("refers_to"))
    laid = rows.unionAll(marks).select(blocks_of(rows, block_pages)("page_id").alias("block"), *rows.columns)
    laid = laid.repartition("block").sortWithinPartitions("block", "page_id", F.col("key").desc_nulls_last(), "url", "html")
    schema = "path string, records long, bytes long, first_page long, last_page long"
    files = stored(laid.mapInPandas(write, f"written string, {schema}"), "archive-files")
    manifest = stored(files.mapInPandas(publish, schema), "archive-manifest")
    delete_folder(attempts)
    return manifest


def read_archives(manifest: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to, url and payload (null for revisits) of each record.

    Digests of responses are computed anew from the payload and compared with
    the record's own; a difference stops the job.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
        for path in (p for batch in batches for p in batch.path):
            system, local = _file_system(path)
            with system.open_input_stream(local, compression=None) as stream:
                rows, held = [], 0
                for headers, block in read_records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind, refers = headers["WARC-Type"], headers.get("X-Refers-To-Page-ID")
                    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
                        raise ValueError(f"payload of page {headers['X-Page-ID']} in {path} is damaged")
                    page = int(headers["X-Page-ID"])
                    rows.append((page, size, digest, kind, refers, headers["WARC-Target-URI"], payload if kind == "response" else None))
                    held += len(payload)
                    if held > 8 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to string, url string, payload binary"
    )
    # Files are large: one a task.
    paths = manifest.select("path").repartition(max(1, manifest.count()))
    return paths.mapInPandas(read, schema).withColumn("refers_to", F.col("refers_to").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives to the shared folder and list the records read back."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    manifest = write_archives(pages, f"{scratch_dir(spark, 'llm')}/warc-{uuid.uuid4().hex}")
    return read_archives(manifest).drop("payload")
