"""Web archives (WARC 1.1) written by many tasks with the same bytes on every run.

Pages are ordered by id and cut into ranges of similar bytes.  Each range is
written by one task as files of bounded compressed size, under temporary names.
A manifest lists the files of the tasks that finished; only these get their
final names, so files of lost or repeated attempts never become visible.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.sharding import boundaries
from tagwise.llm.tables import read_table, saved
from tagwise.session import new_run_folder

#: Payload bytes in a range, and compressed bytes from which a new file begins.
RANGE_BYTES, FILE_BYTES = 1 << 25, 1 << 26
#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED = 100
#: Date of the records, the same on every run.
DATE = "2000-01-01T00:00:00Z"

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "name string, temporary string, records long, bytes long, sha256 string"


def _record_id(page: object, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page}:{digest}").urn


def _member(headers: dict, block: bytes) -> bytes:
    """One record as a gzip member of its own, so readers can start at any record."""
    head = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": len(block)}.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _page_record(page, url, payload: bytes, refers_to) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    return _member({
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_record_id(page, digest)}>",
        "WARC-Date": DATE, "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "WARC-Page-ID": page,
        "WARC-Profile": None if refers_to is None else _REVISIT, "WARC-Refers-To-Page-ID": refers_to,
        "WARC-Refers-To": None if refers_to is None else f"<{_record_id(refers_to, digest)}>"}, block)


class _File:
    """An archive file under a temporary name."""

    def __init__(self, store, base: str, name: str):
        self.name, self.temporary = name, f"_writing/{uuid.uuid4().hex}/{name}"
        store.create_dir(f"{base}/{self.temporary.rpartition('/')[0]}")
        self.stream, self.digest, self.bytes, self.records = store.open_output_stream(f"{base}/{self.temporary}", compression=None), hashlib.sha256(), 0, 0
        self.write(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{_record_id(name, 'file')}>", "WARC-Date": DATE,
                            "WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"), 0)

    def write(self, member: bytes, records: int = 1) -> None:
        self.stream.write(member)
        self.digest.update(member)
        self.bytes += len(member)
        self.records += records

    def closed(self) -> tuple:
        self.stream.close()
        return self.name, self.temporary, self.records, self.bytes, self.digest.hexdigest()


def _writer(folder: str, file_bytes: int):
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        file, current, number, marks, done = None, None, 0, (None, None), []
        for frame in frames:
            for part, page, marked, url, html, refers_to in zip(*(frame[c].astype(object).where(frame[c].notna(), None) for c in (
                    "range", "page_id", "marked", "url", "html", "refers_to"))):
                if marked == 0:  # says that the rows of this page repeat an earlier page
                    marks = (int(page), int(refers_to))
                    continue
                if file is not None and (part != current or file.bytes >= file_bytes):
                    done.append(file.closed())
                    file = None
                number = 0 if part != current else number + (file is None)
                current = part
                file = file or _File(store, base, f"pages-{part:06d}-{number:04d}.warc.gz")
                page = None if page is None else int(page)
                file.write(_page_record(page, url, (html or "").encode(), marks[1] if page is not None and page == marks[0] else None))
        if file is not None:
            done.append(file.closed())
        yield pd.DataFrame(done, columns=["name", "temporary", "records", "bytes", "sha256"])
    return write


def _publisher(folder: str):
    def publish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for name, temporary in zip(frame["name"], frame["temporary"]):
                if store.get_file_info(f"{base}/{temporary}").type == fs.FileType.File:  # else an earlier attempt moved it
                    store.move(f"{base}/{temporary}", f"{base}/{name}")
            yield frame
    return publish


def write_archives(pages: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new folder ``folder``.

    The payload is the html in UTF-8 (null: empty).  Of equal payloads of at
    least ``LEAST_SHARED`` bytes, the page with the smallest id holds the payload and
    the others refer to it.  Repeated rows of that page all hold it; rows with
    a null id always do.  Returns the manifest, also stored in
    ``folder/manifest``: ``name``, ``records``, ``bytes`` and ``sha256`` of each file.
    ``folder`` must be on storage that every executor can reach.
    """
    html = F.coalesce("html", F.lit(""))
    facts = saved(pages.select(F.col("page_id").cast("long").alias("id"), F.octet_length(html).cast("long").alias("size"),
                               F.sha2(html, 256).alias("digest")), "page-digests")
    firsts = facts.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    repeats = facts.join(firsts, "digest").where("id != refers_to").select(F.col("id").alias("page_id"), "refers_to").distinct()
    total = facts.agg(F.sum(F.col("size") + 1)).first()[0] or 1
    cuts = boundaries(facts.select("id", F.coalesce("id", F.lit(0)).alias("key"), (F.col("size") + 1).alias("size")),
                      total, -(-total // range_bytes))

    def find(ids: pd.Series) -> pd.Series:
        return pd.Series(pd.Index(cuts).searchsorted(ids.fillna(0), "right"))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.lit(1).alias("marked"), "url", "html",
                        F.lit(None).cast("long").alias("refers_to")).unionByName(
        repeats.select("page_id", F.lit(0).alias("marked"), "refers_to"), allowMissingColumns=True)
    ordered = (rows.withColumn("range", F.pandas_udf(find, "long")("page_id")).repartition("range")
               .sortWithinPartitions("range", "page_id", "marked", "url", "html"))
    manifest = saved(ordered.mapInPandas(_writer(folder, file_bytes), _MANIFEST), "archive-files")
    manifest.mapInPandas(_publisher(folder), _MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of every record of an archive file."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while lines.readline():
            headers = {}
            while (line := lines.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            yield headers, lines.read(int(headers["Content-Length"]))
            lines.read(4)


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """A row per page record of the files that the manifest in ``folder`` lists.

    Payload sizes and digests of stored payloads are computed from the bytes
    read; those of references come from their headers.  With ``payloads`` the
    stored html is returned too (null for references).
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for name in (name for frame in frames for name in frame["name"]):
            rows, held = [], 0
            with store.open_input_file(f"{base}/{name}") as stream:
                for headers, block in _records(stream):
                    if headers["WARC-Type"] == "warcinfo":
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = int(http.rpartition(b": ")[2]), headers["WARC-Payload-Digest"].partition(":")[2]
                    if headers["WARC-Type"] == "response":
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append((headers.get("WARC-Page-ID"), headers.get("WARC-Target-URI"), size, digest, headers["WARC-Type"],
                                 headers.get("WARC-Refers-To-Page-ID"),
                                 payload.decode() if payloads and headers["WARC-Type"] == "response" else None))
                    held += len(payload) * payloads + 200
                    if held > 1 << 24:
                        yield frame_of(rows)
                        rows, held = [], 0
            yield frame_of(rows)

    def frame_of(rows):
        return pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"], dtype=object)
    files = spark.read.parquet(f"{folder}/manifest").select("name")
    found = files.repartition(max(1, files.count()), "name").mapInPandas(
        read, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, html string")
    found = found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
    return found if payloads else found.drop("html")


def run_web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives in the shared folder and read back."""
    folder = f"{new_run_folder(spark, 'archives')}/warc"
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
