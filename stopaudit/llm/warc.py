"""Web archives: write pages as WARC records, normalise archives to one gzip member per record, read by offset."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopaudit.session import fresh_path, stored

BLOCK = 1 << 20
GZIP = 31
INDEX = "archive string, offset bigint, length bigint, record_id string, kind string"
RECORDS = "record_id string, kind string, refers_to string, target string, payload_bytes bigint, payload_digest string, payload binary"


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 1000) -> None:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) as gzip files in the folder ``path``.

    Pages with the same payload of at least ``least_bytes`` bytes are stored once: the one with the largest
    page_id is a response, the others are revisits of it, with their HTTP head but no body. Null html is an
    empty payload; a null page_id has no record id, a null url no target line; line breaks in a url are percent-encoded. ``date`` is the
    capture time of all records. Each file is one gzip stream, as many crawlers write them. No rows give no records.

    Digests are counted before their shuffle. Those of copies are written to the shared folder, and Spark splits
    the join partition of a payload that very many pages share.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    counted = (rows.filter(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("same"))
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    copies = stored(counted, fresh_path(pages.sparkSession, "page_copies"))
    joined = rows.join(copies, (F.col("digest") == F.col("same")) & (F.col("size") >= least_bytes), "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    body = F.concat(head, F.when(revisit, "").otherwise(F.col("html")))
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", target), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    joined.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)


def read_head(line: Callable[[], bytes]) -> tuple[bytes, dict[str, str]]:
    """The bytes of a record's head and its fields by lower-case name; blank lines before it are passed over."""
    text = line()
    while text in (b"\r\n", b"\n"):
        text = line()
    raw, fields = [], {}
    while text not in (b"\r\n", b"\n", b""):
        raw.append(text)
        name, _, value = text.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
        text = line()
    return b"".join(raw), fields


def normalise_archive(source: str, target: str) -> list[dict]:
    """Rewrite one compressed archive so that every record is a gzip member of its own.

    The source is inflated once, as a stream; memory does not grow with it or with its records. The new file
    and its index (``target`` + ``.idx``, a JSON line per record) take their names only when they are complete,
    so that a task can be repeated. Returns the index.
    """
    store, path = fs.FileSystem.from_uri(source)
    out_store, out_path = fs.FileSystem.from_uri(target)
    draft, found, offset = f"{out_path}.{uuid.uuid4().hex}", [], 0
    with store.open_input_stream(path, compression=None) as raw, out_store.open_output_stream(draft, compression=None) as out:
        stream = gzip.GzipFile(fileobj=raw)
        while (head := read_head(stream.readline))[0]:
            fields, member = head[1], zlib.compressobj(6, zlib.DEFLATED, GZIP)
            out.write(member.compress(head[0] + b"\r\n"))
            left = int(fields["content-length"])
            while left:
                if not (block := stream.read(min(BLOCK, left))):
                    raise EOFError(f"{source} ends within a record")
                left -= len(block)
                out.write(member.compress(block))
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            end = out.tell()
            found.append({"archive": target, "offset": offset, "length": end - offset, "record_id": fields.get("warc-record-id"), "kind": fields.get("warc-type")})
            offset = end
    with out_store.open_output_stream(f"{draft}.idx", compression=None) as out:
        out.write("".join(json.dumps(x) + "\n" for x in found).encode())
    out_store.move(f"{draft}.idx", f"{out_path}.idx")
    out_store.move(draft, out_path)
    return found


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Normalise all ``.gz`` archives of the folder ``source`` into the folder ``target``, one task for each.

    Both are folders that all executors reach. Returns the offsets of all records, read from the written indices.
    """
    store, path = fs.FileSystem.from_uri(source)
    out_store, out_path = fs.FileSystem.from_uri(target)
    out_store.create_dir(out_path)
    names = sorted(x.base_name for x in store.get_file_info(fs.FileSelector(path)) if x.base_name.endswith(".gz"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                normalise_archive(f"{source}/{name}", f"{target}/{name}")
                yield pa.RecordBatch.from_pydict({"name": [name]})

    files = spark.createDataFrame([(x,) for x in names], "name string").repartition(max(1, len(names)))
    files.mapInArrow(work, "name string").write.format("noop").mode("overwrite").save()
    return spark.read.schema(INDEX).json(f"{target}/*.idx") if names else spark.createDataFrame([], INDEX)


def read_record(raw: bytes) -> dict:
    """What a stored record says of its page, with the payload and its own digest if it has one."""
    data = io.BytesIO(zlib.decompress(raw, GZIP))
    _, fields = read_head(data.readline)
    body = data.read(int(fields["content-length"]))
    http, _, payload = body.partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()
    return {"record_id": fields.get("warc-record-id"), "kind": fields["warc-type"], "refers_to": fields.get("warc-refers-to"), "target": fields.get("warc-target-uri"),
            "payload_bytes": size if revisit else len(payload), "payload_digest": digest, "payload": None if revisit else payload}


def read_archives(index: DataFrame) -> DataFrame:
    """Read every record of an offset index (archive, offset, length): its identity, digest, size and payload."""
    kind = pa.schema([(x, pa.int64() if x == "payload_bytes" else pa.binary() if x == "payload" else pa.string())
                      for x in ("record_id", "kind", "refers_to", "target", "payload_bytes", "payload_digest", "payload")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            out, size = [], 0
            for at in batch.to_pylist():
                if at["archive"] != name:
                    store, path = fs.FileSystem.from_uri(at["archive"])
                    name, file = at["archive"], store.open_input_file(path)
                file.seek(at["offset"])
                out.append(read_record(file.read(at["length"])))
                size += out[-1]["payload_bytes"]
                if size > 4 * BLOCK:
                    yield pa.RecordBatch.from_pylist(out, kind)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, kind)

    return index.select("archive", "offset", "length").mapInArrow(read, RECORDS)
