"""Write pages as deduplicated WARC archives and read them back.

Only headers are shuffled to find repeated payloads. Of the records with one payload the
one with the greatest id is kept as a response; the others become revisit records that
refer to it and carry no payload. Archives are written by Spark's text writer, whose line
separator ends each record, so any file system that Spark writes to will do.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import pages
from barsmith.session import new_run_dir

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 5_000
RECORD_END = "\r\n\r\n"
ID_PREFIX = "urn:page:"
RECORDS = ("record_id string, record_type string, target_uri string, payload_digest string, "
           "payload_bytes long, refers_to string, payload binary")


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(name + ": "), value, F.lit("\r\n"))


def resolve_revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``records`` (``page_id, url, html``) with digest, size and the response each refers to.

    Null html is an empty payload. ``refers_to`` is null for responses.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    sized = records.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("payload_digest"),
                           F.octet_length(html).cast("long").alias("payload_bytes"))
    originals = (sized.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    return (sized.join(originals, "payload_digest", "left")
            .withColumn("refers_to", F.when((F.col("payload_bytes") >= min_bytes)
                                            & (F.col("original") != F.col("page_id")), F.col("original")))
            .drop("original"))


def warc_records(resolved: DataFrame, date: str) -> DataFrame:
    """One text column with a whole WARC/1.1 record per row, without its final separator."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "")
    name = lambda key: F.concat(F.lit(f"<{ID_PREFIX}"), F.col(key).cast("string"), F.lit(">"))
    return resolved.select(F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name("page_id")),
        _header("WARC-Date", F.lit(date)),
        F.when(uri != "", _header("WARC-Target-URI", uri)).otherwise(""),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(
            _header("WARC-Refers-To", name("refers_to")),
            _header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block).alias("value"))


def write_archives(records: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z",
                   per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Write ``records`` to gzipped archives of at most ``per_archive`` records under ``path``.

    Rows that repeat a whole page become repeated records.
    """
    (warc_records(resolve_revisits(records), date).write.option("lineSep", RECORD_END)
     .option("compression", "gzip").option("maxRecordsPerFile", per_archive).text(path))


def parse_archive(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one archive, sized by their Content-Length; one record is held at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record starts with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != RECORD_END.encode():
            raise ValueError(f"record {headers.get('warc-record-id')} has a wrong length")
        http, _, payload = block.partition(b"\r\n\r\n")
        sized = next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        yield {"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"],
               "target_uri": headers.get("warc-target-uri"),
               "payload_digest": headers["warc-payload-digest"].partition(":")[2],
               "payload_bytes": int(sized.partition(b":")[2]),
               "refers_to": headers.get("warc-refers-to", "").strip("<>") or None, "payload": payload}


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of every archive under ``path``; revisits have an empty ``payload``."""
    schema = spark.createDataFrame([], RECORDS).select(*(columns or ["*"])).schema
    names = schema.fieldNames()

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(gzip.open(io.BytesIO(memoryview(content.as_buffer())))):
                    rows.append({name: record[name] for name in names})
                    size += len(record["payload"]) if "payload" in names else 100
                    if size > 8_000_000:
                        yield _batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parsed, schema)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to deduplicated archives, and list the records read back from them."""
    path = new_run_dir(spark, "warc")
    write_archives(pages(spark, data_dir, "page_id", "url", "html"), path)
    read = read_archives(spark, path, ["record_id", "record_type", "payload_digest", "payload_bytes", "refers_to"])
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       number("refers_to").alias("refers_to"))
