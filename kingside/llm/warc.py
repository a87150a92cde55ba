"""WARC archives: writing, reading, and replacing repeated payloads by revisit records.

Spark's text writer makes the files (every record ends with two line breaks,
which serve as its line separator), so writes are atomic per task and go to any
file system that Spark reaches. Repeats are found by shuffling headers alone.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE32_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Payload bytes handed from a file to Spark at once.
_BATCH_BYTES = 8 << 20
#: Records in one archive file at most, as a file is read by one task.
FILE_RECORDS = 20_000

HEADERS = "record_id long, uri string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def payload_digest(payload: Column) -> Column:
    """Upper-case base-32 SHA-1, in four groups of 40 bits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), _BASE32_HEX, _BASE32)


def write_archive(records: DataFrame, path: str) -> None:
    """Write (record_id, uri, payload string, record_type, refers_to, payload_digest) as gzipped WARC files.

    A NULL payload is empty and a NULL uri is left out; line breaks in a uri are
    escaped, so they can't forge a header. A revisit carries no payload, but the
    digest of the one it repeats. Fails when the folder exists.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:record:"), F.col(c).cast("string"), F.lit(">"))
    body = F.when(F.col("record_type") == "revisit", "").otherwise(F.coalesce("payload", F.lit("")))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", urn("record_id")),
        line("WARC-Date", now),
        F.coalesce(line("WARC-Target-URI", F.replace(F.replace("uri", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))), F.lit("")),
        F.coalesce(line("WARC-Refers-To", urn("refers_to")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
    )
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip")


def records_in(file: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (by lower-case name) and payload of each record in a gzipped archive, read by content length."""
    with gzip.GzipFile(fileobj=io.BytesIO(file)) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:80]!r}")
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.partition(b":")
                headers[name.decode().lower()] = value.strip().decode()
            yield headers, stream.read(int(headers["content-length"]))
            stream.read(4)


def _number(urn: str | None) -> int | None:
    return int(urn.rpartition(":")[2].rstrip(">")) if urn else None


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record with its headers, and ``payload`` (string) where asked for.

    ``payload_bytes`` is what the record itself holds, so 0 for a revisit. A
    folder without records gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(HEADERS + ", payload string" * payloads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        rows, held = [], 0
        for batch in batches:
            for file in batch.column("content"):
                for h, payload in records_in(file.as_py()):
                    row = (_number(h["warc-record-id"]), h.get("warc-target-uri"), h["warc-type"], _number(h.get("warc-refers-to")), h["warc-payload-digest"].removeprefix("sha1:"), len(payload))
                    rows.append((*row, payload.decode()) if payloads else row)
                    held += 200 + len(payload) * payloads
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(run, schema)


def archive(pages: DataFrame, path: str) -> None:
    """Write a response record for each (record_id, uri, payload)."""
    payload = F.coalesce("payload", F.lit(""))
    write_archive(
        pages.select("record_id", "uri", payload.alias("payload"), F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"), payload_digest(payload).alias("payload_digest")),
        path,
    )


def deduplicate(spark: SparkSession, source: str, target: str, least_bytes: int = 0) -> None:
    """Copy an archive, with all but one record of each payload turned into revisits.

    Of equal payloads of at least ``least_bytes``, the record with the largest id
    keeps its payload. Only headers are grouped by digest, combined per task
    first; payloads are shuffled by record id, so a page that makes up a third
    of the archive spreads evenly. A record stored twice under one id stays twice.
    """
    headers = read_archive(spark, source).where((F.col("payload_bytes") >= least_bytes) & (F.col("record_type") == "response"))
    originals = headers.groupBy("payload_digest").agg(F.max("record_id").alias("original"), F.min("record_id").alias("least")).where("original > least").drop("least")
    repeats = headers.select("record_id", "payload_digest").distinct().join(originals, "payload_digest").where("record_id < original")
    records = read_archive(spark, source, payloads=True).drop("refers_to").join(repeats, ["record_id", "payload_digest"], "left")
    write_archive(
        records.withColumn("refers_to", F.col("original")).withColumn("record_type", F.when(F.col("original").isNotNull(), "revisit").otherwise(F.col("record_type"))),
        target,
    )


def resolve(headers: DataFrame) -> DataFrame:
    """Headers with revisits resolved: ``payload_bytes`` is the length of the payload they repeat.

    Revisits join the responses by payload digest; one whose response is not in
    the archive keeps NULL there.
    """
    responses = headers.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("full_bytes"))
    revisits = headers.where("record_type = 'revisit'").join(responses, "payload_digest", "left").withColumn("payload_bytes", F.col("full_bytes")).drop("full_bytes")
    return headers.where("record_type <> 'revisit'").unionByName(revisits)
