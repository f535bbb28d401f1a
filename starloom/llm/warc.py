"""Web archives: writing and reading WARC files, and assembly of captures.

Files are written and read by Spark's text source, whose line separator is the
end of a record, so any storage that Spark reaches will do.  A payload that holds
the separator itself is put together again by its Content-Length.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.stored import bound_batches

VERSION = "WARC/1.1"
_BETWEEN = f"\r\n\r\n{VERSION}\r\n"
_ANCHORS = ("response", "revisit")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, record_date string, concurrent_to array<string>, "
    "refers_to string, http string, payload binary, payload_bytes long, payload_digest string")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column; null counts as empty."""
    digest = F.sha1(F.coalesce(payload, F.lit(b"")))
    quads = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*quads), _DIGITS, _BASE32)


def mark_revisits(responses: DataFrame, order_col: str) -> DataFrame:
    """Keep one response per payload; the others become revisits of it.

    ``responses`` has ``record_id``, ``payload`` (null counts as empty) and a unique
    ``order_col``: of equal payloads the row where it is largest stays the response.
    Adds ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest``; a revisit
    loses its payload, and keeps its full length and digest.
    """
    known = responses.withColumn("payload", F.coalesce("payload", F.lit(b""))) \
        .withColumn("payload_bytes", F.octet_length("payload").cast("long")) \
        .withColumn("payload_digest", payload_digest(F.col("payload")))
    kept = known.groupBy("payload_digest", "payload_bytes").agg(
        F.max_by("record_id", order_col).alias("kept_id"), F.count("*").alias("copies")) \
        .where("copies > 1").drop("copies")
    revisit = F.col("kept_id").isNotNull() & ~F.col("kept_id").eqNullSafe(F.col("record_id"))
    return known.join(kept, ["payload_digest", "payload_bytes"], "left") \
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response")) \
        .withColumn("refers_to", F.when(revisit, F.col("kept_id"))) \
        .withColumn("payload", F.when(~revisit, F.col("payload"))).drop("kept_id")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files into the new folder ``path``.

    Columns as in ``RECORD_SCHEMA``.  ``http`` is the HTTP header with its blank line, or
    null; null fields are left out of the record's header, and line breaks in fields
    are percent-encoded.  Other columns are ignored.
    """
    def field(name: str, value: Column) -> Column:
        safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        return F.concat(F.lit(f"{name}: "), safe)

    http = F.coalesce("http", F.lit("")).cast("binary")
    block = F.concat(http, F.coalesce("payload", F.lit(b"")))
    kind = F.when(F.col("record_type") == "metadata", "application/warc-fields").otherwise(
        F.concat(F.lit("application/http; msgtype="),
                 F.when(F.col("record_type") == "request", "request").otherwise("response")))
    header = F.concat_ws(
        "\r\n", F.lit(VERSION), field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", F.col("record_date")), field("WARC-Target-URI", F.col("target_uri")),
        F.transform("concurrent_to", lambda x: field("WARC-Concurrent-To", F.concat(F.lit("<"), x, F.lit(">")))),
        field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        F.when(F.col("record_type") == "revisit", f"WARC-Profile: {_PROFILE}"),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("Content-Type", kind), F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.lit("\r\n"))
    # The text source adds the last line break of each record itself.
    record = F.concat(header.cast("binary"), block, F.lit(b"\r\n")).cast("string")
    records.select(record.alias("value")).write.option("lineSep", "\r\n") \
        .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _field_map(header: bytes) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    for line in header.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    return fields


def _record(header: bytes, block: bytes, keep_payload: bool) -> dict:
    fields = _field_map(header)
    first = lambda name: fields.get(name, [None])[0]
    bare = lambda value: value and value.removeprefix("<").removesuffix(">")
    kind, http, payload = first("warc-type"), None, block
    if (first("content-type") or "").startswith("application/http"):
        head, blank, payload = block.partition(b"\r\n\r\n")
        http = (head + blank).decode("utf-8", "replace")
    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":  # its payload lies in the record that it refers to
        size = int(_field_map((http or "").encode()).get("content-length", ["0"])[0])
        digest = (first("warc-payload-digest") or "").removeprefix("sha1:") or None
    return {"record_id": bare(first("warc-record-id")), "record_type": kind, "target_uri": first("warc-target-uri"),
            "record_date": first("warc-date"), "concurrent_to": [bare(x) for x in fields.get("warc-concurrent-to", [])],
            "refers_to": bare(first("warc-refers-to")), "http": http, "payload": payload if keep_payload else None,
            "payload_bytes": size, "payload_digest": digest}


def _reader(keep_payload: bool, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = b""
        for batch in batches:
            found = []
            for line in batch.column(0):
                part += line.as_buffer().to_pybytes()
                header, blank, block = part.removeprefix(f"{VERSION}\r\n".encode()).partition(b"\r\n\r\n")
                size = int(_field_map(header).get("content-length", ["0"])[0])
                if not blank or len(block) < size:  # the record goes on behind a separator of its own
                    part += _BETWEEN.encode()
                    continue
                found.append(_record(header, block[:size], keep_payload))
                part = b""
            yield pa.RecordBatch.from_pylist(found, schema=schema)
        if part:
            raise ValueError(f"The archive ends inside a record: {part[:200]!r}")
    return read


def read_warc(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """Read gzipped WARC files as rows of ``RECORD_SCHEMA``.

    Length and digest are those of the payload read, or for a revisit those its
    headers state.  ``keep_payload=False`` leaves the payload itself null, for jobs that
    need only headers and digests.
    """
    bound_batches(spark)
    text = pa.string()
    schema = pa.schema([
        ("record_id", text), ("record_type", text), ("target_uri", text), ("record_date", text),
        ("concurrent_to", pa.list_(text)), ("refers_to", text), ("http", text), ("payload", pa.binary()),
        ("payload_bytes", pa.int64()), ("payload_digest", text)])
    return spark.read.option("lineSep", _BETWEEN).text(path) \
        .select(F.col("value").cast("binary").alias("value")).mapInArrow(_reader(keep_payload, schema), RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture into one nested row.

    A response or revisit is the capture.  Requests and metadata belong to it if they
    name it in ``concurrent_to``, are named by it, or are so tied to a request or metadata
    record of it; of several captures the smallest id counts.  Returns ``capture_id``,
    ``response`` (a struct), ``requests`` and ``metadata`` (arrays of structs, by record id).  A
    record that leads to no capture gives a row with a null response, under its own id.
    """
    parts = [c for c in records.columns if c != "concurrent_to"]
    anchors = records.where(F.col("record_type").isin(*_ANCHORS))
    others = records.where(F.col("record_type").isin("request", "metadata"))
    named = records.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    ties = named.union(named.select("b", "a")).distinct()
    direct = ties.join(anchors.select(F.col("record_id").alias("b")).distinct(), "b") \
        .groupBy("a").agg(F.min("b").alias("capture_id"))
    over = ties.join(direct.select(F.col("a").alias("b"), "capture_id"), "b") \
        .groupBy("a").agg(F.min("capture_id").alias("over_id"))
    placed = others.join(direct, others.record_id == direct.a, "left").drop("a") \
        .join(over, others.record_id == over.a, "left") \
        .withColumn("capture_id", F.coalesce("capture_id", "over_id", "record_id"))
    collected = lambda kind: F.array_sort(F.collect_list(F.when(F.col("record_type") == kind, F.struct(*parts))))
    companions = placed.groupBy("capture_id").agg(
        collected("request").alias("requests"), collected("metadata").alias("metadata"))
    responses = anchors.select(F.col("record_id").alias("capture_id"), F.struct(*parts).alias("response"))
    return responses.join(companions, "capture_id", "full").select("capture_id", "response", "requests", "metadata")
