"""Archiving of captured pages: write, read back, assemble."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import new_folder, stored
from starloom.llm.warc import assemble_captures, mark_revisits, read_warc, write_warc

CAPTURED_AT = "2024-01-01T00:00:00Z"


def archive_round_trip(captures: DataFrame, id_col: str) -> DataFrame:
    """Write captures as WARC files, read them back and report each capture as read.

    ``captures`` has a unique whole number ``id_col``, ``target_uri``, ``payload`` (binary), ``request``
    (an HTTP request header) and ``metadata`` (text fields).  Returns per capture its id,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` (id of the capture that
    holds the payload of a revisit), and the numbers of request and metadata records.
    """
    spark, name = captures.sparkSession, lambda kind: F.concat(F.lit(f"urn:{kind}:"), F.col(id_col))
    responses = mark_revisits(captures.withColumn("record_id", name("capture")), id_col)
    absent = F.lit(None).cast("string")
    record = lambda record_id, record_type, tied_to, refers_to, http, payload, digest: F.struct(
        record_id.alias("record_id"), record_type.alias("record_type"), tied_to.alias("concurrent_to"),
        refers_to.alias("refers_to"), http.alias("http"), payload.alias("payload"), digest.alias("payload_digest"))
    header = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), "payload_bytes", F.lit("\r\n\r\n"))
    to_capture = F.array("record_id")
    records = responses.select("target_uri", F.lit(CAPTURED_AT).alias("record_date"), F.explode(F.array(
        record(name("request"), F.lit("request"), to_capture, absent, F.col("request"), F.lit(b""), absent),
        record(F.col("record_id"), F.col("record_type"), F.lit(None).cast("array<string>"), F.col("refers_to"),
               header, F.col("payload"), F.col("payload_digest")),
        record(name("metadata"), F.lit("metadata"), to_capture, absent, absent,
               F.col("metadata").cast("binary"), absent))).alias("r")).select("target_uri", "record_date", "r.*")
    path = new_folder(spark, "warc")
    write_warc(records, path)
    found = assemble_captures(stored(read_warc(spark, path, keep_payload=False), "records"))
    number = lambda column: F.regexp_extract(column, r"(-?\d+)$", 1)
    return found.select(
        number("capture_id").cast("long").alias(id_col), "response.payload_bytes", "response.payload_digest",
        "response.record_type", F.when(F.col("response.refers_to").isNotNull(),
                                       number("response.refers_to").cast("long")).alias("refers_to"),
        F.size("requests").alias("n_requests"), F.size("metadata").alias("n_metadata"))
