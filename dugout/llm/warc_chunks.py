"""WARC archives read and written as tables of record chunks.

A payload is cut into chunks, each a WARC segment record of its own with the
record's identifier and the chunk's number, so that no step holds a whole
oversized payload. Digests are carried from chunk to chunk. Payloads seen
before are written as revisit records without content.

Spark's text writer puts the archives down: a row is one segment, and the
line separator is the empty line that ends a WARC record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.storage import written

END = b"\r\n\r\n"
#: ``segmented`` records have several chunks; the last of them says how long the whole record is. ``skipped`` bytes of
#: HTTP headers stand before a payload.
CHUNKS = ("record_id string, chunk long, segmented boolean, record_type string, target string, refers_to string, "
          "declared_digest string, total_bytes long, skipped long, data binary")
KINDS = [pa.string(), pa.int64(), pa.bool_(), *[pa.string()] * 4, pa.int64(), pa.int64(), pa.binary()]
RECORDS = ("record_id string, record_type string, target string, refers_to string, payload_bytes long, "
           "payload_digest string, intact boolean")
RECORD_KINDS = [*[pa.string()] * 4, pa.int64(), pa.string(), pa.bool_()]


def names_of(ddl: str) -> list[str]:
    return [part.split()[0] for part in ddl.split(", ")]


def batch_of(rows: list[tuple], ddl: str, kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names_of(ddl))


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(records: DataFrame, path: str, chunk_bytes: int = 1 << 20, file_chunks: int = 64) -> None:
    """Writes ``records`` (record_id, target, payload, digest, refers_to) as archives under ``path``.

    A record with ``refers_to`` becomes a revisit of that record, any other a
    response. Long payloads become a first segment and continuation records.
    An archive holds ``file_chunks`` segments at most, so each stays small enough to be read by one task.
    """
    text = lambda c: c.cast("string")
    revisit = F.col("refers_to").isNotNull()
    size = F.when(revisit, 0).otherwise(F.octet_length("payload"))
    last = F.greatest(F.lit(0), F.ceil(size / chunk_bytes).cast("int") - 1)
    cut = records.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk")).withColumn(
        "data", F.when(revisit, F.lit(b"")).otherwise(
            F.expr(f"substring(payload, chunk * {chunk_bytes} + 1, {chunk_bytes})")))
    kind = F.when(F.col("chunk") > 0, "continuation").when(revisit, "revisit").otherwise("response")
    plain = F.regexp_replace(F.coalesce("target", F.lit("")), r"\s", "%20")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), text(value), F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.when(
            F.col("chunk") > 0, F.concat(F.lit("#"), text(F.col("chunk")))).otherwise(""), F.lit(">"))),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z\r\n"), line("WARC-Target-URI", plain),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to"), F.lit(">"))),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.when(F.col("last") > 0, F.concat(
            line("WARC-Segment-Number", F.col("chunk") + 1),
            F.when(F.col("chunk") > 0, line("WARC-Segment-Origin-ID", F.concat(
                F.lit("<"), F.col("record_id"), F.lit(">")))).otherwise(""),
            F.when(F.col("chunk") == F.col("last"), line("WARC-Segment-Total-Length", size)).otherwise(""))).otherwise(""),
        line("Content-Length", F.octet_length("data")), F.lit("\r\n"))
    cut.select(F.concat(head, text(F.col("data"))).alias("value")).write.option(
        "lineSep", END.decode()).option("maxRecordsPerFile", file_chunks).text(path)


def parse_archive(data: memoryview) -> Iterator[tuple]:
    """The ``CHUNKS`` rows of one archive's bytes, gzipped or not; header names may be in any case."""
    if bytes(data[:2]) == b"\x1f\x8b":
        data = memoryview(gzip.decompress(data))
    at = 0
    while at < len(data):
        # Headers are short; only their bytes are copied.
        head = b""
        while END not in head:
            if at + len(head) >= len(data):
                raise ValueError("an archive ends within a record's header")
            head = bytes(data[at:at + len(head) + 4096])
        head = head[:head.index(END)]
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        fields = {name.strip().lower(): value.strip() for name, _, value in lines}
        start = at + len(head) + len(END)
        at = start + int(fields["content-length"])
        if at > len(data):
            raise ValueError("an archive ends within a record's content")
        chunk = int(fields.get("warc-segment-number", 1)) - 1
        record = fields["warc-segment-origin-id" if chunk else "warc-record-id"].strip("<>")
        skipped = 0
        if not chunk and fields.get("content-type", "").startswith("application/http"):
            headers = bytes(data[start:at]).partition(END)
            skipped = len(headers[0]) + len(headers[1])
        total = fields.get("warc-segment-total-length")
        yield (record, chunk, "warc-segment-number" in fields, fields["warc-type"], fields.get("warc-target-uri"),
               fields.get("warc-refers-to", "").strip("<>") or None,
               fields.get("warc-payload-digest", "").partition(":")[2] or None, total and int(total), skipped,
               bytes(data[start + skipped:at]))
        at += len(END)


def read_chunks(spark: SparkSession, path: str, batch_bytes: int = 1 << 22) -> DataFrame:
    """The chunked record table of the archives under ``path``: one row per record or segment of one."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for row in parse_archive(memoryview(content.as_buffer())):
                    held.append(row)
                    size += len(row[-1])
                    if size >= batch_bytes:
                        yield batch_of(held, CHUNKS, KINDS)
                        held, size = [], 0
                yield batch_of(held, CHUNKS, KINDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, CHUNKS)


def read_records(chunks: DataFrame) -> DataFrame:
    """One row per record: record_id, record_type, target, refers_to, payload_bytes, payload_digest, intact.

    Chunks pass in order and only the running digest of one record is held.
    ``intact`` says that every chunk is there and the digest is the declared
    one, if any is. A revisit has its own record's size, 0, and the declared
    digest. Segments that share a record's identifier are taken for one record; no archives give no rows.
    """
    def finished(first: dict, state, size: int, total: int | None) -> tuple:
        found = base64.b32encode(state.digest()).decode()
        declared = first["declared_digest"]
        if first["record_type"] == "revisit":
            found = declared
        whole = not first["segmented"] or size + first["skipped"] == total
        return (first["record_id"], first["record_type"], first["target"], first["refers_to"], size, found,
                whole and declared in (None, found))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digests records of one chunk where they are read, and hands on the chunks of the others."""
        none = [None] * len(RECORD_KINDS)
        for batch in batches:
            rows = []
            others = batch.drop_columns(["data"]).to_pylist()
            for row, data in zip(others, batch["data"], strict=True):
                if row["segmented"]:
                    rows.append((*none, *row.values(), data.as_py()))
                else:
                    data = data.as_buffer()
                    rows.append((*finished(row, hashlib.sha1(data), len(data), None), *[None] * len(KINDS)))
            yield batch_of(rows, both, RECORD_KINDS + KINDS)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, state, size, total = None, None, 0, None
        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                if first is None or batch["record_id"][i].as_py() != first["record_id"]:
                    if first is not None:
                        done.append(finished(first, state, size, total))
                    first = batch.slice(i, 1).drop_columns(["data"]).to_pylist()[0]
                    state, size, total = hashlib.sha1(), 0, None
                data = batch["data"][i].as_buffer()
                state.update(data)
                size += len(data)
                total = batch["total_bytes"][i].as_py() or total
            yield batch_of(done, RECORDS, RECORD_KINDS)
        yield batch_of([] if first is None else [finished(first, state, size, total)], RECORDS, RECORD_KINDS)

    both = ", ".join([*(f"found_{part}" for part in RECORDS.split(", ")), CHUNKS])
    # Written, so that each archive is parsed once for both kinds.
    once = written(chunks.mapInArrow(single, both), "record-chunks")
    whole = once.where("NOT coalesce(segmented, false)").select(
        *[F.col(f"found_{name}").alias(name) for name in names_of(RECORDS)])
    # The shuffle deals by record, so a record's chunks meet, one after another.
    cut = once.where("segmented").select(*names_of(CHUNKS)).repartition("record_id").sortWithinPartitions("record_id", "chunk")
    return whole.unionByName(cut.mapInArrow(joined, RECORDS))
