"""WARC archives from and to chunk tables.

A payload is a run of rows: record number, chunk number and some bytes, with the length and SHA-1 so
far.  Writers and readers handle one chunk at a time, so a payload of any size needs little memory.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from payledger.llm.staging import staged
from payledger.session import fresh_output_dir

CHUNK_BYTES = 1 << 16
#: Rows that a task sends back at once.
BATCH_ROWS = 64

READ = ("record_id string, record_type string, refers_to string, target_uri string, "
        "chunk_no long, last boolean, n_bytes long, digest string, data binary")


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Gather rows into small Arrow batches."""
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema, strict=True)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema, strict=True)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the running length and digest to chunks that come in order."""
    for batch in batches:
        lengths, digests = [], []
        for chunk_no, data in zip(batch["chunk_no"].to_pylist(), batch["data"], strict=True):
            if chunk_no == 0:
                sha1, n_bytes = hashlib.sha1(), 0
            sha1.update(data.as_buffer())
            n_bytes += len(data.as_buffer())
            lengths.append(n_bytes)
            digests.append(_base32(sha1.digest()))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths, pa.int64()), pa.array(digests, pa.string())],
                                         names=[*batch.schema.names, "n_bytes", "digest"])


def chunk_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of ``record`` (unique integers) and ``payload`` (binary; null counts as empty).

    ``n_bytes`` and ``digest`` (SHA-1 in base32) cover the payload up to and with each chunk.  Other
    columns come as a struct, ``about``, with a record's last chunk.
    """
    others = [c for c in records.columns if c not in ("record", "payload")]
    n_chunks = F.greatest(F.ceil(F.length("payload") / chunk_bytes), F.lit(1)).cast("long")
    last = F.col("chunk_no") == F.col("n") - 1
    chunks = (records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
              .select("record", "payload", F.struct(*others).alias("about"), n_chunks.alias("n"))
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("chunk_no"))
              .select("record", "chunk_no", last.alias("last"), F.when(last, F.col("about")).alias("about"),
                      F.expr(f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes})").alias("data")))
    return chunks.mapInArrow(_digested, StructType([*chunks.schema, StructField("n_bytes", LongType()), StructField("digest", StringType())]))


def find_revisits(ends: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Among records with equal payloads of at least ``min_bytes``, the one with the largest id stays.

    ``ends`` holds ``record``, ``record_id``, ``n_bytes`` and ``digest``.  Adds ``refers_to_record``
    and ``refers_to``, null for records that keep their payload.  Null ids count as smallest; among
    equal ids the largest record number stays.
    """
    stays = (ends.where(F.col("n_bytes") >= min_bytes).groupBy("digest", "n_bytes")
             .agg(F.max(F.struct("record_id", "record")).alias("stays"), F.count("*").alias("n")).where("n > 1").drop("n"))
    is_revisit = F.col("stays.record") != F.col("record")
    return ends.join(stays, ["digest", "n_bytes"], "left").select(
        *ends.columns, F.when(is_revisit, F.col("stays.record")).alias("refers_to_record"),
        F.when(is_revisit, F.col("stays.record_id")).alias("refers_to"))


def _record_uri(record_id: object, record: int) -> str:
    return f"<urn:record:{'' if record_id is None else quote(str(record_id), safe='')}:{record}>"


def _headers(row: dict, date: str) -> bytes:
    """WARC headers and the HTTP header of a record; a revisit has nothing after it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['total_bytes']}\r\n\r\n").encode()
    revisit = row["refers_to_record"] is not None
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_uri(row['record_id'], row['record'])}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(row['target_uri'] or 'about:blank', safe=':/?#[]@!$&()*+,;=%~-._')}",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['total_bytes'])}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_uri(row['refers_to'], row['refers_to_record'])}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(records: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write rows of ``record_id``, ``target_uri`` and ``payload`` as gzipped WARC files.

    Returns the written table of archives (``path``, ``n_records``).  Each task writes a file of its
    own in the shared folder; a file counts only once its task has ended well, so tasks may run again.
    The folder must be one that pyarrow opens, such as a mounted path, HDFS or S3.
    """
    spark = records.sparkSession
    numbered = records.select("record_id", "target_uri", "payload", F.monotonically_increasing_id().alias("record"))
    chunks = staged(chunk_payloads(numbered, chunk_bytes), "warc_chunks", compression="zstd")
    ends = chunks.where("last").select("record", "n_bytes", "digest", "about.record_id", "about.target_uri")
    roles = find_revisits(ends, min_revisit_bytes).withColumnsRenamed({"n_bytes": "total_bytes", "digest": "payload_digest"})
    # A record's headers are one more row, sorted before its first chunk, so its data is shuffled once and not joined.
    heads = roles.withColumn("chunk_no", F.lit(-1).cast(chunks.schema["chunk_no"].dataType))
    rows = (heads.unionByName(chunks.select("record", "chunk_no", "data"), allowMissingColumns=True)
            .repartition("record").sortWithinPartitions("record", "chunk_no"))
    folder, date = fresh_output_dir(spark, "warc"), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        place, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        place.create_dir(root)
        path, n_records, member, repeats = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None, False
        with place.open_output_stream(path, compression=None) as out:
            while first is not None:
                for row in (r for k in range(first.num_rows) for r in first.slice(k, 1).to_pylist()):
                    if row["chunk_no"] < 0:
                        if member:
                            out.write(member.compress(b"\r\n\r\n") + member.flush())
                        member = zlib.compressobj(6, wbits=31)
                        out.write(member.compress(_headers(row, date)))
                        n_records, repeats = n_records + 1, row["refers_to_record"] is not None
                    elif not repeats:
                        out.write(member.compress(row["data"]))
                first = next((b for b in batches if b.num_rows), None)
            out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path.rsplit('/', 1)[1]}"]), pa.array([n_records])], names=["path", "n_records"])

    return staged(rows.mapInArrow(write, "path string, n_records long"), "warc_archives")


class _Stream:
    """Bytes of a gzipped file with many members, a block at a time."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, self.member, self.held = source, zlib.decompressobj(wbits=31), b""

    def more(self) -> bool:
        """Read on; False at the end of the file."""
        packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        packed = packed or self.source.read(CHUNK_BYTES)
        if not packed:
            return False
        if self.member.eof:
            self.member = zlib.decompressobj(wbits=31)
        self.held += self.member.decompress(packed, CHUNK_BYTES)
        return True

    def header(self) -> dict[str, str] | None:
        """Lines up to an empty one, as lower-case names with their values; None at the end."""
        while b"\r\n\r\n" not in self.held:
            if not self.more():
                return None
        head, self.held = self.held.split(b"\r\n\r\n", 1)
        pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
        return {name.lower(): value.strip() for name, _, value in pairs}

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.held and not self.more():
                raise ValueError("archive ends inside a record")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            if part:
                yield part


def _record_id(uri: str | None) -> str | None:
    return unquote(uri.strip("<>").split(":")[2]) or None if uri else None


def _records(source: pa.NativeFile) -> Iterator[tuple]:
    stream = _Stream(source)
    while (head := stream.header()) is not None:
        http = stream.header() or {}
        common = (_record_id(head["warc-record-id"]), head["warc-type"], _record_id(head.get("warc-refers-to")), head["warc-target-uri"])
        total, digest = int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-type"] == "revisit":
            yield *common, 0, True, total, digest, b""
        else:
            sha1, n_bytes, chunk_no = hashlib.sha1(), 0, 0
            for data in stream.body(total):
                sha1.update(data)
                n_bytes += len(data)
                yield *common, chunk_no, n_bytes == total, n_bytes, _base32(sha1.digest()), data
                chunk_no += 1
            if not total:
                yield *common, 0, True, 0, _base32(sha1.digest()), b""
            if _base32(sha1.digest()) != digest:
                raise ValueError(f"payload of {head['warc-record-id']} doesn't match its digest")
        for _ in stream.body(4):
            pass


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk table of all records in the files that ``archives`` lists in ``path``.

    ``n_bytes`` and ``digest`` cover the payload up to and with each chunk.  A revisit is one row
    without data, with length and digest of the full payload it repeats.  Damaged files fail the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                place, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
                with place.open_input_stream(name, compression=None) as source:
                    yield from _batches(_records(source), _schema(READ))

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, READ)
