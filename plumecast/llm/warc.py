"""Write web archives (WARC, ISO 28500), normalise them for random access, and read their records by index.

An archive gzipped as a single stream is not splittable: one task must read it from the start. ``normalise_archives``
decompresses each such stream once, rewrites every record as a separate gzip member, and writes a sidecar offset index.
Any number of tasks can then read arbitrary records in parallel.

Tasks open archives through ``pyarrow.fs``, so archives must be stored on a shared disk, HDFS, S3, GCS or Azure storage.
"""

import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from plumecast.llm.frames import broadcast_if_small, text_or_empty
from plumecast.runtime import checkpoint_dataframe, distribute_package
from plumecast.sources.files import Location
from plumecast.sources.tables import empty_table

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, target_uri string"

_CRLF = "\r\n"
_HTTP_RESPONSE_HEADER = (
    f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}{_CRLF}"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 2**20
_SPLIT_BYTES = 2**22
_RECORD_SCHEMA_DDL = (
    "file string, offset long, headers map<string, string>, payload binary"
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class WarcRecord(NamedTuple):
    """A WARC record: raw header bytes, parsed headers keyed by lower-case name, and the content block."""

    head: bytes
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP header stripped if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block


def write_pages(
    pages_df: DataFrame, folder: str, captured_at: str, *, min_revisit_bytes: int = 100
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder, gzipping each file as one stream.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID gets a response record,
    and the others get revisit records that refer to it. Duplicates of that row and pages with a null ID are also
    written as responses. Null ``html`` becomes an empty payload, and payloads are never split across records. A null
    ``url`` becomes ``about:blank``. Other columns are ignored, and empty input produces no records.
    """
    payload = text_or_empty("html")
    pages_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    originals_df = (
        pages_df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where(col("first_id") < col("last_id"))
        .drop("last_id")
    )
    records_df = pages_df.join(
        broadcast_if_small(originals_df), "digest", "left"
    ).select(_format_record(captured_at))
    records_df.write.option("zlib.compress.level", "BEST_SPEED").text(
        folder, compression="gzip", lineSep=2 * _CRLF
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, *, level: int = 4
) -> DataFrame:
    """Rewrite every archive in ``source`` into ``target`` with one gzip member per record, and index it.

    Archives may be uncompressed, single-member gzip or multi-member gzip with arbitrary boundaries. Each is streamed
    record by record through one task, and record bytes are preserved. The index is committed last and acts as a
    completion marker, so task retries and reruns skip finished archives. A corrupt archive fails the job with an error
    that names it. Returns each ``source`` file and its output ``file``.
    """
    distribute_package(spark)
    archives_df = (
        spark.read.format("binaryFile")
        .load(source)
        .select(col("_metadata.file_path").alias("uri"))
    )
    normalise = partial(
        _normalise_batches, target=Location(spark, target).uri, level=level
    )
    return checkpoint_dataframe(
        archives_df.mapInArrow(normalise, "source string, file string")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record of the normalised archives in ``folder``, or no rows if nothing was written there."""
    if not Location(spark, folder).exists():
        return empty_table(spark, INDEX_SCHEMA)
    return spark.read.json(
        folder, schema=INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``file``, ``offset``, ``headers`` and ``payload`` for the given rows of ``read_index``.

    Only the requested records are fetched, and each 4 MiB split of an archive may be read by a different task.
    """
    spark = index_df.sparkSession
    distribute_package(spark)
    # Set the partition count explicitly, or Spark would size partitions by the small index rows, not the records.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split_id = floor(col("offset") / _SPLIT_BYTES)
    entries_df = index_df.select("file", "offset", "length").repartition(
        n_partitions, "file", split_id
    )
    fetch = partial(_fetch_batches, folder=Location(spark, folder).uri)
    return entries_df.sortWithinPartitions("file", "offset").mapInArrow(
        fetch, _RECORD_SCHEMA_DDL
    )


def summarise_page_captures(records_df: DataFrame) -> DataFrame:
    """Return the page ID, payload size, payload SHA-256 and ``refers_to`` page for each ``write_pages`` record.

    Size and digest are computed from the payloads as read. A revisit inherits them from the response it refers to, or
    gets nulls if that response is missing.
    """
    headers = col("headers")
    captures_df = checkpoint_dataframe(
        records_df.select(
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses_df = captures_df.where(col("record_type") == "response")
    originals_df = responses_df.select(
        "response", col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    revisits_df = captures_df.where(col("record_type") == "revisit").select(
        "page_id", "record_type", "response"
    )
    resolved_df = revisits_df.join(originals_df.distinct(), "response", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response"
    )


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed archive, delimited by ``Content-Length`` regardless of block contents."""
    while version := stream.readline(_BUFFER_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record cannot begin with {version[:40]!r}")
        header_lines, headers, name = [version], {}, ""
        while (line := stream.readline(_BUFFER_BYTES)).rstrip(b"\r\n"):
            header_lines.append(line)
            field = line.decode(errors="replace")
            if field[0] in " \t" and headers:
                headers[name] += f" {field.strip()}"
            else:
                name, _, value = field.partition(":")
                name = name.lower()
                headers[name] = value.strip()
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a record has no length or is cut short")
        yield WarcRecord(b"".join([*header_lines, line]), headers, block)


def _format_record(captured_at: str) -> Column:
    """Build a column that serializes a page as a WARC record, without the two trailing CRLFs."""

    def build_record_id(id_column: str) -> Column:
        md5_hex = md5(concat_ws(" ", lit(captured_at), id_column, "digest"))
        return regexp_replace(
            md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_revisit = col("page_id") > col("first_id")
    block = when(is_revisit, _HTTP_RESPONSE_HEADER).otherwise(
        concat(lit(_HTTP_RESPONSE_HEADER), "payload")
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": coalesce(
            regexp_replace("url", r"[\x00-\x20]", "%20"), lit("about:blank")
        ),
        "WARC-Page-ID": col("page_id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("first_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block).cast("string"),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws(_CRLF, lit("WARC/1.1"), *header_lines, lit(""), block)


def _normalise_batches(
    batches: Iterator[pa.RecordBatch], target: str, level: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_file_system(target)
    for source in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        stem = source.rpartition("/")[2].partition(".")[0]
        name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
        if fs.get_file_info(f"{folder}/{name}{INDEX_SUFFIX}").type == FileType.NotFound:
            fs.create_dir(folder)
            with _open_atomic_output(
                fs, folder, name + INDEX_SUFFIX
            ) as index, _open_atomic_output(fs, folder, name) as archive:
                for record in _read_archive_records(source):
                    member = gzip.compress(
                        record.head + record.block + b"\r\n\r\n", level, mtime=0
                    )
                    index.write(
                        _format_index_line(
                            name, archive.tell(), len(member), record.headers
                        )
                    )
                    archive.write(member)
        yield pa.record_batch({"source": [source], "file": [name]})


def _format_index_line(
    name: str, offset: int, length: int, headers: dict[str, str]
) -> bytes:
    entry = {
        "file": name,
        "offset": offset,
        "length": length,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
    }
    return json.dumps(entry, separators=(",", ":")).encode() + b"\n"


def _read_archive_records(uri: str) -> Iterator[WarcRecord]:
    fs, path = _resolve_file_system(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as stream:
        try:
            yield from parse_records(
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
            )
        except Exception as error:
            error.add_note(f"in the archive {uri}")
            raise


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for (name, _), group in groupby(
        entries, lambda entry: (entry["file"], entry["offset"] // _BUFFER_BYTES)
    ):
        group = list(group)
        start = group[0]["offset"]
        end = group[-1]["offset"] + group[-1]["length"]
        fs, path = _resolve_file_system(f"{folder}/{quote(name)}")
        with fs.open_input_file(path) as archive:
            buffer = archive.read_at(end - start, start)
        rows = []
        for entry in group:
            buffer_offset = entry["offset"] - start
            (record,) = parse_records(
                io.BytesIO(
                    gzip.decompress(
                        buffer[buffer_offset : buffer_offset + entry["length"]]
                    )
                )
            )
            rows.append({**entry, "headers": record.headers, "payload": record.payload})
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


@contextmanager
def _open_atomic_output(
    system: FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. Spark ignores temporary files left by failed tasks."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    system.move(temp_path, f"{folder}/{name}")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI, mapping Hadoop's ``s3a:`` scheme to Arrow's ``s3:``."""
    return FileSystem.from_uri(
        f"s3:{uri.removeprefix('s3a:')}" if uri.startswith("s3a:") else uri
    )
