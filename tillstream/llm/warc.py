"""Write pages as WARC records, make the archives seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially. After
normalisation, each record is a separate gzip member, and a sidecar index gives any task random access to it.
"""

import gzip
import io
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.files import HadoopFileSystem
from tillstream.llm.frames import BATCH_BYTES, map_batches, store
from tillstream.llm.warc_files import (
    BLANK_LINE,
    INDEX_SUFFIX,
    normalize_file,
    open_file,
    read_header,
)

# WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPLIT_BYTES = 1024 * 1024
_TASK_BYTES = 128 * 1024 * 1024
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "original_id": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {**dict.fromkeys(_HEADER_FIELDS, pa.string()), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per `page_id, url, html` row to a new directory, as single-stream gzip files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: all rows with the smallest id
    become responses and the rest become revisits. A row with a null id is a response only if none of its
    duplicates has an id. Null html becomes an empty payload, a null url becomes `about:blank`, and line
    breaks in a url are percent-encoded. Other columns are ignored. Empty input produces an empty archive.
    """
    page_id = F.col("page_id")
    digest = F.col("digest")
    original = F.col("original")
    payloads = pages.select(
        page_id, "url", F.coalesce("html", F.lit("")).alias("payload")
    )
    payloads = payloads.withColumns(
        {"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}
    )
    by_digest = payloads.where(F.col("size") >= min_revisit_bytes).groupBy(digest)
    duplicates = by_digest.agg(
        F.min(page_id).alias("original"), F.count("*").alias("pages")
    ).where(F.col("pages") > 1)

    is_revisit = original.isNotNull() & ~page_id.eqNullSafe(original)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), digest),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, digest)),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    record = F.concat(_format_header("WARC/1.1", fields), http_header, body)
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": BLANK_LINE.decode(),
    }
    payloads.join(store(duplicates), "digest", "left").select(record).write.options(
        **options
    ).text(output_dir)


def normalize_archives(
    spark: SparkSession, source: str, target: str, level: int = 1
) -> DataFrame:
    """Rewrite each `.gz` archive in the `source` directory to `target` as a seekable archive with a sidecar index.

    Records are copied byte for byte and streamed regardless of size. Returns a materialised report with columns
    `source`, `archive`, `records` and `damage`. For a corrupt file, the records before the corruption are kept.
    """
    fs = HadoopFileSystem(spark, target)
    target_uri = fs.uri(target)
    if target_uri == HadoopFileSystem(spark, source).uri(source):
        raise ValueError("archives cannot be normalised in place")
    fs.make_folder(target)

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                yield pa.record_batch(
                    [
                        [value]
                        for value in (path, *normalize_file(path, target_uri, level))
                    ],
                    _REPORT_SCHEMA,
                )

    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )
    return store(
        map_batches(
            archives.select("_metadata.file_path"),
            normalize,
            from_arrow_schema(_REPORT_SCHEMA),
        )
    )


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the record index of normalised archives: `archive`, `offset`, `length`, `record_id` and `url`."""
    entries = (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
        .json(directory)
    )
    return entries.withColumn(
        "archive",
        F.concat(
            F.lit(HadoopFileSystem(spark, directory).uri(directory) + "/"), "archive"
        ),
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch only the records referenced by the given index rows.

    Returns `record_id`, `record_type`, `url`, `page_id`, the `original_id` that a revisit refers to, and
    the `payload` without its HTTP header. Missing fields are null.
    """
    # Repartition explicitly: Spark would otherwise size tasks by the index rows, not the records they reference.
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _TASK_BYTES, index.sparkSession.sparkContext.defaultParallelism
    )
    split = F.floor(F.col("offset") / _SPLIT_BYTES)
    locations = index.select("archive", "offset", "length").repartition(
        num_partitions, "archive", split
    )
    records = map_batches(
        locations.sortWithinPartitions("archive", "offset"),
        _fetch_records,
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its original response, and add that response's page id as `refers_to`.

    These columns are null if the original response is not in `records`.
    """
    records = store(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*columns)
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    referenced = originals.join(
        revisits.select("original_id").distinct(), "original_id", "semi"
    )
    resolved = revisits.join(
        store(referenced.dropDuplicates(["original_id"])), "original_id", "left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id: Column, digest: Column) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its response without a lookup."""
    md5_hex = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    to_batch = partial(pa.RecordBatch.from_pylist, schema=_RECORD_SCHEMA)
    locations = (location for batch in batches for location in batch.to_pylist())
    records, buffered_bytes = [], 0
    for archive, members in groupby(locations, lambda location: location["archive"]):
        with open_file(archive) as file:
            for member in members:
                record = gzip.decompress(
                    file.read_at(member["length"], member["offset"])
                )
                records.append(_parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield to_batch(records)
                    records, buffered_bytes = [], 0
    yield to_batch(records)


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    _, fields = read_header(stream)
    block = stream.read(int(fields["content-length"]))
    payload = (
        block.partition(BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
    return {column: fields.get(name) for column, name in _HEADER_FIELDS.items()} | {
        "payload": payload
    }
