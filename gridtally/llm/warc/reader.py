"""Read WARC archives in byte-range splits, without an index.

Each task scans its split for the gzip magic number and validates each candidate by decompressing it
and parsing the WARC header. A member belongs to the split it starts in, regardless of where it ends.
"""

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, replace, sequence, url_decode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.llm.warc.records import SIGNATURE, parse_records

DAMAGED = "damaged"
COLUMNS = {
    "path": "string",
    "offset": "long",
    "record_type": "string",
    "page_id": "long",
    "refers_to": "long",
    "url": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
    "fields": "map<string, string>",
}

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = zlib.MAX_WBITS | 16
# Upper bound on a deflate stored block: the payload bytes copied verbatim between block headers.
_STORED_BLOCK_BYTES = 2**16
_SMALLEST_SPLIT, _LARGEST_SPLIT = 2**17, 2**27
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13
_BATCH_BYTES = 4 * 2**20


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List the `path` and `length` of the archives under a directory, without reading them."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(directory)
    decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
    return files.select(decoded_path.alias("path"), "length")


def read_warc(
    archives: DataFrame,
    columns: Sequence[str] = tuple(COLUMNS),
    *,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the archives listed by `path` and `length`, returning one row per record.

    `payload_bytes` and `payload_digest` (SHA-256) are computed from the payload. Revisit records
    have no payload, so their values come from the headers. `fields` holds the WARC headers with
    lowercase names. Tasks emit only the requested `columns`. The result does not depend on
    `split_bytes`, which by default gives each core a few splits of up to 128 MB.

    Each corrupt byte range produces one row of type `damaged`, and reading resumes after it. Empty
    archives and rows with a null path are skipped. An archive listed twice is read once.
    """
    schema = StructType.fromDDL(
        ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    )
    arrow_schema = to_arrow_schema(schema)
    files = (
        archives.select("path", "length").dropna().where(col("length") > 0).distinct()
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    target_split_bytes = total_bytes // (
        4 * archives.sparkSession.sparkContext.defaultParallelism
    )
    split_bytes = split_bytes or min(
        max(target_split_bytes, _SMALLEST_SPLIT), _LARGEST_SPLIT
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            fs, path = FileSystem.from_uri(quote(split["path"], safe="/:@"))
            with fs.open_input_file(path) as file:
                for member in ArchiveReader(file).members(
                    split["start"], split["stop"] or file.size()
                ):
                    location = {"path": split["path"], "offset": member.offset}
                    rows += [location | record for record in member.records]
                    buffered_bytes += member.size
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    splits = _split_byte_ranges(files, split_bytes).repartition(
        total_bytes // split_bytes + 1
    )
    return splits.mapInArrow(read_partition, schema)


def _split_byte_ranges(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return each split's `path`, `start` and `stop`. `stop` is null for a file's last split."""
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    stop = col("start") + split_bytes
    splits = files.withColumn("start", explode(starts))
    return splits.select(
        "path", "start", when(stop < col("length"), stop).alias("stop")
    )


class GzipMember(NamedTuple):
    """A gzip member's byte range in the file, uncompressed size and parsed records."""

    offset: int
    end: int
    size: int
    records: list[dict]


class ArchiveReader:
    """Random-access reader for the gzip members of an open file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_offset = b"", 0

    def members(self, start: int, stop: int) -> Iterator[GzipMember]:
        """Yield the members that start in [start, stop), matching a sequential read of the file.

        Corruption is reported with the preceding member, so that only one split reports it.
        """
        if start == 0 and self._size and not self._decode(0):
            yield _make_damaged_member(0)
        member = self._search(self._sure_start(start, stop), stop)
        while member and member.offset < stop:
            next_member = self._decode(member.end)
            if member.offset >= start:
                yield member
                if not next_member and member.end < self._size:
                    yield _make_damaged_member(member.end)
            member = next_member or self._search(member.end, stop)

    def _sure_start(self, start: int, stop: int) -> int:
        """Return an offset from which a scan finds all the split's members and no nested ones.

        A payload may itself be an archive, whose members can look like top-level ones. Consecutive
        nested members cannot span more than one stored block, so a longer chain must be top-level.
        If the chain breaks sooner, retry from an earlier offset.
        """
        lookback = 0
        while lookback < start:
            first = self._search(start - lookback, stop)
            if not first:
                return stop
            last = first
            while last and last.end < min(
                first.offset + _STORED_BLOCK_BYTES, self._size
            ):
                last = self._decode(last.end)
            if last:
                return first.offset
            lookback = 2 * lookback + _STORED_BLOCK_BYTES
        return 0

    def _search(self, position: int, stop: int) -> GzipMember | None:
        """Return the first valid member that starts in [position, stop), or None."""
        while position < min(stop, self._size):
            magic_offset = self._read(
                position, _INFLATE_BYTES + len(_GZIP_MAGIC) - 1
            ).find(_GZIP_MAGIC)
            if magic_offset < 0:
                position += _INFLATE_BYTES
            elif position + magic_offset < stop and (
                member := self._decode(position + magic_offset)
            ):
                return member
            else:
                position += magic_offset + 1
        return None

    def _decode(self, offset: int) -> GzipMember | None:
        """Return the member at `offset` if it has a valid checksum and complete records, else None."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = offset
        try:
            while not decompressor.eof:
                compressed = self._read(position, _INFLATE_BYTES)
                content += decompressor.decompress(compressed)
                if not compressed or not SIGNATURE.startswith(
                    content[: len(SIGNATURE)]
                ):
                    return None
                position += len(compressed)
            records = list(parse_records(bytes(content)))
        except (zlib.error, ValueError):
            return None
        return GzipMember(
            offset, position - len(decompressor.unused_data), len(content), records
        )

    def _read(self, position: int, n_bytes: int) -> bytes:
        n_bytes = min(n_bytes, self._size - position)
        relative_offset = position - self._buffer_offset
        if relative_offset < 0 or relative_offset + n_bytes > len(self._buffer):
            self._buffer = self._file.read_at(_READ_BYTES, position)
            self._buffer_offset, relative_offset = position, 0
        return self._buffer[relative_offset : relative_offset + n_bytes]


def _make_damaged_member(offset: int) -> GzipMember:
    return GzipMember(offset, offset, 0, [{"record_type": DAMAGED}])
