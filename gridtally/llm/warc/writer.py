"""Write pages to WARC archives, deduplicating identical payloads."""

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, sha2

from gridtally.filesystem import FileSystemPath
from gridtally.llm.batches import configure_for_texts
from gridtally.llm.groups import find_duplicate_groups, join_annotations
from gridtally.llm.warc.records import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    RESPONSE,
    REVISIT,
    format_record,
    format_header,
)
from gridtally.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 4


def write_warc(
    pages: DataFrame,
    out_dir: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to an empty directory. Returns each archive's `path` and `length`.

    The payload is the UTF-8 encoded HTML, or the raw bytes of a binary column; null becomes empty.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest
    id is written as a response record and the rest as revisit records that refer to it. Rows with
    a null id, and duplicates of that smallest id, are also written as responses. Null URLs are
    omitted, and spaces and control characters in URLs are percent-encoded.

    Each task writes a hidden temporary file and then renames it using its partition id, so a retry
    overwrites the previous attempt instead of duplicating it.
    """
    target = FileSystemPath(configure_for_texts(pages.sparkSession), out_dir)
    if target.listing():
        raise FileExistsError(f"{out_dir} is not empty.")
    uri = target.uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payloads = pages.select(
        col(id_column).cast("long").alias("id"),
        make_valid_utf8(col(url_column).cast("string")).alias("url"),
        coalesce(col(html_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    dedup_candidates = payloads.filter(F.length("payload") >= min_revisit_bytes).select(
        "id", "digest"
    )
    duplicate_groups = find_duplicate_groups(
        materialize(dedup_candidates), "digest", "id", original=F.min("id")
    )
    revisits = (
        duplicate_groups.filter(col("id") > col("original"))
        .drop("group_size")
        .distinct()
    )
    annotated, revisit_column = join_annotations(
        payloads, revisits, {"id": col("id"), "digest": col("digest")}
    )
    records = annotated.withColumn("original", col(revisit_column)["original"]).drop(
        revisit_column
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = FileSystem.from_uri(quote(uri, safe="/:@"))
        final_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        temp_name = f".{uuid4().hex}"
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{temp_name}") as archive:
            for batch in chain([first_batch], batches):
                archive.write(
                    b"".join(
                        _build_gzip_member(page, date) for page in batch.to_pylist()
                    )
                )
            length = archive.tell()
        fs.move(f"{root}/{temp_name}", f"{root}/{final_name}")
        yield pa.record_batch({"path": [f"{uri}/{final_name}"], "length": [length]})

    return materialize(records.mapInArrow(write_partition, "path string, length long"))


def _build_gzip_member(page: dict, date: str) -> bytes:
    """Serialise a page as a gzip-compressed WARC record."""

    def make_record_id(page_id: int | None) -> str:
        return "<{}>".format(
            uuid5(NAMESPACE_URL, f"{date}/{page_id}/{page['digest']}").urn
        )

    is_revisit = page["original"] is not None
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": make_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = format_header("HTTP/1.1 200 OK", http_fields)
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(page["original"])
        fields[REFERS_TO_PAGE_ID] = page["original"]
    else:
        block += page["payload"]
    return gzip.compress(format_record(fields, block), _COMPRESSION_LEVEL, mtime=0)
