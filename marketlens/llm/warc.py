"""Read WARC web archives and write pages to them with payload deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rows import column, join_groups, text_or_empty
from marketlens.llm.warc_source import FILE_BYTES, WarcDataSource
from marketlens.llm.workers import prepare_workers
from marketlens.operators.frames import aggregate_by
from marketlens.sources.files import HadoopFileSystem
from marketlens.sources.scratch import materialize

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def _register_data_source(spark: SparkSession) -> None:
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if spark not in _registered_sessions:
        spark.dataSource.register(WarcDataSource)
        _registered_sessions.add(spark)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    columns: Sequence[str] = (),
    extra_headers: Sequence[str] = (),
) -> DataFrame:
    """Read records from a file, or from the ``.warc``, ``.wet`` and ``.wat`` files under a folder, gzipped or not.

    The schema has ``warc_source.HEADER_COLUMNS``; a snake_case column for each of ``extra_headers``; ``file``,
    ``content_length`` and all ``headers``; and ``http_status``, ``http_headers`` and ``payload`` from the content
    block. Spark does not push column pruning down to Python data sources, so list the required ones in ``columns``:
    without the last three, no blocks are read. Predicates in ``where`` on header columns are pushed down, so the
    blocks of non-matching records are skipped. A corrupt file fails the read with an error that names the file.

    Files with the customary per-record gzip compression are split at ``spark.sql.files.maxPartitionBytes``.
    """
    _register_data_source(spark)
    options = {
        "columns": ",".join(columns),
        "extra_headers": ",".join(extra_headers),
        "partition_bytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
    }
    records = (
        spark.read.format("warc")
        .options(**options)
        .load(HadoopFileSystem(spark).qualified(path))
    )
    # The generator blocks pushdown of later filters, so the DataFrame can safely be reused across queries.
    return (records if where is None else records.filter(where)).selectExpr(
        "inline(array(struct(*)))"
    )


def write_warc(
    records: DataFrame, path: str, compress: bool = True, file_bytes: int = FILE_BYTES
) -> None:
    """Append one record per row to a folder. ``headers`` maps names to values and ``block`` is the binary content."""
    spark = records.sparkSession
    _register_data_source(spark)
    writer = (
        records.select("headers", "block")
        .write.format("warc")
        .options(compress=compress, file_bytes=file_bytes)
    )
    writer.mode("append").save(HadoopFileSystem(spark).qualified(path))


def _record_id(page_column: str) -> Column:
    """Derive a UUID from a page's id, URL, digest and date, so a revisit can reference its response without a join."""
    md5_hex = F.md5(F.concat_ws(" ", F.to_json(page_column), "digest", "date"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to a new folder, with the UTF-8 HTML as payload and the id in ``PAGE_ID_HEADER``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id (then URL) is
    written as a ``response`` and the rest as ``revisit`` records. Payloads are compared by SHA-256 digest, following
    the standard, and only the digests are grouped. The input is read twice.

    Null HTML becomes an empty payload. The header for a null id or URL is omitted, and a page with a null id is the
    response only if none of its duplicates has an id. Exact duplicate rows are written as identical records. An empty
    table produces an empty folder.
    """
    HadoopFileSystem(pages.sparkSession).create_folder(path)
    page_id = column(id_column)
    payload = text_or_empty(html_column).cast("binary")
    hashed_pages = pages.select(
        F.struct(
            page_id.isNull().alias("unnamed"),
            page_id.alias("id"),
            column(url_column).alias("url"),
        ).alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
    )
    eligible = hashed_pages.filter(F.octet_length("payload") >= min_revisit_bytes)
    dupes = materialize(
        aggregate_by(
            eligible, ["digest"], original="min(page)", copies="count(*)"
        ).filter("copies > 1")
    )

    is_revisit = F.coalesce(F.col("original") != F.col("page"), F.lit(False))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("date")),
        PAGE_ID_HEADER: F.col("page.id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_head = F.format_string(_HTTP_HEAD, F.octet_length("payload")).cast("binary")
    records = join_groups(hashed_pages, dupes, ["digest"], "copies", "page").select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_head)
        .otherwise(F.concat(http_head, "payload"))
        .alias("block"),
    )
    write_warc(records, path)


def read_pages(spark: SparkSession, path: str, /, **payload_exprs: Column) -> DataFrame:
    """Read an archive's response and revisit records, evaluating ``payload_exprs`` on each page's ``payload``.

    The other columns are ``page_id`` (a string), ``target_uri``, ``record_type`` and, for a revisit, the
    ``original_page_id`` of its response. Revisits are read from headers only and take the expression values from their
    response, so payloads are decoded once and never shuffled. A revisit whose response is missing gets nulls.
    """
    base_cols = ["page_id", "target_uri", "record_type"]

    def read_records(record_type: str, *columns: str) -> DataFrame:
        return read_warc(
            spark,
            path,
            F.col("record_type") == record_type,
            [*base_cols, *columns],
            [PAGE_ID_HEADER],
        )

    payload_cols = [expr.alias(name) for name, expr in payload_exprs.items()]
    responses = materialize(
        read_records("response", "record_id", "payload").select(
            *base_cols, "record_id", *payload_cols
        )
    )
    revisits = materialize(read_records("revisit", "refers_to"))
    revisit_counts = aggregate_by(revisits, ["refers_to"], revisits="count(*)")
    originals = responses.withColumnsRenamed(
        {"record_id": "refers_to", "page_id": "original_page_id"}
    )
    originals = (
        originals.drop(*base_cols)
        .join(revisit_counts, "refers_to")
        .dropDuplicates(["refers_to"])
    )
    resolved = join_groups(
        revisits, materialize(originals), ["refers_to"], "revisits", "target_uri"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        *base_cols, "original_page_id", *payload_exprs
    )
