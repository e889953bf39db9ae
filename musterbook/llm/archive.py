"""A content-addressed archive of WARC records.

An archive consists of two Parquet tables. ``payloads`` stores deduplicated payloads keyed by SHA-256 digest
(``address``). ``headers`` stores each record's raw header bytes and payload address. Joining them reconstructs the
records byte for byte. The join is salted: each header is assigned one of 64 salt buckets (``lane``), and each
payload stores a bitmask of the buckets that reference it (``lanes``). This mitigates skew even when a third of all
records share one payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.common.frames import frugal, stage_step
from musterbook.llm.warc import header_block, warc_field
from musterbook.operators.joins import salted_join
from musterbook.workspace import release

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_SALT_BUCKETS = 64
_HEADERS_SCHEMA = "headers binary, address binary, lane int"
_PAYLOADS_SCHEMA = "address binary, payload binary, lanes bigint"


class Archive:
    """A write-once archive stored in a directory. Writing to an existing archive raises an error."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._headers = f"{folder}/headers"
        self._payloads = f"{folder}/payloads"

    def store_records(self, records_df: DataFrame) -> None:
        """Store rows of ``headers`` and ``payload``. Nulls are stored as empty bytes and duplicates are preserved."""
        headers, payload = (
            F.coalesce(name, F.lit(b"")).alias(name) for name in ("headers", "payload")
        )
        keyed_df = records_df.select(headers, payload).select(
            "*", _address().alias("address"), _lane("headers")
        )
        self._write(keyed_df, keyed_df)

    def store_pages(
        self, pages_df: DataFrame, captured_at: str, min_revisit_bytes: int = 1000
    ) -> None:
        """Store a record for each row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` (ISO 8601, UTC).

        The payload is the UTF-8 encoded HTML, or empty if null. Among pages sharing a payload of at least
        ``min_revisit_bytes`` bytes, the page with the highest ID is stored as the response and the rest as revisit
        records that reference it. Rows tied for the highest ID and rows with a null ID are all stored as responses.
        A null URL defaults to ``about:blank``.
        """
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
        payloads_df = pages_df.select(F.col("page_id").cast("bigint"), "url", payload)
        payloads_df = payloads_df.select(
            "*", _address().alias("address"), _lane("page_id", "url")
        )
        metadata_cols = {"size": F.length("payload"), "sha1": F.sha1("payload")}
        metadata_df = stage_step(
            payloads_df.withColumns(metadata_cols).drop("payload"), "page-digests"
        )
        latest_page = F.max(F.struct("page_id", "url")).alias("latest")
        originals_df = (
            metadata_df.filter(F.col("size") >= min_revisit_bytes)
            .groupBy("address")
            .agg(latest_page)
        )
        joined_df = salted_join(
            metadata_df, originals_df, ["address"], F.col("page_id")
        )
        classified_df = joined_df.withColumn(
            "original",
            F.when(F.col("page_id") < F.col("latest.page_id"), F.col("latest")),
        )
        headers_df = classified_df.withColumn("headers", _page_headers(captured_at))
        self._write(
            headers_df.withColumn(
                "address", F.when(F.col("original").isNull(), F.col("address"))
            ),
            payloads_df,
        )
        release(metadata_df)

    def records(self) -> DataFrame:
        """Return each record's ``headers`` and ``payload``. Missing or corrupt payloads raise an error."""
        headers_df = self._spark.read.schema(_HEADERS_SCHEMA).parquet(self._headers)
        payloads_df = self._spark.read.schema(_PAYLOADS_SCHEMA).parquet(self._payloads)
        verified_payload = _validate_payload(
            F.col("payload"),
            _address() == F.col("address"),
            "does not match its digest",
        )
        salts = F.expr(
            f"filter(sequence(0, {_SALT_BUCKETS - 1}), lane -> bit_get(lanes, lane) = 1)"
        )
        salted_df = payloads_df.withColumn("payload", verified_payload).select(
            "address", "payload", F.explode(salts).alias("lane")
        )
        is_resolved = F.col("address").isNull() | F.col("payload").isNotNull()
        payload = _validate_payload(
            F.coalesce("payload", F.lit(b"")), is_resolved, "is missing"
        )
        return headers_df.join(salted_df, ["address", "lane"], "left").select(
            "headers", payload.alias("payload")
        )

    def _write(self, headers_df: DataFrame, payloads_df: DataFrame) -> None:
        """Write deduplicated payloads before headers to avoid dangling references.

        A secondary hash guards against digest collisions.
        """
        checksum = F.xxhash64(F.length("payload"), "payload")
        verified_payload = _validate_payload(
            F.first("payload"), F.min(checksum) == F.max(checksum), "shares its digest"
        )
        salt_mask = F.expr("bit_or(shiftleft(1L, lane))")
        with frugal(self._spark):
            deduped_df = payloads_df.groupBy("address").agg(
                verified_payload.alias("payload"), salt_mask.alias("lanes")
            )
            deduped_df.write.parquet(self._payloads, compression="zstd")
            headers_df.select("headers", "address", "lane").write.parquet(
                self._headers, compression="zstd"
            )


def describe_pages(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per page record.

    Size and SHA-1 digest are computed from the payload itself. Revisit records inherit them from the referenced
    response, or get nulls if that response is missing from the input.
    """
    record_id = warc_field("WARC-Record-ID")
    referenced_id = warc_field("WARC-Refers-To")
    metadata_df = records_df.select(
        warc_field(PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
        warc_field("WARC-Type").alias("record_type"),
        F.coalesce(referenced_id, record_id).alias("holder"),
        F.struct(
            F.length("payload").cast("bigint").alias("size"),
            F.sha1("payload").alias("sha1"),
        ).alias("measured"),
    )
    metadata_df = stage_step(metadata_df, "warc-listing")
    grouped_responses = metadata_df.filter("record_type = 'response'").groupBy("holder")
    responses_df = grouped_responses.agg(
        F.max("page_id").alias("holder_page"), F.max("measured").alias("payload")
    )
    return salted_join(
        metadata_df, responses_df, ["holder"], F.col("page_id")
    ).selectExpr(
        "page_id",
        "payload.size AS payload_bytes",
        "payload.sha1 AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', holder_page, NULL) AS refers_to",
    )


def _address() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _lane(*columns: str) -> Column:
    return F.pmod(F.hash(*columns), F.lit(_SALT_BUCKETS)).alias("lane")


def _validate_payload(value: Column, is_valid: Column, reason: str) -> Column:
    return F.when(is_valid, value).otherwise(
        F.raise_error(F.format_string(f"payload %s {reason}", F.hex("address")))
    )


def _record_id(page_id: Column, url: Column) -> Column:
    """Derive a deterministic UUID (version 8) from the page so that output is byte-identical across runs."""
    digest = F.md5(F.concat_ws(" ", page_id, F.hex("address"), url))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _page_headers(captured_at: str) -> Column:
    original = F.col("original")
    is_revisit = F.col("original").isNotNull()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size"),
    }
    http_headers = header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("url")),
        "WARC-Date": captured_at,
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(original.page_id, original.url)
        ),
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_headers)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(header_block("WARC/1.1", warc_fields), http_headers).cast("binary")
