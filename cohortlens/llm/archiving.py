"""Write web pages to WARC archives, deduplicating large payloads, and list archive contents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import prepare_for_skew_join
from cohortlens.llm.warc_source import read_warc, write_warc
from cohortlens.storage import materialize, scratch_folder

MIN_REVISIT_BYTES = 100
# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(*key_cols: str) -> Column:
    digest = F.md5(F.to_json(F.struct(*key_cols)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Append one WARC record per page to ``path``, with UTF-8 HTML and the page ID in a ``Page-Id`` header.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written
    as a response record, and the rest as revisit records that reference it. Duplicates are found by
    grouping on digests rather than full payloads.

    Null HTML is written as an empty payload, and there is no payload size limit. A null URL or ID omits
    that header, and null IDs sort last. Record IDs are derived from the page ID, URL and payload and used
    to break ties, so duplicate rows are written as identical records. Other columns are ignored.
    """
    payload = F.coalesce(html_col, F.lit("")).cast("binary").alias("payload")
    hashed_df = (
        pages_df.select(
            F.col(id_col).alias("page_id"), F.col(url_col).alias("target_uri"), payload
        )
        .withColumn(
            "payload_digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))
        )
        .withColumn("record_id", _record_id("page_id", "target_uri", "payload_digest"))
    )
    canonical_id = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    digest_groups = hashed_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    duplicates_df = (
        digest_groups.agg(canonical_id.alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = F.coalesce(F.col("first") != F.col("record_id"), F.lit(False))
    with scratch_folder(pages_df.sparkSession, "revisits") as scratch_dir:
        records_df = hashed_df.join(
            materialize(duplicates_df, scratch_dir), "payload_digest", "left"
        ).select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            *("record_id", "target_uri", "payload_digest", "page_id"),
            F.when(is_revisit, F.col("first")).alias("refers_to"),
            F.when(is_revisit, REVISIT_PROFILE).alias("warc_profile"),
            F.lit(200).alias("http_status"),
            F.lit("text/html; charset=utf-8").alias("http_content_type"),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
        write_warc(records_df, path)


def archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page.

    The columns are ``page_id`` (string), ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``. Size and SHA-256 digest are computed from the stored payload. For revisit records, only
    the headers are read: size, digest and ``refers_to`` (a page ID) come from the referenced response,
    and are null if that response is missing from the archives.
    """
    raw_responses_df = read_warc(
        spark,
        path,
        ["record_type", "record_id", "page_id", "payload"],
        "record_type = 'response'",
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    responses_df = materialize(
        raw_responses_df.withColumns(payload_cols).drop("payload")
    )
    revisits_df = read_warc(
        spark, path, ["record_type", "refers_to", "page_id"], "record_type = 'revisit'"
    )
    lookup_df = responses_df.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_cols
    ).distinct()
    resolved_df = revisits_df.withColumnRenamed("refers_to", "record_id").join(
        prepare_for_skew_join(lookup_df), "record_id", "left"
    )
    inventory_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return inventory_df.select("page_id", *payload_cols, "record_type", "refers_to")
