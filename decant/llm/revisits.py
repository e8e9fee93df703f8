"""Resolve "not modified" revisit records to the content they refer to.

When a server reports that a page has not changed, the crawler stores only the response headers. The content
comes from the latest earlier full response for the same URL, provided the validators match, and its headers are
updated from the revisit. This follows the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    trim,
    when,
    xxhash64,
)

from decant.functions.arrays import evaluate_once
from decant.llm.documents import has_duplicate_keys
from decant.llm.warc import RECORD_COLUMNS
from decant.storage.scratch import ScratchSpace, scratch_tables

# Hop-by-hop headers and headers describing the stored payload, which a response without a body cannot update.
_NON_UPDATABLE_HEADERS = (
    "connection content-digest content-encoding content-length content-md5 content-range content-type keep-alive"
    " proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection te trailer"
    " transfer-encoding upgrade".split()
)
_TRACKING_PARAMETER = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid)(=|$)"

_IS_FULL_RESPONSE = "type = 'response' AND status = 200 AND truncated IS NOT TRUE AND payload IS NOT NULL"
_IS_NOT_MODIFIED = """
    type IN ('revisit', 'response') AND status = 304 OR type = 'revisit' AND endswith(profile, 'server-not-modified')
"""
_TIMELINE_ORDER = ["canonical_url", "date", "is_full", "record_id", "record"]


def canonical_url(url: Column) -> Column:
    """Normalize a URL: lowercase the scheme and host, default the path to ``/`` and sort the query parameters.

    User info, default ports, fragments and tracking parameters are dropped. Returns null for a blank URL.
    """
    without_fragment = substring_index(trim(url), "#", 1)
    raw_origin = lower(
        regexp_extract(without_fragment, r"^[a-zA-Z][\w+.-]*://[^/?]*", 0)
    )
    origin = regexp_replace(raw_origin, r"(?<=://).*@", "")
    origin = regexp_replace(
        origin, r"^(?:(http:.*?)\.?(?::80)?|(https:.*?)\.?(?::443)?)$", "$1$2"
    )
    without_query = substring_index(without_fragment, "?", 1)
    path = substr(without_query, length(raw_origin) + 1)
    parameters = split(substr(without_fragment, length(without_query) + 2), "&")
    query = array_join(
        sort_array(
            F.filter(parameters, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER))
        ),
        "&",
    )
    normalized = concat(origin, when(path == "", "/").otherwise(path), lit("?"), query)
    return when(
        without_fragment != "", regexp_replace(normalized, r"^([^?]*)\?$", "$1")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified record. The input must have the :data:`~decant.llm.warc.RECORD_COLUMNS`.

    The output has ``record_id, url, canonical_url, date, resolution, source_record_id, source_date``. When the
    resolution is ``resolved``, ``status``, merged ``headers`` and ``payload`` are filled from the source response.
    Otherwise the resolution is ``no_earlier_response``, or ``validator_mismatch`` if the latest earlier response
    is a different version; there is no fallback to older responses.

    Records without a URL or date are never matched. A source must be strictly earlier, and timestamp ties go to
    the highest record ID. Null headers are treated as empty, and an empty payload is valid. Duplicate revisits
    each produce a row, while responses are deduplicated. Extra columns are ignored, and empty input returns no
    rows. Timelines are sorted without payloads, and skewed URLs are spread across tasks.
    """
    metadata_columns = [name for name in RECORD_COLUMNS if name != "payload"]
    keyed = records.select(
        *RECORD_COLUMNS, xxhash64(*metadata_columns).alias("record")
    ).withColumns(
        {
            "canonical_url": canonical_url(col("url")),
            "is_full": expr(_IS_FULL_RESPONSE).eqNullSafe(True),
        }
    )
    is_source = col("is_full") & isnotnull("date")
    sources = keyed.filter(is_source).select(
        col("canonical_url").alias("source_url"),
        *(
            col(name).alias(f"source_{name}")
            for name in ("record", "record_id", "date", "payload_digest", "headers")
        ),
        "payload",
    )
    with scratch_tables(records.sparkSession) as scratch:
        events = keyed.filter(is_source | expr(_IS_NOT_MODIFIED))
        headers = when(~col("is_full"), col("headers")).alias("headers")
        input_partition = spark_partition_id().alias("origin")
        events = scratch.store(
            events.select(
                *_TIMELINE_ORDER, "url", "payload_digest", headers, input_partition
            )
        )
        if has_duplicate_keys(events.filter("is_full"), "record"):
            sources = sources.dropDuplicates(
                ["source_url", "source_record", "source_date"]
            )
        revisits = scratch.keep(_with_latest_source(events, scratch))

    join_condition = (col("canonical_url") == col("source_url")) & (
        col("latest") == col("source_record")
    )
    resolution = (
        when(isnull("source_record"), "no_earlier_response")
        .when(_validators_match(), "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = col("resolution") == "resolved"
    return (
        revisits.join(sources.hint("merge"), join_condition, "left")
        .withColumn("resolution", resolution)
        .select(
            *(
                "record_id",
                "url",
                "canonical_url",
                "date",
                "resolution",
                "source_record_id",
                "source_date",
            ),
            when(is_resolved, 200).alias("status"),
            when(
                is_resolved, _merge_headers(col("source_headers"), col("headers"))
            ).alias("headers"),
            when(is_resolved, col("payload")).alias("payload"),
        )
    )


def _with_latest_source(events: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """As-of join each revisit to the ``latest`` earlier full response for its URL.

    Events are range-partitioned, and the last source from earlier partitions is carried forward into each one.
    Including ``origin`` in the range key lets exact duplicates be split across partitions too.
    """
    range_partitioned = events.repartitionByRange(*_TIMELINE_ORDER, "origin")
    partitioned_events = scratch.store(
        range_partitioned.withColumn("slice", spark_partition_id()).drop("origin")
    )
    source = when(col("is_full"), struct("date", "record_id", "record"))
    preceding_window = (
        Window.partitionBy("canonical_url")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sources = (
        partitioned_events.groupBy("canonical_url", "slice")
        .agg(F.max(source).alias("last"))
        .select(
            "canonical_url",
            "slice",
            F.max("last").over(preceding_window).alias("carried"),
        )
        .filter("carried IS NOT NULL")
    )
    partition_window = Window.partitionBy("canonical_url", "slice").orderBy(
        *_TIMELINE_ORDER[1:]
    )
    latest = coalesce(
        F.max(source).over(partition_window.rowsBetween(Window.unboundedPreceding, 0)),
        "carried",
    )
    # Safe to broadcast: a boundary splits at most one URL, so there is at most one row per shuffle partition.
    joined = partitioned_events.join(
        broadcast(prior_sources), ["canonical_url", "slice"], "left"
    )
    return (
        joined.withColumn("latest", latest["record"])
        .filter("NOT is_full")
        .drop("slice", "carried")
    )


def _get_header(headers: Column, name: str) -> Column:
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _validators_match() -> Column:
    """Check the revisit's strongest validator against the source. A revisit with no validators always matches."""
    headers = col("headers")
    source_headers = col("source_headers")
    etag = _get_header(headers, "etag")
    source_etag = _get_header(source_headers, "etag")
    last_modified = _get_header(headers, "last-modified")
    headers_match = (
        when(
            etag.startswith("W/"),
            (etag == source_etag) | (etag == concat(lit("W/"), source_etag)),
        )
        .when(etag.isNotNull(), etag == source_etag)
        .when(
            last_modified.isNotNull(),
            last_modified == _get_header(source_headers, "last-modified"),
        )
        .otherwise(True)
    )
    digest = lower("payload_digest")
    source_digest = lower("source_payload_digest")
    same_algorithm = substring_index(digest, ":", 1) == substring_index(
        source_digest, ":", 1
    )
    return headers_match & ~(same_algorithm & (digest != source_digest)).eqNullSafe(
        True
    )


def _merge_headers(source_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the revisit's updatable headers into the source headers, matching names case-insensitively."""
    source_headers, revisit_headers = coalesce(source_headers, array()), coalesce(
        revisit_headers, array()
    )
    hop_by_hop = split(
        lower(coalesce(_get_header(revisit_headers, "connection"), lit(""))), r"\s*,\s*"
    )

    def is_updatable(header: Column) -> Column:
        name = lower(header["name"])
        return ~name.isin(_NON_UPDATABLE_HEADERS) & ~array_contains(hop_by_hop, name)

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            source_headers,
            lambda old: ~exists(
                updates, lambda new: lower(new["name"]) == lower(old["name"])
            ),
        )
        return concat(unchanged, updates)

    return evaluate_once(F.filter(revisit_headers, is_updatable), apply_updates)
