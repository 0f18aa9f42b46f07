"""Parsing and filtering of raw payloads and archived statuses into posts for storage and search."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions import geo
from nearsay.functions.clock import utc_date
from nearsay.sources.inputs import repartition_if_small
from nearsay.sources.schemas import STATUS_FIELDS

LANGUAGE = "en"
HASHTAG_SEPARATOR = "# "
# The status fields that make up a stored document.
DOCUMENT_FIELDS = ("lang", "text", "user", "entities")
# About a million tokens, which use roughly ten times as much memory once exploded into rows.
TEXT_BYTES_PER_TASK = 8 * 1024**2

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def get_searchable_posts(
    statuses: DataFrame,
    *extra_cols: Column | str,
    lang: str = LANGUAGE,
    tasks: int | None = None,
) -> DataFrame:
    """Return ``id``, ``text`` and ``extra_cols`` for the statuses in ``lang``, deduplicated by id.

    If ``tasks`` is set, the rows are repartitioned into that many partitions before any sorting.
    """
    posts = statuses.filter(F.col("lang") == lang)
    # Below a few megabytes, Spark would coalesce the deduplicated rows into too few partitions.
    posts = (
        posts.repartition(tasks, "id")
        if tasks
        else repartition_if_small(posts, "id", below_bytes=8 * 1024**2)
    )
    return posts.select("id", "text", *extra_cols).dropDuplicates(["id"])


def estimate_text_partitions(statuses: DataFrame, lang: str = LANGUAGE) -> int:
    """Return a partition count that bounds text (and tokens) per task and is a multiple of the core count."""
    text_bytes = (
        statuses.filter(F.col("lang") == lang)
        .select(F.sum(F.octet_length("text")))
        .first()[0]
        or 1
    )
    cores = statuses.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(text_bytes / TEXT_BYTES_PER_TASK / cores)


def decode(messages: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS) -> DataFrame:
    """Parse each ``payload`` once, reading only ``id`` and the named fields.

    Adds ``body`` (the parsed object) and ``reason`` (why the payload was rejected). Exactly one of
    the two is null. Statuses have an ``id`` in their body; notices do not.
    """
    body_schema = ", ".join(
        f"`{name}`: {STATUS_FIELDS[name]}" for name in ("id", *fields)
    )
    # The parser ignores content after the first value, so wrap the payload in an array to force a full
    # parse. Sentinels on both sides detect a payload that breaks out of the array: to forge one, the
    # payload would have to contain its own hash.
    checksum = F.xxhash64("payload")
    sentinel = F.concat(F.lit('{"seal":'), checksum.cast("string"), F.lit("}"))
    envelope = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        "payload",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def parse(value_fields: str) -> Column:
        return F.from_json(
            envelope,
            f"values array<struct<{value_fields}>>, error string",
            _STRICT_JSON_OPTIONS,
        )

    # Type mismatches are also reported as errors. Reparse with no fields to distinguish them from bad syntax.
    is_valid_json = F.when(F.isnull("_parsed.error"), True).otherwise(
        parse("")["error"].isNull()
    )
    first, value, last = (F.get("_parsed.values", index) for index in range(3))
    has_sentinels = (
        (F.size("_parsed.values") == 3)
        & (first["seal"] == checksum)
        & (last["seal"] == checksum)
    )
    is_object = F.when(has_sentinels & value.isNotNull(), is_valid_json)
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parse.
    return messages.withColumn(
        "_parsed", F.explode(F.array(parse(f"{body_schema}, seal: bigint")))
    ).select(
        *messages.columns,
        F.when(is_object, value).alias("body"),
        F.when(is_object, None)
        .when(F.expr("payload <> ''"), "not_json_object")
        .otherwise("empty")
        .alias("reason"),
    )


def filter_by_language(decoded: DataFrame, lang: str = LANGUAGE) -> DataFrame:
    """Return the decoded statuses whose language tag is exactly ``lang``."""
    return decoded.filter(F.isnotnull("body.id") & (F.col("body.lang") == lang))


def filter_by_region(
    decoded: DataFrame, region: geo.Region = geo.FEED_REGION
) -> DataFrame:
    """Return the decoded statuses geolocated in ``region``."""
    point = "body.coordinates.coordinates"
    place = "body.place.bounding_box.coordinates"
    return decoded.filter(geo.in_region(region, point, place))


def to_documents(
    decoded: DataFrame, *extra_cols: str, lang: str = LANGUAGE
) -> DataFrame:
    """Convert the decoded statuses in ``lang`` to the stored document schema."""
    hashtags = F.array_join("body.entities.hashtags.text", HASHTAG_SEPARATOR)
    return filter_by_language(decoded, lang).select(
        "seq",
        "body.id",
        "body.text",
        F.col("body.user.name").alias("username"),
        F.coalesce(hashtags, F.lit("")).alias("hashtags"),
        *extra_cols,
    )


def extract_deletions(decoded: DataFrame) -> DataFrame:
    """Return ``seq`` and the deleted status ``id`` for each deletion notice."""
    return decoded.select("seq", "body.delete.status.id").filter("id IS NOT NULL")


def to_typed_rows(messages: DataFrame) -> DataFrame:
    """Flatten each message into one row whose ``kind`` is ``status``, ``other`` or ``broken``."""
    classified = decode(messages, (*DOCUMENT_FIELDS, "coordinates")).selectExpr(
        "seq",
        """CASE WHEN reason IS NOT NULL THEN 'broken'
                WHEN body.id IS NULL THEN 'other' ELSE 'status' END AS kind""",
        "if(body.id IS NULL, NULL, body) AS status",
    )
    point = "status.coordinates.coordinates"
    position = F.when(geo.is_position(point), F.col(point))
    hashtag_count = F.coalesce(F.array_size("status.entities.hashtags"), F.lit(0))
    return classified.select(
        "seq",
        "kind",
        "status.id",
        "status.lang",
        "status.text",
        F.col("status.user.name").alias("username"),
        F.when(F.isnotnull("status"), hashtag_count).alias("hashtag_count"),
        geo.longitude(position).alias("longitude"),
        geo.latitude(position).alias("latitude"),
    )


def compute_arrival_lag(
    messages: DataFrame, slow_ms: int = 5000, accuracy: int = 10_000
) -> DataFrame:
    """Compute daily statistics for the latency between status creation and arrival on the topic.

    Quantiles are approximated with mergeable sketches and have a rank error of at most ``1 / accuracy``.
    """
    lags = (
        decode(messages, ["timestamp_ms"])
        .filter(
            F.isnotnull("body.id")
            & F.col("body.timestamp_ms").rlike(r"\A[0-9]{1,15}\z")
        )
        .select(
            utc_date("arrived_at").alias("arrival_date"),
            F.expr(
                "unix_millis(arrived_at) - try_cast(body.timestamp_ms AS bigint)"
            ).alias("lag"),
        )
    )
    return (
        lags.groupBy("arrival_date")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("lag") > slow_ms).alias("slow_messages"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("quantiles"),
        )
        .selectExpr(
            "*",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p95_ms",
            "quantiles[2] AS p99_ms",
        )
        .drop("quantiles")
    )
