"""Document fingerprints: bottom-k MinHash sketches of a text's word shingles (Broder 1997).

A sketch is a sorted ``array<bigint>``. It is a uniform sample of the shingle set, drawn consistently
across texts, so sketches can be merged and compared without the original texts. A sketch with fewer
than k hashes contains the whole set, and estimates from such sketches are exact.

Only built-in column expressions are used. Rows are processed independently: duplicate rows get equal
results, empty input gives empty output and other columns are unchanged. A null sketch is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.llm.expressions import bind
from nearsay.operators.ranking import top_k

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full, untruncated text, normalizing case and whitespace.

    A text shorter than ``shingle_words`` words has one shingle. A null or blank text has none.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, shingle_words)), 1
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    return _least(
        bind(F.array_remove(F.split(F.lower(text), r"\s"), ""), hash_shingles), k
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets.

    If chunks of a text overlap by ``shingle_words - 1`` words, their merged sketch equals the full text's.
    """
    return _least(F.concat(_coalesce_to_empty(left), _coalesce_to_empty(right)), k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per key, such as a book or a source.

    Null is a valid key. Each task emits at most k hashes per key, so heavily skewed keys
    are safe.
    """
    hashes = df.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    bottom_k = top_k(hashes, ["key"], [F.asc_nulls_last("hash")], k, "place")
    merged = bottom_k.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles in a text. The relative error is about ``1 / sqrt(k)``."""
    return bind(
        _coalesce_to_empty(hashes),
        lambda bottom_k: F.coalesce(
            (k - 1) * float(_MAX_HASH) / F.get(bottom_k, k - 1), F.size(bottom_k)
        ),
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Two empty texts have similarity 1.0."""

    def compute_jaccard(left_sample: Column, right_sample: Column) -> Column:
        intersection_size = F.size(F.array_intersect(left_sample, right_sample))
        return F.coalesce(
            F.try_divide(
                intersection_size, F.size(F.array_union(left_sample, right_sample))
            ),
            F.lit(1.0),
        )

    return _compare_on_common_sample(left, right, k, compute_jaccard)


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in ``part`` that also occur in ``whole``.

    Returns null if the sample has no hashes from ``part``, because it is empty or much smaller than ``whole``.
    """

    def compute_containment(part_sample: Column, whole_sample: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(part_sample, whole_sample)), F.size(part_sample)
        )

    return _compare_on_common_sample(part, whole, k, compute_containment)


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    digits = F.transform(
        _coalesce_to_empty(hashes), lambda value: F.lpad(F.hex(value), 16, "0")
    )
    return F.lower(F.array_join(digits, ""))


def fingerprint_documents(documents: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Add or replace the ``sketch`` and estimated ``n_shingles`` columns, computed from ``text``."""
    sketched = documents.withColumn("sketch", sketch(F.col("text"), k))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(F.col("sketch"), k)
    )


def _compare_on_common_sample(
    left: Column, right: Column, k: int, metric: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``metric`` to two sketches after truncating both at the smaller of their k-th hashes, if any."""

    def apply_metric(pair: Column) -> Column:
        threshold = F.least(
            F.get(pair[0], k - 1), F.get(pair[1], k - 1), F.lit(_MAX_HASH)
        )
        samples = F.transform(
            pair, lambda hashes: F.filter(hashes, lambda value: value <= threshold)
        )
        return bind(samples, lambda sample: metric(sample[0], sample[1]))

    return bind(
        F.array(_coalesce_to_empty(left), _coalesce_to_empty(right)), apply_metric
    )


def _least(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _coalesce_to_empty(hashes: Column) -> Column:
    return F.coalesce(hashes, F.array())
