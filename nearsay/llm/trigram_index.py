"""An inverted index from the trigrams of lowercased texts to documents, in built-in functions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.llm.expressions import literal_dataframe
from nearsay.llm.trigram_query import ANY_TEXT, AllOf, Query, trigrams_of

_MASK_BITS = 63


def trigram_postings(documents: DataFrame) -> DataFrame:
    """A row of ``trigram`` and ``doc_id`` for each place in each text. A null text has none.

    Trigrams are cut from the bytes, where any place is reached in one step.
    """
    encoded = documents.select("doc_id", F.lower("text").cast("binary").alias("bytes"))
    places = F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    return (
        encoded.select("*", F.explode(places).alias("place"))
        .select(
            F.substring("bytes", F.col("place"), 3).cast("string").alias("trigram"),
            "doc_id",
        )
        .filter(F.octet_length("trigram") == 3)
    )


def write_trigram_index(documents: DataFrame, path: str) -> None:
    """Store the postings of all ASCII trigrams in order, so that a search reads only its own."""
    postings = (
        trigram_postings(documents)
        .distinct()
        .filter(F.col("trigram").rlike(r"\A\p{ASCII}{3}\z"))
    )
    postings.orderBy("trigram", "doc_id").write.parquet(path)


def find_candidates(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """The documents that satisfy some query, with a bit per query in ``passed``; see :func:`passes`.

    Only the postings of the queries' trigrams are used. Each task folds them into a bit set per
    document, and intersections and unions of postings are tests of those bits. So a trigram that
    every document has makes no hot key. ``ANY_TEXT`` selects nothing here.
    """
    numbers = {
        trigram: n
        for n, trigram in enumerate(sorted(set().union(*map(trigrams_of, queries))))
    }
    wanted = literal_dataframe(
        postings.sparkSession, numbers.items(), "trigram string, number int"
    )
    bit = F.expr(f"shiftleft(1L, number % {_MASK_BITS})")
    masks = [
        F.bit_or(F.when(F.expr(f"number div {_MASK_BITS}") == word, bit).otherwise(0))
        for word in range(len(numbers) // _MASK_BITS + 1)
    ]
    seen = (
        postings.filter(F.col("trigram").isin(*numbers))
        .join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id")
        .agg(F.array(*masks).alias("seen"))
    )

    def holds(query: Query) -> Column:
        if isinstance(query, str):
            return is_bit_set(F.col("seen"), numbers[query])
        return reduce(
            operator.and_ if isinstance(query, AllOf) else operator.or_,
            map(holds, query.parts),
        )

    passed = [F.lit(0).cast("long")] * (len(queries) // _MASK_BITS + 1)
    for number, query in enumerate(queries):
        if query != ANY_TEXT:
            word, place = divmod(number, _MASK_BITS)
            passed[word] = passed[word] + F.shiftleft(holds(query).cast("long"), place)
    return seen.select("doc_id", F.array(*passed).alias("passed")).filter(
        F.array_max("passed") > 0
    )


def is_bit_set(bits: Column, number: int) -> Column:
    """Whether the bit with this number is set."""
    word, place = divmod(number, _MASK_BITS)
    return F.bit_get(bits[word], F.lit(place)) == 1
