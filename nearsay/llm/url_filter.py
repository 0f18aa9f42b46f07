"""Allowing and blocking pages by their URL, with built-in functions alone.

Hand-written rules come first. Where none fits, a logistic regression on hashed character n-grams of
the host and the path decides, so that a short labelled list also catches sites that it doesn't name.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearsay.llm.expressions import bind, unwrap_row
from nearsay.operators.joins import fan_out_join, skew_join
from nearsay.sources.scratch import materialize

NUM_FEATURES = 2**15
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 20_000


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Never null."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``. Never null."""
    return _extract_url_part(url, 2)


def train_url_model(
    labelled: DataFrame, steps: int = 20, penalty: float = 1.0
) -> DataFrame:
    """Fit a model, a table of ``feature`` and ``weight``, to all rows of ``url`` and ``blocked``.

    This is accelerated gradient descent with an L2 penalty, for a fixed number of steps. A feature's
    step is the inverse of a bound on its curvature, so there is no rate to tune. The model has at most
    ``FEATURES`` rows and one for the bias, which bounds its broadcast.

    Rows without a label are left out, and repeated rows count as often as they come. Without any
    rows, the model is empty and every URL scores 0.5.
    """
    url = F.col("url")
    weight = F.col("weight")
    ahead = F.col("ahead")
    examples = materialize(
        labelled.filter(F.col("blocked").isNotNull()).select(
            F.monotonically_increasing_id().alias("example"),
            F.col("blocked").cast("double").alias("label"),
            _extract_features(extract_host(url), extract_path(url)).alias("features"),
        )
    )
    cells = (
        examples.coalesce(max(1, math.ceil(examples.count() / _EXAMPLES_PER_TASK)))
        .withColumn("curvature", F.size("features") / 4)
        .select("example", "label", "curvature", F.explode("features").alias("feature"))
    )
    error = _sigmoid(F.sum(ahead).over(Window.partitionBy("example"))) - F.col("label")
    descended = ahead - (F.sum("error") + penalty * ahead) / (
        F.sum("curvature") + penalty
    )
    model = cells.select(
        "feature", F.lit(0.0).alias("weight"), F.lit(0.0).alias("ahead")
    ).distinct()
    for step in range(steps):
        stepped = (
            cells.join(F.broadcast(model), "feature")
            .withColumn("error", error)
            .groupBy("feature", weight.alias("earlier"), ahead)
            .agg(descended.alias("weight"))
        )
        momentum = step / (step + 3) * (weight - F.col("earlier"))
        model = materialize(
            stepped.select("feature", weight, (weight + momentum).alias("ahead"))
        )
    return model.drop("ahead")


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its ``rule``, ``verdict`` and ``score``.

    A rule is a row of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). It fits its host
    and all subdomains if the URL's path starts with its own. The longest rule wins, then the one with
    the longer host, then ``block``. Without a rule, a page is blocked if it scores above the threshold.

    Every row comes back, repeated ones too, and columns with the five names are replaced. A null URL,
    or one without ``://``, has an empty host and path. Rules with a null are ignored. URLs are read
    whole, and an empty table gives an empty one.
    """
    url, place = F.col("url"), ["host", "path"]
    located = pages.select(extract_host(url), extract_path(url), F.struct("*")).toDF(
        *place, "row"
    )
    places = located.select(place).distinct()
    scores = (
        places.withColumn("feature", F.explode(_extract_features(*map(F.col, place))))
        .join(F.broadcast(model), "feature", "left")
        .groupBy(place)
        .agg(_sigmoid(F.zeroifnull(F.sum("weight"))).alias("score"))
    )
    by_model = F.when(F.col("score") > threshold, "block").otherwise("allow")
    verdicts = scores.join(_find_best_matching_rules(places, rules), place, "left")
    judged = skew_join(
        located, verdicts.withColumn("verdict", F.coalesce("verdict", by_model)), place
    )
    return unwrap_row(judged, *place, "rule", "verdict", "score")


def _find_best_matching_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up each of a host's domains among the rules, however many rules there are."""
    rules = rules.selectExpr("host AS domain", "path AS prefix", "verdict").dropna()
    depth = rules.select(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array(
        *(F.substring_index("host", ".", -labels) for labels in range(1, depth + 1))
    )
    asked = places.withColumn("domain", F.explode(F.array_distinct(domains)))
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    return (
        fan_out_join(asked, rules, ["domain"])
        .filter(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)


def _extract_features(host: Column, path: Column) -> Column:
    """The distinct feature numbers of a URL, and ``FEATURES`` itself for the bias."""

    def grams(part: str, characters: Column, size: int) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(characters) - size + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda start: F.pmod(
                F.hash(F.lit(part), F.slice(characters, start, size)), NUM_FEATURES
            ),
        )

    def of_part(part: str, text: Column) -> Column:
        marked = F.split(F.concat(F.lit("^"), F.lower(text), F.lit("$")), "")
        return bind(
            marked,
            lambda characters: F.concat(
                *(grams(part, characters, n) for n in NGRAM_SIZES)
            ),
        )

    return F.array_distinct(
        F.concat(
            of_part("host", host), of_part("path", path), F.array(F.lit(NUM_FEATURES))
        )
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
