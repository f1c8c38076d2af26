"""Allow or block pages by URL, applying explicit rules first and falling back to logistic regression.

The features are hashed character n-grams of the host and path. The fixed-size weight vector is embedded in the query
plan as a literal, so classifying any number of URLs is a single projection using built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.llm.rows import let, unwrap_rows, wrap_rows

_NGRAM_LENGTHS = (3, 4, 5)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on the lower-case `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic model of unwanted URLs. The log-odds are `intercept` plus the weight of each active n-gram bucket."""

    weights: tuple[float, ...]
    intercept: float

    def probability(self, host: Column, path: Column) -> Column:
        # Use one literal that Spark constant-folds into an array, to avoid a JVM call per weight.
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )
        buckets = F.transform(
            _extract_features(host, path),
            lambda feature: F.pmod(F.hash(feature), F.lit(len(self.weights))),
        )
        log_odds = F.aggregate(
            F.array_distinct(buckets),
            F.lit(self.intercept),
            lambda acc, idx: acc + weights[idx],
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_url_model(
    labelled_urls: DataFrame,
    *,
    buckets: int = 1 << 16,
    regularisation: float = 0.001,
    max_examples: int = 100_000,
) -> UrlModel:
    """Train on the `url` and `is_unwanted` columns, using at most `max_examples` distinct rows sampled by hash.

    Rows with a null in either column are dropped. If only one label is present, the model always predicts it.
    If there are no rows, the model allows every URL.
    """
    examples = (
        labelled_urls.select("url", F.col("is_unwanted").cast("int").alias("label"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(max_examples)
    )
    labels = {row["label"] for row in examples.select("label").distinct().collect()}
    if len(labels) < 2:
        return UrlModel((0.0,), float("inf" if any(labels) else "-inf"))
    # HashingTF maps an integer to bucket pmod(hash(integer), buckets), matching `UrlModel`.
    features_df = HashingTF(
        numFeatures=buckets, binary=True, inputCol="grams", outputCol="features"
    ).transform(
        examples.select(
            "label",
            _extract_features(*parse_host_and_path(F.col("url"))).alias("grams"),
        )
    )
    model = LogisticRegression(
        regParam=regularisation, standardization=False, maxIter=50, tol=1e-4
    ).fit(features_df)
    return UrlModel(
        tuple(round(weight, 6) for weight in model.coefficients.toArray().tolist()),
        model.intercept,
    )


def with_url_verdicts(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each `url`, adding or replacing `host`, `path`, `rule`, `verdict` and `block_probability`.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches, `rule` is null
    and the URL is blocked when its probability is at least `block_threshold`. A URL that is null or has no `://`
    has an empty host and path, so the model's intercept determines its verdict. Rows are classified independently.
    """
    host, path = parse_host_and_path(F.col("url"))
    parsed = wrap_rows(pages, host=host, path=path)
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    no_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    scored = parsed.withColumns(
        {
            "rule": F.coalesce(*matches, no_rule),
            "probability": model.probability(host, path),
        }
    )
    model_verdict = F.when(F.col("probability") >= block_threshold, "block").otherwise(
        "allow"
    )
    return unwrap_rows(
        scored,
        host=host,
        path=path,
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", model_verdict),
        block_probability=F.col("probability"),
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host, with ASCII letters lower-cased, and the path from a URL.

    The host runs from the first `://` to the next `/`, `?` or `#`. The path excludes the query string and fragment.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()), path


def _extract_features(host: Column, path: Column) -> Column:
    return F.concat(_ngram_hashes("host", host), _ngram_hashes("path", F.lower(path)))


def _ngram_hashes(field: str, text: Column) -> Column:
    """Hash the UTF-8 byte n-grams of `text`. Unlike characters, bytes are indexed in constant time at any length."""

    def hash_all_ngrams(data: Column) -> Column:
        def hash_ngrams(length: int) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.length(data) - length + 1, F.lit(1))
            )
            return F.transform(
                starts,
                lambda start: F.hash(F.lit(field), F.substring(data, start, length)),
            )

        return F.concat(*map(hash_ngrams, _NGRAM_LENGTHS))

    return let(F.concat(F.lit("."), text, F.lit(".")).cast("binary"), hash_all_ngrams)
