"""URL filtering with explicit rules, falling back to a naive Bayes classifier on host and path words."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.segmentation import letter_runs, segment
from tabulark.llm.storage import materialize
from tabulark.llm.urls import url_host, url_path
from tabulark.operators.joins import skewed_join
from tabulark.runtime import create_local_df

ALLOW, BLOCK = "allow", "block"
SMOOTHING = 1.0
# Default relative frequency for seed words missing from the common words, comparable to the rarer words in that list.
SEED_WORD_SHARE = 1e-5
MIN_VOCABULARY_COUNT = 10**7

# Words that flag a host as a likely gambling, pharma, loan, piracy or adult site when there are no labeled URLs.
SEED_WORDS = tuple(
    "bets betting casino casinos escorts gambling jackpot keygen payday pills poker porn roulette viagra warez "
    "xxx".split()
)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    common_words: Mapping[str, float] | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, `host`, `path`, `rule`, `verdict` and predicted `block_probability` for each row of `pages`.

    The longest matching rule takes precedence. If no rule matches, a URL is blocked when that is the more probable
    class given its host and path words. Word segmentation gives equal weight to the corpus `word_counts` and the
    relative frequencies in `common_words` (see `segmentation` for both). The classifier is trained on word counts from
    all `examples` (`url`, `blocked`). Without examples, hosts in `pages` that contain one of `seed_words` provide weak
    labels, from which it learns co-occurring words.

    A URL that is null or lacks `://` has an empty host and path. Like any URL with no known words, it gets the majority
    class, and is allowed on a tie. Long URLs are not truncated. Null ids and duplicate rows are preserved, empty input
    returns no rows, and other columns are ignored.
    """
    urls = materialize(
        _parse_urls(pages, url_column, F.col(id_column).alias("id")), "url-parts"
    )
    training = (
        urls
        if examples is None
        else _parse_urls(examples, "url", F.col("blocked").cast("boolean")).dropna()
    )
    all_urls = (
        urls
        if examples is None
        else urls.unionByName(training, allowMissingColumns=True)
    )
    frequencies = dict.fromkeys(seed_words, SEED_WORD_SHARE) | dict(common_words or {})
    tokens = materialize(
        _tokenize_urls(all_urls, _with_common_words(word_counts, frequencies)),
        "url-words",
    )
    if examples is None:
        is_spam = F.col("in_host") & F.col("word").isin(list(seed_words))
        training = tokens.groupBy("address").agg(F.bool_or(is_spam).alias("blocked"))
    prior, weights = _fit_naive_bayes(
        tokens,
        materialize(training.select("address", "blocked").distinct(), "url-labels"),
    )

    evidence = (
        skewed_join(tokens, weights, "word")
        .groupBy("address")
        .agg(F.sum("weight").alias("evidence"))
    )
    log_odds = prior + F.coalesce("evidence", F.lit(0.0))
    scored = skewed_join(urls, evidence, "address", how="left").withColumns(
        {
            "block_probability": F.round((1 + F.tanh(log_odds / 2)) / 2, 9),
            "fit": _longest_matching_rule(rules),
        }
    )
    prediction = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", prediction).alias("verdict")
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "fit.rule",
        verdict,
        "block_probability",
    )


def _parse_urls(df: DataFrame, url_column: str, extra_column: Column) -> DataFrame:
    parts = df.select(
        extra_column,
        url_host(url_column).alias("host"),
        url_path(url_column).alias("path"),
    )
    return parts.withColumn("address", F.unhex(F.sha2(F.concat("host", "path"), 256)))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build an expression for the longest matching rule. Ties prefer the longer host, then block over allow."""
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}: {rule}")
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
    return matched_rule


def _with_common_words(
    word_counts: DataFrame, frequencies: Mapping[str, float]
) -> DataFrame:
    counts = materialize(word_counts.select("word", "count"), "word-counts")
    total = max(counts.agg(F.sum("count")).first()[0] or 0, MIN_VOCABULARY_COUNT)
    pseudo_counts = (
        (word, math.ceil(frequency * total)) for word, frequency in frequencies.items()
    )
    common_counts = create_local_df(
        counts.sparkSession, pseudo_counts, "word string, count bigint"
    )
    return (
        counts.union(common_counts).groupBy("word").agg(F.sum("count").alias("count"))
    )


def _tokenize_urls(urls: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return (`address`, `in_host`, `word`) for every word of each distinct address. Each name is segmented once.

    Hosts and paths are percent-decoded first, unless they contain a malformed escape sequence.
    """
    addresses = urls.select("address", "host", "path").distinct()
    fields = addresses.selectExpr(
        "address", "stack(2, true, host, false, path) AS (in_host, text)"
    )
    decoded_text = F.coalesce(F.try_url_decode("text"), "text")
    names = fields.select(
        "address", "in_host", F.explode(letter_runs(decoded_text)).alias("name")
    )
    words = skewed_join(
        names, materialize(segment(names, vocabulary), "segmented-names"), "name"
    )
    return words.select("address", "in_host", F.explode("words").alias("word"))


def _fit_naive_bayes(tokens: DataFrame, labels: DataFrame) -> tuple[float, DataFrame]:
    """Return the prior log-odds of blocking and each `word`'s log-likelihood ratio as `weight`.

    Smoothing adds the same small probability to both classes. Adding the same count instead would bias every rare word
    toward the minority class.
    """
    n_urls = dict(labels.groupBy("blocked").count().collect())
    class_counts = F.count_if("blocked").alias("blocked"), F.count_if(
        ~F.col("blocked")
    ).alias("allowed")
    counts = materialize(
        tokens.join(labels, "address").groupBy("word").agg(*class_counts),
        "word-classes",
    )
    n_blocked, n_allowed = (
        total or 0 for total in counts.agg(F.sum("blocked"), F.sum("allowed")).first()
    )
    eps = SMOOTHING / max(n_blocked + n_allowed, 1)
    weight = F.log(F.col("blocked") / max(n_blocked, 1) + eps) - F.log(
        F.col("allowed") / max(n_allowed, 1) + eps
    )
    prior = math.log((n_urls.get(True, 0) + 1) / (n_urls.get(False, 0) + 1))
    return prior, counts.select("word", weight.alias("weight"))
