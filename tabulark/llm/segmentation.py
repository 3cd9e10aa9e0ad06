"""Word segmentation of concatenated names, such as `bestpokerroom`, using a unigram language model."""

import base64
import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.batches import lengths_to_offsets
from tabulark.llm.storage import task_count
from tabulark.operators.joins import skewed_join

MAX_WORD_LETTERS = 24
UNKNOWN_LETTER_COST = math.log(26)
# Rank offset: roughly this many of the top-ranked tokens are only word prefixes and must not be overweighted.
EARLY_FRAGMENTS = 100


def letter_runs(text: Column | str) -> Column:
    """Lowercase the text and extract all sequences of consecutive letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def count_words(texts: DataFrame, column: Column | str) -> DataFrame:
    """Return (`word`, `count`) across all rows, ignoring letter sequences longer than `MAX_WORD_LETTERS`."""
    words = texts.select(F.explode(letter_runs(column)).alias("word"))
    return words.where(F.length("word") <= MAX_WORD_LETTERS).groupBy("word").count()


def load_word_frequencies(ranks_path: Path) -> dict[str, float]:
    """Load the word tokens from a BPE ranks file and estimate their relative frequencies, which sum to 1.

    BPE merges tokens in frequency order, so by Zipf's law a word's frequency is inversely proportional to its rank.
    """
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    tokens = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    words = [
        token[1:].decode().lower()
        for _, token in tokens
        if token.startswith(b" ") and token[1:].isalpha()
    ]
    weights: Counter[str] = Counter()
    for word_rank, word in enumerate(words, EARLY_FRAGMENTS):
        weights[word] += 1 / word_rank
    total = weights.total()
    return {word: weight / total for word, weight in weights.items()}


def segment(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Split each distinct non-empty `name` into the `words` that maximize the product of word probabilities.

    `vocabulary` has one row per (`word`, `count`) and can be arbitrarily large, because it is joined to the substrings
    of the names. An out-of-vocabulary substring is scored as a word seen once plus a per-letter penalty, so a name
    with no known words is not split.
    """
    log_total = math.log((vocabulary.agg(F.sum("count")).first()[0] or 0) + 1)
    costs = vocabulary.select("word", (log_total - F.log("count")).alias("cost"))
    # Key substrings by digest. Carrying the full name would make the data size quadratic in the name's length.
    unique_names = (
        names.where("name != ''")
        .select("name")
        .distinct()
        .withColumn("digest", F.unhex(F.sha2("name", 256)))
    )
    sliding_windows = F.regexp_extract_all(
        "name", F.lit(f"(?s)(?=(.{{1,{MAX_WORD_LETTERS}}}))."), 1
    )
    substrings = unique_names.select(
        "digest", F.posexplode(sliding_windows).alias("start", "tail")
    )
    substrings = substrings.withColumn(
        "letters", F.explode(F.sequence(F.lit(1), F.length("tail")))
    )
    substrings = substrings.selectExpr(
        "digest", "start", "start + letters AS stop", "left(tail, letters) AS word"
    )
    edge = F.struct("start", "stop", "cost")
    lattices = (
        skewed_join(substrings, costs, "word")
        .groupBy("digest")
        .agg(F.collect_list(edge).alias("edges"))
    )

    @F.arrow_udf("array<string>")
    def segment_batch(name_batch: pa.Array, edges: pa.Array) -> pa.Array:
        spans = list(
            zip(*(field.to_numpy().tolist() for field in edges.flatten().flatten()))
        )
        offsets = lengths_to_offsets(edges.value_lengths().fill_null(0).to_numpy())
        splits = [
            viterbi(name, spans[a:b], log_total)
            for name, a, b in zip(name_batch.to_pylist(), offsets, offsets[1:])
        ]
        return pa.array(splits, pa.list_(pa.string()))

    with_edges = unique_names.repartition(task_count(names), "digest").join(
        lattices, "digest", "left"
    )
    return with_edges.select("name", segment_batch("name", "edges").alias("words"))


def viterbi(
    name: str, word_spans: list[tuple[int, int, float]], unknown_word_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation, given each known word's (start, stop, cost). Ties favor longer words."""
    spans_by_stop: list[list[tuple[int, float]]] = [[] for _ in range(len(name) + 1)]
    for start, stop, cost in word_spans:
        spans_by_stop[stop].append((start, cost))
    # Both track (total cost, start of the last word). For `best_unknown`, the last word is out of vocabulary.
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for stop in range(1, len(name) + 1):
        prefix_cost, unknown_start = min(
            best_unknown, (best[-1][0] + unknown_word_cost, stop - 1)
        )
        best_unknown = prefix_cost + UNKNOWN_LETTER_COST, unknown_start
        best.append(
            min(
                [
                    best_unknown,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in spans_by_stop[stop]
                    ),
                ]
            )
        )
    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]
