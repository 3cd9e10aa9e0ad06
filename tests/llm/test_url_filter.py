"""Tests for URL filtering. All hostnames are fictional."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabulark.llm import sql
from tabulark.llm.queries import URL_RULES, url_verdicts
from tabulark.llm.segmentation import UNKNOWN_LETTER_COST, count_words, segment, viterbi
from tabulark.llm.url_filter import classify_urls
from tabulark.runtime import create_local_df
from tests.llm.support import documents, pages
from tests.support import assert_matches_sql, rows

URL_CASES = {
    "https://WWW.Example.com/en/a?x=/": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/#x": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://casino.example.com/EN/": ("casino.example.com", "/EN/", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "x://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    "http://a.com?u=/en/": ("a.com", "", None, "allow"),
    "http://É.com:80/\n": ("É.com:80", "/\n", None, "allow"),
    "http://bestcasinodeals.org/": ("bestcasinodeals.org", "/", None, "block"),
    "http://best%63asinodeals.org/": ("best%63asinodeals.org", "/", None, "block"),
    "http://a.net/100%/%ff": ("a.net", "/100%/%ff", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
HARMLESS_HOSTS = [
    a + b
    for a in "garden river school bird city oil time".split()
    for b in "news club museum library report".split()
]


def build_vocabulary(spark, text: str):
    return count_words(
        create_local_df(spark, [(text,), (None,)], "text string"), "text"
    )


def test_job_applies_rules_and_otherwise_blocks_only_spam(spark, data_dir):
    verdicts = url_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts.select("page_id", "host", "path", "rule"),
        sql.URL_PARTS_AND_RULES,
        data_dir,
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for host, rule, verdict, probability in rows(
        verdicts, "host", "rule", "verdict", "block_probability"
    ):
        assert verdict == verdict_by_rule.get(
            rule, "block" if probability > 0.5 else "allow"
        )
        assert (probability > 0.5) == any(
            word in host for word in ("casino", "bets", "pills", "xxx")
        )


def get_blocked_hosts(spark, folder, hosts: list[str], **options) -> set[str]:
    pages_df = pages(
        spark,
        [
            (n, f"http://{host}.org/", "<p>Some text</p>")
            for n, host in enumerate(hosts)
        ],
    )
    pages_df.write.parquet(f"{folder}/pages.parquet")
    blocked = url_verdicts(spark, str(folder), **options).where("verdict = 'block'")
    return {host.removesuffix(".org") for (host,) in rows(blocked, "host")}


def test_weak_labels_generalize_beyond_seed_words_without_substring_false_positives(
    spark, tmp_path
):
    seeded = [
        a + b
        for a in ("casino", "poker", "jackpot")
        for b in ("blackjack", "bonus", "spins", "wager")
    ]
    unseeded = ["blackjackbonus", "wagerspins"]
    benign = ["alphabets", "oilspills", "timeslots"]
    assert get_blocked_hosts(
        spark, tmp_path, [*seeded, *unseeded, *benign, *HARMLESS_HOSTS]
    ) == {*seeded, *unseeded}


def test_labelled_urls_replace_seed_words(spark, tmp_path):
    spam = [
        a + b
        for a in ("replica", "fake", "cracked")
        for b in ("watches", "passports", "software")
    ]
    labelled = [
        (f"http://{host}.org/", host in spam)
        for host in [*spam[1:-1], *HARMLESS_HOSTS[1:], "pokerhistory"]
    ]
    documents(spark, labelled, "url string, blocked boolean").write.parquet(
        examples_path := f"{tmp_path}/examples"
    )
    held_out = [spam[0], spam[-1], HARMLESS_HOSTS[0], "pokermuseum"]
    assert get_blocked_hosts(
        spark, tmp_path, held_out, examples_path=examples_path
    ) == {spam[0], spam[-1]}


def test_handles_edge_case_urls_duplicate_rows_and_null_ids(spark):
    pages_df = pages(
        spark,
        [
            (None, None, None),
            (0, next(iter(URL_CASES)), None),
            *((n, u, None) for n, u in enumerate(URL_CASES)),
        ],
    )
    actual = rows(
        classify_urls(pages_df, build_vocabulary(spark, ""), URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in actual] == [
        URL_CASES[None],
        next(iter(URL_CASES.values())),
        *URL_CASES.values(),
    ]


def test_segments_names_into_most_likely_words(spark):
    vocabulary = build_vocabulary(
        spark, "choose spain chooses pain choose spain Straße to get her together"
    )
    names = [
        "choosespain",
        "together",
        "qqqstraßezz",
        "xyz",
        "xyz",
        "spain" * 2000,
        "",
        None,
    ]
    assert dict(
        rows(
            segment(
                create_local_df(spark, [(name,) for name in names], "name string"),
                vocabulary,
            )
        )
    ) == {
        "choosespain": ["choose", "spain"],
        "together": ["together"],
        "qqqstraßezz": ["qqq", "straße", "zz"],
        "xyz": ["xyz"],
        "spain" * 2000: ["spain"] * 2000,
    }


@given(
    st.text("ab", max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(0.1, 12)),
)
def test_viterbi_finds_minimum_cost_segmentation(name, costs):
    def word_cost(word: str) -> float:
        return min(costs.get(word, math.inf), 2.0 + UNKNOWN_LETTER_COST * len(word))

    def min_cost(suffix: str) -> float:
        return min(
            (
                word_cost(suffix[:i]) + min_cost(suffix[i:])
                for i in range(1, len(suffix) + 1)
            ),
            default=0.0,
        )

    spans = [
        (start, stop)
        for stop in range(len(name) + 1)
        for start in range(stop)
        if name[start:stop] in costs
    ]
    words = viterbi(
        name, [(start, stop, costs[name[start:stop]]) for start, stop in spans], 2.0
    )
    assert "".join(words) == name and sum(map(word_cost, words)) == pytest.approx(
        min_cost(name)
    )


def test_probabilities_from_examples_match_naive_bayes_reference(spark):
    labelled = [
        ("http://lucky-spin/spin", True),
        ("http://gardentools/", False),
        ("http://garden/lucky", False),
    ]
    examples = documents(
        spark, [*labelled, ("http://spin/", None)], "url string, blocked boolean"
    )
    block_counts = Counter(lucky=1, spin=2)
    allow_counts = Counter(garden=2, tools=1, lucky=1)
    held_out = {
        "http://spinlucky/": ["spin", "lucky"],
        "http://toolsgarden/zzz": ["tools", "garden"],
        "http://zzz/": [],
    }
    pages_df = pages(spark, [(n, url, None) for n, url in enumerate(held_out)])
    verdicts = classify_urls(
        pages_df, build_vocabulary(spark, "lucky spin garden tools"), examples=examples
    )
    predictions = rows(verdicts, "page_id", "block_probability", "verdict")
    for (_, probability, verdict), words in zip(predictions, held_out.values()):
        odds = (
            2
            / 3
            * math.prod(
                (block_counts[word] / 3 + 1 / 7) / (allow_counts[word] / 4 + 1 / 7)
                for word in words
            )
        )
        assert (probability, verdict) == (
            pytest.approx(odds / (1 + odds)),
            "block" if odds > 1 else "allow",
        )
