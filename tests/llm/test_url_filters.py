"""Tests for URL filtering. All URLs are synthetic."""

import re
from itertools import permutations
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quipuflow.llm.boosted_trees import BoostingConfig, fit_boosted_trees
from quipuflow.llm.url_filters import fit_url_model, classify_urls
from tests.llm.texts import generate_words, with_conflicting_columns
from tests.support import approx, create_dataframe, get_physical_plan, collect_tuples

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"


def test_longest_matching_rule_takes_precedence(spark):
    rules = {
        "org/": "allow",
        "example.org/es/": "block",
        "example.org/en/1": "block",
        "com/de/": "block",
    }
    cases = [
        (
            "https://WWW.Example.ORG/es/Á?x=1#y",
            "www.example.org",
            "/es/Á",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://example.org?to=/es/", "example.org", "", None, "allow"),
        ("://É.com/de/x://a.org/\n", "É.com", "/de/x://a.org/\n", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            "http://com/de/" + "x" * 100_000,
            "com",
            "/de/" + "x" * 100_000,
            "com/de/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in ("example.org/es/", "", None, None)),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(page_id, url) for page_id, (url, *_) in enumerate(cases)], PAGES
        )
    )
    classified_df = classify_urls(
        pages_df, rules, fit_url_model(create_dataframe(spark, LABELLED, []))
    )
    assert [row[1:5] for row in collect_tuples(classified_df)] == [
        case[1:] for case in cases
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(classified_df))


def test_model_classifies_unseen_urls_by_lexical_features_and_suffix(spark):
    rng = Random(1)

    def generate_example(index: int) -> tuple[str, bool]:
        domain, path = generate_words(rng, 2)
        blocked_urls = {
            0: f"http://{domain}.invalid/{path}",
            1: f"http://{rng.randrange(10**8, 10**9)}.example/{path}",
            2: f"http://{domain}.test/{path}?a=1&b=2&c=3&d=4",
        }
        return (
            blocked_urls.get(
                index % 8,
                f"http://{domain}.{rng.choice(['example', 'test'])}/{path}?p={index}",
            ),
            index % 8 in blocked_urls,
        )

    model = fit_url_model(
        create_dataframe(
            spark,
            LABELLED,
            [*map(generate_example, range(400)), (None, False), ("x", None)],
        ),
        BoostingConfig(trees=3),
    )
    test_examples = list(map(generate_example, range(200)))
    classified_df = classify_urls(
        create_dataframe(
            spark,
            PAGES,
            [(page_id, url) for page_id, (url, _) in enumerate(test_examples)],
        ),
        {},
        model,
    )
    assert [row[4] == "block" for row in collect_tuples(classified_df)] == [
        blocked for _, blocked in test_examples
    ]
    assert classify_urls(create_dataframe(spark, PAGES, []), {}, model).isEmpty()


def test_model_learns_rare_suffixes_at_high_cardinality(spark, scale):
    suffixes = ["".join(letters) for letters in permutations("bcdefgjk", 5)][:2_100]
    allowed = [(f"http://a.{suffix}/", False) for suffix in suffixes[:2_000]]
    blocked = [(f"http://a.{suffix}/", True) for suffix in suffixes[2_000:]]
    train_df = create_dataframe(
        spark, LABELLED, allowed * 3 + blocked * 2 + [("http://a.vwxyz/", False)]
    )
    model = fit_url_model(train_df, BoostingConfig(trees=2))
    urls = [allowed[0][0], blocked[0][0], "http://a.vwxyz/", "http://a.zyxwv/", None]
    classified_df = classify_urls(
        create_dataframe(spark, PAGES, enumerate(urls)), {}, model
    )
    (
        common_score,
        rare_blocked_score,
        rare_allowed_score,
        unseen_score,
        null_url_score,
    ) = (row[5] for row in collect_tuples(classified_df))
    assert rare_blocked_score > max(
        common_score, rare_allowed_score, unseen_score, null_url_score
    )
    assert model.usual_rate == approx(200 / 6_201)


def test_decision_stump_takes_newton_step_at_best_threshold(spark):
    train_df = create_dataframe(
        spark, "bins array<int>, label boolean", [([7, 2], False), ([7, 10], True)] * 4
    )
    model = fit_boosted_trees(
        train_df, BoostingConfig(trees=1, depth=1, learning_rate=1)
    )
    (stump,) = model.trees
    assert (model.bias, stump.features, stump.thresholds, stump.values) == (
        0,
        (1,),
        (5,),
        (-1, 1),
    )
    assert train_df.agg(F.max(model.probability(col("bins")))).first()[0] == approx(
        0.7310585786300049
    )
