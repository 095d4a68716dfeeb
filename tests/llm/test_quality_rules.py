import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from parcelspark.llm import queries
from parcelspark.llm.corpus import Corpus
from parcelspark.llm.decision_list import Condition, Rule, first_match, learn_rules
from parcelspark.llm.quality_rules import (
    assess_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tests.llm.support import documents, random_words, words
from tests.support import frame, rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeated = len({i + k for i in repeat_starts for k in range(3)})
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(7)
    fragments = [*"\n\n\n    \t\r\x0b\x1c\xa0ab#<😀", "a b", "é"]
    input_rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(400)))) for i in range(500)
    ]
    input_rows += [input_rows[0], (None, "a"), (-1, None), (-2, "")]
    input_rows += [(-3, " ".join(random_words(rng, 400_000, 90)))]
    expected = [(doc_id, *reference_base_counts(text)) for doc_id, text in input_rows]
    assert rows(
        assess_quality(documents(spark, input_rows), []).select("doc_id", *BASE_COLUMNS)
    ) == rows(expected)


def test_learns_conjunction_and_threshold_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in ("x", "y", "z", "unrelated")}
    true_labels = (features["x"] > 0.6) & (features["y"] <= 0.5) | (features["z"] > 0.9)
    rules = learn_rules(
        features,
        true_labels ^ (rng.random(6000) < 0.02),
        min_precision=0.8,
        min_cover=10,
    )
    assert (
        np.mean(np.any([rule.holds(features) for rule in rules], axis=0) == true_labels)
        > 0.995
    )
    rule_features = sorted(
        sorted({condition.statistic for condition in rule.conditions}) for rule in rules
    )
    assert rule_features == [["x", "y"], ["z"]]


def test_returns_name_of_first_matching_rule(spark):
    rules = [
        Rule((Condition("id", True, 1), Condition("id", False, 2))),
        Rule((Condition("id", True, 0.5),)),
    ]
    result = spark.range(4).select("id", first_match(rules, {"id": col("id")}))
    assert [name for _, name in rows(result)] == [
        None,
        "id > 0.5",
        "id > 1 and id <= 2",
        "id > 0.5",
    ]


def test_learns_rules_and_filters_with_edge_case_labels(spark):
    rng = random.Random(2)
    texts = [
        (i, (" " if i % 2 else " | ").join(random_words(rng, 60))) for i in range(40)
    ]
    docs = documents(spark, [*texts, texts[1], (None, texts[1][1]), (50, None)])
    labels = [
        *[(i, i % 2) for i in range(30)],
        (3, 1),
        (30, None),
        (None, 0),
        (50, 1),
        (99, 0),
    ]
    labels = frame(spark, "doc_id long, quality int", labels).withColumn(
        "text", lit("extra")
    )
    filtered_df = filter_by_quality(docs, learn_quality_rules(docs, labels))
    assert filtered_df.columns == docs.columns
    assert [row[0] for row in rows(filtered_df)] == [None, 1, *range(1, 40, 2)]

    for degenerate_labels in (
        labels.limit(0),
        labels.filter("quality = 0"),
        labels.filter("quality = 1"),
    ):
        assert learn_quality_rules(docs, degenerate_labels) == []
    assert (
        rows(assess_quality(docs.limit(0), learn_quality_rules(docs.limit(0), labels)))
        == []
    )


def test_learned_rules_predict_held_out_labels(spark, data_root, corpus_quality):
    corpus = Corpus(spark, str(data_root / "sf0.1"))
    rules = learn_quality_rules(
        corpus.documents, corpus.labels.filter("doc_id % 2 = 0")
    )
    assessed_df = assess_quality(corpus.documents, rules).filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    predictions = dict(rows(assessed_df.select("doc_id", "kept")))
    for quality in (0, 1):
        held_out_ids = [
            doc_id for doc_id in predictions if corpus_quality.get(doc_id) == quality
        ]
        assert (
            np.mean([predictions[doc_id] == quality for doc_id in held_out_ids]) > 0.97
        )


def test_query_matches_reference(spark, corpus_dir, corpus_texts):
    result = queries.quality_decisions(spark, corpus_dir)
    expected = [
        (doc_id, *reference_base_counts(text)) for doc_id, text in corpus_texts.items()
    ]
    assert rows(result.select("doc_id", *BASE_COLUMNS)) == rows(expected)
    assert result.filter("base_failed AND kept").isEmpty()
