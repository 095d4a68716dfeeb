import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from parcelspark.llm import queries
from parcelspark.llm.corpus import Corpus
from parcelspark.llm.importance import compute_importance_weights, resample
from tests.llm.support import documents, words
from tests.support import assert_same_rows, frame, rows


def test_weights_match_log_likelihood_ratio_for_edge_cases(spark):
    raw = [
        (1, None),
        (2, ""),
        (3, "a b a"),
        (3, "a b a"),
        (None, "b\nc"),
        (4, "c d " * 400_000),
    ]
    target = [(7, "a b c a b"), (8, None)]

    def count_ngrams(texts):
        return Counter(
            gram
            for tokens in map(words, texts)
            for gram in [*tokens, *zip(tokens, tokens[1:])]
        )

    raw_counts, target_counts = (
        count_ngrams(text for _, text in table) for table in (raw, target)
    )
    scale = target_counts.total() / raw_counts.total()

    def compute_log_weight(text):
        ratios = {
            gram: (target_counts[gram] + 5) / (raw_counts[gram] * scale + 5)
            for gram in raw_counts
        }
        return float(
            sum(n * math.log(ratios[gram]) for gram, n in count_ngrams([text]).items())
        )

    expected = [
        (doc_id, count_ngrams([text]).total(), compute_log_weight(text))
        for doc_id, text in raw
    ]
    assert_same_rows(
        compute_importance_weights(documents(spark, raw), documents(spark, target)),
        expected,
    )


def test_handles_empty_raw_or_target_corpus(spark):
    docs_df = documents(spark, [(1, "a b")])
    empty_df = documents(spark, [])
    assert rows(compute_importance_weights(docs_df, empty_df)) == [(1, 3, 0.0)]
    assert rows(resample(compute_importance_weights(empty_df, docs_df), 0.5)) == []


def test_resample_selects_top_keys_in_proportion_to_weights(spark):
    weighted_df = spark.range(100_000).select(
        col("id").alias("doc_id"), (col("id") % 2 * math.log(3)).alias("log_weight")
    )
    sample = resample(weighted_df, 0.02).toArrow().sort_by("rank")
    assert sample["rank"].to_pylist() == list(range(1, 100_001))
    assert (np.diff(sample["key"]) <= 0).all()
    assert sample["kept"].to_pylist() == [True] * 2000 + [False] * 98_000
    assert np.mean(sample["doc_id"].to_numpy()[:2000] % 2) == pytest.approx(
        0.75, abs=0.03
    )
    repartitioned_sample = (
        resample(weighted_df.repartition(7), 0.02).toArrow().sort_by("rank")
    )
    assert repartitioned_sample["doc_id"].to_pylist() == sample["doc_id"].to_pylist()


def test_resample_ranks_edge_cases_deterministically(spark):
    weights = [
        (2, math.inf),
        (1, math.inf),
        (3, 500.0),
        (3, 500.0),
        (None, 0.0),
        (4, None),
    ]
    weighted_df = frame(spark, "doc_id long, log_weight double", weights)
    sample_df = resample(
        weighted_df.withColumns(dict.fromkeys(["rank", "key", "kept"], lit(""))), 0.5
    )
    expected = zip(range(1, 7), [1, 2, 3, 3, None, 4], [True] * 3 + [False] * 3)
    assert rows(sample_df.select("rank", "doc_id", "kept")) == list(expected)


def test_sample_agrees_with_held_out_labels(spark, data_root, corpus_quality):
    corpus = Corpus(spark, str(data_root / "sf0.1"))
    positives_df = corpus.labels.filter("quality = 1 AND doc_id % 2 = 0")
    weighted_df = compute_importance_weights(
        corpus.documents, corpus.documents.join(positives_df, "doc_id", "semi")
    )
    sample_df = resample(weighted_df, np.mean(list(corpus_quality.values())))
    kept_by_id = dict(rows(sample_df.select("doc_id", "kept")))
    for quality, min_recall in ((1, 0.97), (0, 0.85)):
        held_out_ids = [
            i for i, label in corpus_quality.items() if i % 2 and label == quality
        ]
        assert np.mean([kept_by_id[i] == quality for i in held_out_ids]) >= min_recall


def test_query_sample_fraction_matches_positive_label_rate(
    spark, data_root, corpus_quality
):
    sample = queries.importance_sample(spark, str(data_root / "sf0.1")).toArrow()
    assert np.mean(sample["kept"]) == pytest.approx(
        np.mean(list(corpus_quality.values())), abs=1e-4
    )
