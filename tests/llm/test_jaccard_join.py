import random
import re
from itertools import combinations

import pytest

from parcelspark.llm import jaccard_join, queries
from parcelspark.llm.jaccard_join import (
    TILE_SHINGLES,
    cheapest_boundary,
    find_similar_groups,
)
from tests.llm.support import documents, random_words, words
from tests.support import configured, connected_components, rows


def shingles(text, n):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    return frozenset(
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def brute_force_clusters(texts, n, percent):
    def is_similar(a, b):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size == 0 or 100 * min_size < percent * max_size:
            return False
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return 100 * overlap >= percent * (min_size + max_size - overlap)

    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    groups = connected_components(list(texts), is_similar)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group))
        for group in groups
        for doc_id in group
    )


def make_near_duplicate_texts(seed):
    """Generate near-duplicates by chaining small edits, so many pairs lie near any threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 2, 4, 12, 25, 40, 60, 100, 300):
        variants = [random_words(rng, length, rng.choice([5, 100_000]))]
        for _ in range(40):
            mutated = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                pos = rng.randint(0, len(mutated))
                mutated[pos : pos + rng.randrange(2)] = random_words(
                    rng, rng.randrange(2), 6
                )
            variants.append(mutated)
        texts += [
            rng.choice([str, str.upper])(" ".join(variant)) for variant in variants
        ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -100))


@pytest.mark.parametrize(
    ("n", "percent", "boundary", "tile_shingles"),
    [(3, 90, 0, 10**6), (3, 90, 10**6, 10**6), (2, 80, 40, 400), (5, 60, 25, 400)],
    ids=["lists only", "pairs only", "both", "low threshold"],
)
def test_similar_groups_match_brute_force(
    spark, monkeypatch, n, percent, boundary, tile_shingles
):
    monkeypatch.setattr(
        jaccard_join, "cheapest_boundary", lambda shingle_sets: boundary
    )
    texts = make_near_duplicate_texts(boundary)
    with configured(spark, {TILE_SHINGLES.key: tile_shingles}):
        result = rows(find_similar_groups(documents(spark, texts.items()), n, percent))
    assert result == brute_force_clusters(texts, n, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts(7)
    id_by_set = {}
    shingle_sets = {
        doc_id: shingles(text, 2) for doc_id, text in texts.items() if words(text)
    }
    expected_members = [
        (doc_id, id_by_set.setdefault(s, doc_id)) for doc_id, s in shingle_sets.items()
    ]
    all_pairs = [
        (id_by_set[a], id_by_set[b], len(a & b), len(a | b))
        for a, b in combinations(id_by_set, 2)
    ]
    docs = documents(spark, [*texts.items(), (None, texts[0]), (1000, None)])
    with configured(spark, {TILE_SHINGLES.key: 400}):
        similar_pairs, members = map(rows, jaccard_join.find_similar_pairs(docs, 2, 80))
    assert similar_pairs == [
        pair for pair in all_pairs if 100 * pair[2] >= 80 * pair[3]
    ]
    assert members == expected_members


def test_cheapest_boundary_increases_with_scan_cost(spark):
    def compute_boundary(doc_frequency):
        size_expr = "bigint(pow(10, 1 + id % 3)) AS size"
        prefix_expr = "int(size / 10 + 1) AS prefix"
        frequency_expr = f"array_repeat({doc_frequency}L, prefix) AS holders"
        return cheapest_boundary(
            spark.range(90_000).selectExpr(size_expr, prefix_expr, frequency_expr)
        )

    assert [compute_boundary(2), compute_boundary(300), compute_boundary(2000)] == [
        0,
        11,
        101,
    ]


def test_large_near_duplicate_group_needs_few_probes(spark, monkeypatch):
    rng = random.Random(8)
    probe_counts = []
    original_links = jaccard_join._links
    base = random_words(rng, 200)
    texts = [
        " ".join([*base[: i % 200], f"own{i}", *base[i % 200 + 1 :]])
        for i in range(2000)
    ]

    def spy_links(probes, *args):
        probe_counts.append(probes.count())
        return original_links(probes, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    result = find_similar_groups(documents(spark, enumerate(texts)), 3, 90)
    assert rows(result.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(probe_counts) < 30


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(1), 100_002, 10**9))
    cases = [
        (1, None, 0, 1),
        (2, " \n", 0, 2),
        *[(3, "One two", 1, 3)] * 2,
        (4, "one\tTWO", 1, 3),
        (None, "one two", 1, None),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, long_text, 100_000, 7),
        *[(8, f"{long_text} more", 100_001, 7)] * 2,
        (9, "a b c d e f g h i j k l", 10, 9),
        (10, "a b c d e f g h i j k", 9, 9),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    assert rows(find_similar_groups(docs, 3, 90)) == rows(
        (case[0], *case[2:]) for case in cases
    )
    deduped_df = jaccard_join.drop_near_duplicates(
        docs.filter("coalesce(doc_id, 0) < 7"), 3, 90
    )
    assert deduped_df.columns == docs.columns
    assert [row[0] for row in rows(deduped_df)] == [None, 1, 2, 3, 3, 5, 6]
    assert rows(find_similar_groups(documents(spark, []))) == []


def test_distinct_texts_with_same_id_are_separate_documents(spark):
    first, second, third = (
        " ".join(random_words(random.Random(seed), 100)) for seed in range(3)
    )
    cases = [
        (1, first, 98, 1),
        (2, second, 98, 2),
        (3, f"{first} more", 99, 1),
        (3, f"{second} more", 99, 2),
        (3, third, 98, 3),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    assert rows(find_similar_groups(docs, 3, 90)) == rows(
        (case[0], *case[2:]) for case in cases
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs, 3, 90).select("doc_id", "text")
    assert rows(deduped_df) == [(1, first), (2, second), (3, third)]


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = brute_force_clusters(corpus_texts, 3, 90)
    assert rows(queries.near_copy_groups(spark, corpus_dir)) == expected
