"""Check graph, median, sequence and similarity join operators against brute-force results."""

import itertools
import statistics
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from parcelspark.operators import sequences, similarity
from parcelspark.operators.graphs import ancestors, connected_components
from parcelspark.operators.medians import exact_medians
from tests.support import assert_same_rows, edit_distance, frame, rows

START_TIME = datetime(1969, 12, 30, tzinfo=UTC)


def test_connected_components_handles_paths_stars_and_self_loops(spark, any_size):
    shuffled_nodes = Random(1).sample(range(1000, 1100), 100)
    paths = [*itertools.pairwise(range(-50, 50)), *itertools.pairwise(shuffled_nodes)]
    star = [(leaf, 2000) for leaf in range(2001, 2100)]
    edges_df = frame(
        spark,
        "a long, b long",
        [*paths, *star, *star, (7, 7), (3000, None), (4001, 4000)],
    )
    components_df = connected_components(edges_df).frame
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [(-50, 49, 100), (1000, 1099, 100), (2000, 2099, 100), (4000, 4001, 2)]
    assert rows(summary_df.drop("component")) == expected


def test_ancestors_follow_long_chains_and_stop_at_cycles(spark):
    parents = {n: n + 1 for n in range(130)} | {130: 120, 200: 200, 201: 999, 202: None}
    expected = []
    for node in parents:
        chain = [node]
        while parents[chain[-1]] in parents.keys() - chain:
            chain.append(parents[chain[-1]])
        expected += [(node, ancestor, depth) for depth, ancestor in enumerate(chain)]
    result = ancestors(frame(spark, "node long, parent long", parents.items()))
    assert_same_rows(result.frame, expected)


def test_exact_medians(spark):
    rng = Random(2)
    groups = {
        size: [rng.randint(-60, 60) for _ in range(size)] for size in range(1, 40)
    }
    groups[0] = [5] * 500 + [1000] * 500
    values_df = frame(
        spark, "key int, value int", [(k, v) for k in groups for v in groups[k]]
    )
    medians_df = exact_medians(values_df, ["key"], "value", floor(col("value") / 10))
    assert rows(medians_df) == sorted(
        (k, len(v), statistics.median(v)) for k, v in groups.items()
    )


def test_in_long_sequence_matches_in_sequence(spark):
    rng = Random(3)
    events = [
        (key, START_TIME + timedelta(minutes=minute), rng.choice([None, 1, 2]))
        for key in range(3)
        for minute in rng.sample(range(400), 1 + 60 * key)
    ]
    args = (
        frame(spark, "key int, at timestamp, value int", events),
        ["key"],
        "at",
        "value",
    )
    assert_same_rows(sequences.in_long_sequence(*args), sequences.in_sequence(*args))


def test_next_event_window_bounds_are_inclusive(spark, any_size):
    rng, tolerance = Random(4), timedelta(hours=24)

    def make_events(count: int) -> list[tuple]:
        times = [
            START_TIME + timedelta(hours=8 * h, microseconds=m)
            for h in range(15)
            for m in (0, 1)
        ]
        return [(n, rng.choice("aabcdef"), rng.choice(times)) for n in range(count)]

    requests = make_events(300)
    events = make_events(50)
    joined_df = sequences.with_next_event(
        frame(spark, "n int, key string, at timestamp", requests),
        frame(spark, "event_no int, key string, at timestamp", events * 2),
        ["key"],
        "at",
        tolerance,
    )

    def find_next_event(key: str, start: datetime) -> int | None:
        candidates = [
            (ts, n)
            for n, k, ts in events
            if k == key and start <= ts <= start + tolerance
        ]
        return min(candidates)[1] if candidates else None

    expected = [(n, find_next_event(key, ts)) for n, key, ts in requests]
    assert rows(joined_df.select("n", "event.event_no")) == expected


def random_texts(seed: int, max_length: int) -> set[str]:
    rng = Random(seed)
    return {
        "".join(rng.choices("ař🏠", k=rng.randint(0, max_length))) for _ in range(150)
    }


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_trigram_join_matches_brute_force(spark, threshold):
    left = random_texts(5, 12)
    right = random_texts(6, 12)
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for text in left | right
    }
    jaccard_scores = [
        (1, a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in itertools.product(left, right)
        if trigrams[a]
    ]
    left_df = frame(spark, "town int, text string", [(1, text) for text in left] * 2)
    right_df = frame(
        spark, "town int, text string", itertools.product([1, 2, None], right)
    )
    matches_df = similarity.trigram_join(left_df, right_df, ["town"], threshold)
    assert_same_rows(
        matches_df, [pair for pair in jaccard_scores if pair[-1] >= threshold]
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    left = random_texts(7, 8)
    right = random_texts(8, 8)
    input_dfs = frame(spark, "a string", zip(left)), frame(
        spark, "b string", zip(right)
    )
    matches_df = similarity.edit_distance_join(*input_dfs, "a", "b", max_edits)
    distances = [(a, b, edit_distance(a, b)) for a, b in itertools.product(left, right)]
    assert_same_rows(matches_df, [pair for pair in distances if pair[-1] <= max_edits])
