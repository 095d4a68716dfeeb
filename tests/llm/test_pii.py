"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from parcelspark.llm import pii, queries
from tests.llm.support import documents, random_words, uses_python_udf, sha256
from tests.support import rows


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_sanitise(texts, max_disclosure=0.9, min_texts=1):
    """Mask PII by scoring every term-entity pair in each text. Only detects email addresses."""
    token_pattern = r"\w+@[\w.]+|\w+"
    postings = defaultdict(set)

    def get_forms(term):
        return [term, f"{term[:3]}*"] if len(term) > 3 and "@" not in term else [term]

    for doc_id, text in texts.items():
        for term in re.findall(token_pattern, text.lower()):
            for form in get_forms(term):
                postings[form].add(doc_id)

    def discloses(form, entity):
        shared_doc_ids = postings[form] & postings[entity]
        information = math.log(len(texts) / len(postings[entity]))
        disclosure = (
            math.log(len(shared_doc_ids) / len(postings[form])) + information
        ) / information
        return (
            disclosure > max_disclosure
            and len({texts[doc_id] for doc_id in shared_doc_ids}) >= min_texts
        )

    def mask(match):
        if "@" in match[0]:
            return "[EMAIL]"
        entities = [
            term
            for term in re.findall(token_pattern, match.string.lower())
            if "@" in term
        ]
        is_sensitive = [
            any(discloses(form, e) for e in entities)
            for form in get_forms(match[0].lower())
        ]
        return "[REMOVED]" if is_sensitive[-1] else get_forms(match[0])[is_sensitive[0]]

    return {doc_id: re.sub(token_pattern, mask, text) for doc_id, text in texts.items()}


def run_sanitise(spark, texts, **options):
    result = pii.sanitise(documents(spark, enumerate(texts)), **options)
    return dict(rows(result.select("doc_id", "text")))


def collect_spans(docs):
    spans_df = docs.select("doc_id", pii.find_entity_spans(col("text")))
    return {
        doc_id: [(s.kind, s.start, s.end) for s in spans]
        for doc_id, spans in spans_df.collect()
    }


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(5)
    fragments = [
        *"..  -+@_()\né😀ab019",
        "a@b.c",
        "255",
        "256",
        "1.2.3.4",
        "000000000001",
    ]
    fragments += ["4111 1111 1111 1111", "30569309025904", "+1 555 0100", "+420 601"]
    texts = {
        i: "".join(rng.choices(fragments, k=rng.randrange(40))) for i in range(4000)
    }
    expected = {doc_id: reference_base_spans(text) for doc_id, text in texts.items()}
    assert {span[0] for spans in expected.values() for span in spans} == set(
        REFERENCE_RULES
    )
    assert collect_spans(documents(spark, texts.items())) == expected


def test_scans_long_runs_in_linear_time_without_stack_overflow(spark):
    texts = [
        "1" * 10**6,
        "1 " * 10**6,
        "a" * 10**6 + " @",
        "a@b" + ".c" * 10**5,
        "12, " * 50_000,
    ]
    expected = {0: [], 1: [], 2: [], 3: [("email", 0, 200_003)], 4: []}
    assert collect_spans(documents(spark, enumerate(texts))) == expected


def test_terms_that_disclose_an_entity_are_generalised_or_removed(spark):
    texts = dict.fromkeys(range(100), "Please write to the novelist at home today")
    texts[100] = "Write to Novotny Zyxt at jn@example.org today"
    texts[101] = (
        "Please write ZYXT at JN@example.org, novotny " + "the " * 30 + "Novotny"
    )
    texts[102] = "Write to Unique at once@example.org"
    docs = documents(spark, texts.items())
    result = pii.sanitise(docs)
    masked = dict(rows(result.select("doc_id", "text")))
    assert masked == texts | {
        100: "Write to Nov* [REMOVED] at [EMAIL] today",
        101: "Please write [REMOVED] at [EMAIL], nov* " + "the " * 30 + "Nov*",
        102: "Write to [REMOVED] at [EMAIL]",
    }
    masked_with_min_texts = dict(
        rows(pii.sanitise(docs, min_texts=2).select("doc_id", "text"))
    )
    assert (masked_with_min_texts[100], masked_with_min_texts[102]) == (
        masked[100],
        "Write to Unique at [EMAIL]",
    )
    spans = result.filter("doc_id = 100").first().spans
    expected = [("generalised", 9, 16), ("removed", 17, 21), ("email", 25, 39)]
    assert [(span.kind, span.start, span.end) for span in spans] == expected
    assert not uses_python_udf(result)


def test_threshold_applies_to_disclosure_ratio(spark):
    # Of 128 documents, 8 contain "Oslo" and 2 the IP address: log(128 / 8) / log(128 / 2) = 2 / 3.
    texts = ["Oslo 10.0.0.1", "10.0.0.1 Oslo", *["Oslo"] * 6, *["elsewhere"] * 120]
    docs = documents(spark, enumerate(texts))
    for threshold, expected_text in ((0.66, "[REMOVED] [IP]"), (0.67, "Oslo [IP]")):
        result = dict(
            rows(pii.sanitise(docs, max_disclosure=threshold).select("doc_id", "text"))
        )
        assert (result[0], result[2]) == (expected_text, "Oslo")


def test_scores_terms_regardless_of_distance_from_entity(spark):
    filler = "the " * 30
    cases = [
        (f"Zyxt {filler}a@example.org", f"[REMOVED] {filler}[EMAIL]"),
        # The name scores low against the shared email, but discloses the phone number after it.
        ("Qwop, desk@example.org, +1 202 555 0100", "[REMOVED], [EMAIL], [PHONE]"),
        *[("Qwop, +1 202 555 0100", "[REMOVED], [PHONE]")] * 2,
        *[("desk@example.org", "[EMAIL]")] * 20,
        ("Vurk b@example.org", "[REMOVED] [EMAIL]"),
        *[(f"Vurk {filler}b@example.org", f"[REMOVED] {filler}[EMAIL]")] * 9,
        *[(filler, filler)] * 100,
    ]
    texts, expected = zip(*cases)
    assert run_sanitise(spark, texts) == dict(enumerate(expected))


@pytest.mark.parametrize(("max_disclosure", "min_texts"), [(0.9, 1), (0.6, 2)])
def test_masking_matches_reference(spark, any_size, max_disclosure, min_texts):
    rng = random.Random(4)
    names, texts = random_words(rng, 60), []
    for _ in range(200):
        terms = random_words(rng, rng.randrange(40), vocabulary=900)
        for person_id in rng.sample(range(60), rng.choice([0, 0, 0, 1, 2, 4])):
            details = (
                names[person_id],
                f"u{person_id}@example.org",
                f"w{person_id}@example.org",
            )
            terms += [detail for detail in details if rng.random() < 0.8]
        texts += [" ".join(rng.sample(terms, len(terms)))] * rng.choice([1, 1, 1, 3])
    options = {"max_disclosure": max_disclosure, "min_texts": min_texts}
    expected = reference_sanitise(dict(enumerate(texts)), **options)
    assert run_sanitise(spark, texts, **options) == expected


def test_contacts_repeated_across_documents_avoid_cross_join(spark):
    contacts = [f"name{i} user{i}@example.org" for i in range(20_000)]
    contact_pages = contacts[:10_000]
    directory = contacts[10_000:]
    texts = [
        *contact_pages,
        "\n".join(contact_pages),
        "\n".join(directory),
        "\n".join(directory[::-1]),
    ]
    expected = [re.sub(".+", "nam* [EMAIL]", text) for text in texts]
    assert run_sanitise(spark, texts) == dict(enumerate(expected))


def test_handles_edge_case_rows(spark):
    names = random_words(random.Random(2), 5000)
    directory = " ".join(f"{name} é {i}@example.org" for i, name in enumerate(names))
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "😀 a@example.org", "😀 [EMAIL]"),
        *[(3, "at 10.0.0.1", "at [IP]")] * 2,
        (4, "x 10.0.0.1@example.org y +30569309025904", "x [EMAIL] y [PHONE]"),
        (5, directory, " ".join(["[REMOVED] é [EMAIL]"] * len(names))),
        (6, "x y é at", "x y é at"),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    result = pii.sanitise(docs)
    assert result.columns == docs.columns
    expected = [(doc_id, masked, "extra", "extra") for doc_id, _, masked in cases]
    assert rows(result.select("doc_id", "text", "key", "terms")) == rows(expected)
    assert rows(pii.sanitise(documents(spark, []))) == []


def test_query_reports_all_base_spans_and_none_for_clean_texts(
    spark, corpus_dir, corpus_texts
):
    result = rows(queries.personal_data(spark, corpus_dir))
    assert [row[0] for row in result] == sorted(corpus_texts)
    for doc_id, *counts, digest, spans in result:
        expected = [
            ":".join(map(str, span))
            for span in reference_base_spans(corpus_texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(expected))
        assert [
            span for span in spans.split(",") if span.split(":")[0] in REFERENCE_RULES
        ] == expected
        assert bool(spans) == bool(expected)


def test_long_contact_list_avoids_term_entity_cross_join(spark):
    contacts = "\n".join(f"Zyxt user{i}@example.org" for i in range(30_000))
    docs = documents(spark, [(1, contacts), (2, "nothing personal")])
    texts = dict(rows(pii.sanitise(docs).select("doc_id", "text")))
    assert texts == {
        1: "\n".join(["[REMOVED] [EMAIL]"] * 30_000),
        2: "nothing personal",
    }
