"""Detect and mask PII, along with terms that could re-identify it after masking.

Protected entities are detected with regular expressions. The disclosure risk of a term ``t`` for
an entity ``c`` is their pointwise mutual information (PMI) in the corpus, normalised by the
entity's information content (Sánchez and Batet, "C-sanitized", 2016).

    disclosure = log(p(c | t) / p(c)) / -log p(c)

The score is 0 for an unrelated term and 1 for a term that never occurs without the entity. This
module uses only built-in DataFrame functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    forall,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from parcelspark.llm.expressions import find_all, extract_span_gaps, let, replace_spans
from parcelspark.llm.tables import unique_column_name
from parcelspark.operators.joins import pair_join
from parcelspark.operators.sizing import save

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_GENERALISED_TERM_CHARS = 3
_REDACTION_PLACEHOLDER = "[REMOVED]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_addend(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        addends = transform(split(reverse(digits), ""), luhn_addend)
        has_valid_checksum = (
            aggregate(addends, lit(0), lambda acc, x: acc + x) % 10 == 0
        )
        return F.length(digits).between(14, 19) & has_valid_checksum

    return let(_extract_digits(value), is_valid_number)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class _EntityKind:
    """A PII entity type. ``identity`` normalises a matched value to its canonical form."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds do not affect what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
_ENTITY_DEFINITIONS = (
    _EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    _EntityKind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, lower),
    _EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    _EntityKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _extract_digits),
)
ENTITY_KINDS = tuple(kind.name for kind in _ENTITY_DEFINITIONS)


def find_entity_spans(text: Column) -> Column:
    """Return the spans of email addresses, IP addresses, card numbers and phone numbers in a text.

    Each span has a ``start`` and exclusive ``end`` in code points, a ``kind``, a ``value`` and a
    ``replacement``. Spans are sorted by start, then in ``ENTITY_KINDS`` order. Spans of different
    kinds may overlap. A match that fails validation is dropped entirely. A null text has no spans.
    """

    def find_spans(order: int, kind: _EntityKind) -> Column:
        matches = F.filter(
            find_all(text, kind.pattern), lambda match: kind.is_valid(match.value)
        )
        name = lit(kind.name)
        mask = lit(f"[{kind.name.upper()}]")
        return transform(
            matches,
            lambda m: _build_span(
                m.start, m.end, order, name, kind.identity(m.value), mask
            ),
        )

    spans = sort_array(
        concat(
            *[find_spans(order, kind) for order, kind in enumerate(_ENTITY_DEFINITIONS)]
        )
    )
    return when(text.rlike("[0-9@]"), spans).otherwise(array())


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.9, min_texts: int = 1
) -> DataFrame:
    """Mask PII and any terms in the same document that disclose it.

    A term co-occurs with every entity in its document, regardless of distance. It discloses an
    entity if they co-occur in at least ``min_texts`` distinct texts and its disclosure score over
    all documents exceeds ``max_disclosure``. The term is then generalised to its first three
    characters, or removed if that prefix also discloses the entity. Documents without PII are
    unchanged. By default one text is enough, so a surname that occurs only once in the corpus is
    masked along with the address in its text, as is any equally rare word. Set ``min_texts=2`` to
    leave such terms unmasked.

    Returns all rows and columns, with ``text`` sanitised and a ``spans`` column that refers to the
    original text and replaces any existing column of that name. It contains the spans from
    ``find_entity_spans`` plus those of kind ``generalised`` or ``removed``. Spans contain the
    sensitive values, so drop them before publishing.

    Null and empty texts are unchanged and have no spans. Long texts are never truncated.
    Duplicate rows are each counted and get the same result. Null ids get no special handling.
    """
    text = col("text").cast("string")
    text_hash = xxhash64(text)
    entity_spans = find_entity_spans(text)
    annotated = docs.select(
        text_hash.alias("key"), text.alias("text"), entity_spans.alias("spans")
    )
    grouped_by_text = annotated.filter(size("spans") > 0).groupBy("key")
    distinct_texts = grouped_by_text.agg(
        count("*").alias("copies"),
        first("text").alias("text"),
        first("spans").alias("spans"),
    )
    pii_texts = save(
        distinct_texts.select(
            "key",
            "copies",
            transform("spans", lambda span: xxhash64(span.kind, span.value)).alias(
                "entities"
            ),
            extract_span_gaps(col("text"), col("spans")).alias("gaps"),
        )
    )
    disclosing_forms = save(
        _find_disclosing_forms(annotated, pii_texts, max_disclosure, min_texts)
    )

    # Join only the documents that contain PII.
    temp_cols = unique_column_name(docs, "key"), unique_column_name(docs, "terms")
    term_spans = save(_find_disclosing_spans(pii_texts, disclosing_forms)).toDF(
        *temp_cols
    )
    joined = docs.filter(size(entity_spans) > 0).join(
        term_spans, text_hash == col(temp_cols[0]), "left"
    )
    spans = sort_array(concat(entity_spans, coalesce(temp_cols[1], array())))
    masked = joined.withColumn("spans", spans).drop(*temp_cols)
    masked = masked.withColumn("text", replace_spans(text, col("spans")))
    return masked.union(
        docs.filter(size(entity_spans) == 0).withColumn("spans", array())
    )


def _build_span(
    start: Column,
    end: Column,
    kind_order: int,
    kind: Column,
    value: Column,
    replacement: Column,
) -> Column:
    """Build a span struct, with fields ordered so that spans sort by start and then by kind."""
    return struct(
        start.alias("start"),
        lit(kind_order).alias("kind_order"),
        end.alias("end"),
        kind.alias("kind"),
        value.alias("value"),
        replacement.alias("replacement"),
    )


def _generalise_term(term: Column) -> Column:
    """Return the term's prefix followed by ``*``, or null if the term is too short to truncate."""
    prefix = substring(term, 1, _GENERALISED_TERM_CHARS)
    return when(prefix != term, concat(prefix, lit("*")))


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _build_term_forms(terms: Column) -> Column:
    """Return the distinct lowercase terms and their generalisations, to be scored the same way."""

    def add_generalisations(lowercased: Column) -> Column:
        return array_compact(
            array_union(lowercased, transform(lowercased, _generalise_term))
        )

    lowercased = transform(array_distinct(terms), lambda term: lower(term))
    return let(lowercased, add_generalisations)


def _group_entity_mentions(pii_texts: DataFrame) -> DataFrame:
    """Return one row per text ``key`` and entity ``group`` mentioned in that text.

    Entities that occur in exactly the same texts have identical scores, so they form one group.
    Each row includes the group's document count (``with_entity``), its distinct text count
    (``n_texts``) and the key of its longest text (``longest``).
    """
    length = aggregate("gaps", lit(0), lambda acc, gap: acc + F.length(gap.text))
    mentions = pii_texts.withColumn("length", length).select(
        "key", "copies", "length", explode(array_distinct("entities")).alias("entity")
    )
    entity_stats = mentions.groupBy("entity").agg(
        bit_xor("key").alias("group"),
        F.sum("copies").alias("with_entity"),
        count("*").alias("n_texts"),
        F.max(struct("length", "key")).key.alias("longest"),
    )
    mentions_with_stats = mentions.select("key", "entity").join(
        save(entity_stats), "entity"
    )
    return mentions_with_stats.drop("entity").distinct()


def _count_term_forms(
    annotated: DataFrame, pii_texts: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return each term ``form`` in each PII text with its document frequency (``with_form``).

    Also includes the document frequency of the text's rarest entity (``rarest``) and whether any
    of its entities occurs in another text (``shares``).
    """
    gap_text = array_join(extract_span_gaps(col("text"), col("spans")).text, " ")
    non_pii_text = when(size("spans") > 0, gap_text).otherwise(col("text"))
    forms = annotated.select(
        explode(_build_term_forms(_extract_terms(non_pii_text))).alias("form")
    )
    form_counts = forms.groupBy("form").agg(count("*").alias("with_form"))

    text_stats = mentions.groupBy("key").agg(
        F.min("with_entity").alias("rarest"), (F.max("n_texts") > 1).alias("shares")
    )
    form = explode(
        _build_term_forms(_extract_terms(array_join("gaps.text", " ")))
    ).alias("form")
    text_forms = pii_texts.join(text_stats, "key").select(
        "key", "copies", "rarest", "shares", form
    )
    return text_forms.join(save(form_counts), "form")


def _find_disclosing_forms(
    annotated: DataFrame, pii_texts: DataFrame, max_disclosure: float, min_texts: int
) -> DataFrame:
    """Return the (``key``, ``form``) pairs where the form discloses an entity in that text.

    Every form is checked against every entity in its text without materialising all pairs, which
    would be expensive for texts such as contact lists. A pair either co-occurs in another text as
    well, or its score is bounded by the form's score for the text's rarest entity.
    """
    n_documents = annotated.count()

    def exceeds_threshold(
        joint_count: Column, entity_count_col: str = "with_entity"
    ) -> Column:
        information_content = log(n_documents / col(entity_count_col))
        pmi = log(joint_count / col("with_form")) + information_content
        return try_divide(pmi, information_content) > max_disclosure

    mentions = save(_group_entity_mentions(pii_texts))
    forms = save(_count_term_forms(annotated, pii_texts, mentions))

    # Pairs that co-occur in several texts can be generated without the entity's longest text,
    # which then only needs a lookup. The co-occurrence count is bounded by the smaller of the two
    # document frequencies, so candidates can be pruned early.
    shared_forms = forms.filter("shares").select("key", "copies", "form", "with_form")
    pairs = pair_join(
        mentions.filter("key <> longest").drop("n_texts"), shared_forms, ["key"]
    )
    pairs = save(pairs.filter(exceeds_threshold(least("with_entity", "with_form"))))
    pair_counts = pairs.groupBy(
        "group", "form", "longest", "with_entity", "with_form"
    ).agg(F.sum("copies").alias("copies"), count("*").alias("texts"))
    longest_text_forms = shared_forms.selectExpr(
        "key AS longest", "form", "copies AS more"
    )
    pair_counts = save(pair_counts).join(
        longest_text_forms, ["longest", "form"], "left"
    )
    joint_count = expr("copies + nvl(more, 0)")
    n_texts = expr("texts + nvl2(more, 1, 0)")
    disclosing_pairs = save(
        pair_counts.filter(exceeds_threshold(joint_count) & (n_texts >= min_texts))
    )
    result = pairs.join(disclosing_pairs, ["group", "form"], "semi").select(
        "key", "form"
    )
    result = result.union(
        disclosing_pairs.filter("more IS NOT NULL").select("longest", "form")
    )

    # Among pairs that co-occur in only one text, the one with the rarest entity scores highest.
    if min_texts <= 1:
        result = result.union(
            forms.filter(exceeds_threshold(col("copies"), "rarest")).select(
                "key", "form"
            )
        )
    return result.distinct()


def _find_disclosing_spans(
    pii_texts: DataFrame, disclosing_forms: DataFrame
) -> DataFrame:
    """Return, for each text ``key``, the spans of the terms that disclose one of its entities."""
    gaps = pii_texts.select("key", explode("gaps").alias("gap"))
    terms = gaps.select(
        "key",
        col("gap.start").alias("shift"),
        inline(find_all(col("gap.text"), _TERM_PATTERN)),
    )
    forms = array_compact(array(lower("value"), _generalise_term(lower("value"))))
    matches = terms.withColumn("form", explode(forms)).join(
        disclosing_forms, ["key", "form"], "semi"
    )
    occurrences = matches.groupBy("key", "shift", "start", "end", "value").agg(
        bool_or(col("form").endswith("*")).alias("stem_discloses")
    )

    generalised = when(~col("stem_discloses"), _generalise_term(col("value")))
    kind = when(generalised.isNull(), "removed").otherwise("generalised")
    start, end = (col("shift") + col(name) for name in ("start", "end"))
    replacement = coalesce(generalised, lit(_REDACTION_PLACEHOLDER))
    span = _build_span(
        start, end, len(_ENTITY_DEFINITIONS), kind, col("value"), replacement
    )
    return occurrences.groupBy("key").agg(collect_list(span).alias("spans"))
