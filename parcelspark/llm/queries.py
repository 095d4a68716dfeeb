"""Predefined ``(spark, folder)`` queries that run each operator over a whole corpus.

Long outputs are returned as digests, which are enough to audit a run or compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from parcelspark.llm import bpe, packing, pii, quality_rules
from parcelspark.llm.corpus import Corpus
from parcelspark.llm.importance import compute_importance_weights, resample
from parcelspark.llm.jaccard_join import find_similar_groups
from parcelspark.llm.line_dedup import remove_duplicate_lines
from parcelspark.llm.substring_dedup import remove_duplicate_passages
from parcelspark.llm.tables import labelled_sample
from parcelspark.llm.token_counts import apply_edits, count_tokens
from parcelspark.llm.top_k_search import quantise, top_k

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

# Maximum number of labelled documents used to fit the target (high-quality text) model.
MAX_TARGET_DOCUMENTS = 200_000


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document and the terms that would disclose it."""
    sanitised = pii.sanitise(Corpus(spark, folder).documents.select("doc_id", "text"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return sanitised.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.ENTITY_KINDS
        ],
        sha2(format_spans(filter_spans(*pii.ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.BpeTokenizer.from_file(TOKENIZER_FILE)
    decoded = bpe.decode(
        bpe.encode(Corpus(spark, folder).documents, tokenizer), tokenizer
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_counts_after_masking(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens before and after PII masking."""
    tokenizer = bpe.BpeTokenizer.from_file(TOKENIZER_FILE)
    with_counts = count_tokens(Corpus(spark, folder).documents, tokenizer)
    return apply_edits(
        with_counts, pii.find_entity_spans(col("text")), tokenizer
    ).select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_masked"),
        "n_edits",
        "n_reencoded_chars",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents, and hash the remaining text."""
    deduplicated = remove_duplicate_passages(
        Corpus(spark, folder).documents, min_words=50
    )
    normalised_text = trim(regexp_replace("text", r"\s{2,}+|[\x09-\x0D]", " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove three-line windows that already occur earlier in the corpus."""
    deduplicated = remove_duplicate_lines(
        Corpus(spark, folder).documents, window_lines=3
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with word-trigram Jaccard similarity >= 0.9."""
    return find_similar_groups(
        Corpus(spark, folder).documents, shingle_words=3, min_percent=90
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for each id divisible by 100."""
    vectors = Corpus(spark, folder).embeddings.withColumn(
        "vector", quantise(col("embedding"))
    )
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight documents by similarity to high-quality examples and flag a weighted sample.

    The sampling fraction is the fraction of labelled documents that are high quality.
    """
    corpus = Corpus(spark, folder)
    target_ids = corpus.labels.filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    ).select("doc_id")
    target = labelled_sample(corpus.documents, target_ids, MAX_TARGET_DOCUMENTS)
    fraction = corpus.labels.agg(avg((col("quality") == 1).cast("int"))).first()[0]
    return resample(
        compute_importance_weights(corpus.documents, target),
        1.0 if fraction is None else fraction,
    )


def quality_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's statistics and decision."""
    corpus = Corpus(spark, folder)
    rules = quality_rules.learn_quality_rules(corpus.documents, corpus.labels)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed = quality_rules.assess_quality(corpus.documents, rules)
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    tokenizer = bpe.BpeTokenizer.from_file(TOKENIZER_FILE)
    docs = Corpus(spark, folder).documents
    pieces = packing.tokenize_and_split(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
