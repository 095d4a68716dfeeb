"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. Every stage except the last preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelspark.llm import jaccard_join, line_dedup, packing, pii, quality_rules
from parcelspark.llm.bpe import BpeTokenizer
from parcelspark.llm.corpus import Corpus
from parcelspark.llm.expressions import WORD_PATTERN
from parcelspark.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, TOKENIZER_FILE
from parcelspark.llm.tables import save_once, transform_text
from parcelspark.session import new_scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules learned from the corpus labels. Null and short texts are dropped."""
    corpus = Corpus(spark, sf_dir)
    rules = quality_rules.learn_quality_rules(corpus.documents, corpus.labels)
    return quality_rules.filter_by_quality(docs, rules)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents left without words.

    Texts that were already null or empty are kept, and duplicate rows are treated identically.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        deduped = line_dedup.remove_duplicate_lines(df, window_lines=3)
        return deduped.filter((col("n_removed") == 0) | col("text").rlike(WORD_PATTERN))

    return transform_text(docs, deduplicate_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard on five-word shingles).

    Rows with no words or no id are never grouped and are always kept.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. All rows are kept, including null texts."""
    return transform_text(docs, pii.sanitise)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents, returning each chunk's token ``ids`` and position.

    A null or empty text yields a single chunk containing only the end-of-document token.
    See ``packing.assemble_sequences``.
    """
    tokenizer = BpeTokenizer.from_file(TOKENIZER_FILE)
    chunks = packing.tokenize_and_split(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(chunks, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing intermediate results as Parquet.

    Checkpoints are written to ``work_dir``, by default a new directory under
    ``spark.checkpoint.dir``. Rerunning with the same directory resumes after the last completed
    stage, so new inputs need a new directory.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = Corpus(spark, sf_dir).documents
    work_dir = work_dir or new_scratch_path(spark)
    for name, stage in cleaning_stages:
        docs = save_once(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return final_stage(spark, docs, sf_dir)
