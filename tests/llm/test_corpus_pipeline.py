import random

import pytest

import corpus_pipeline
from parcelspark.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from parcelspark.operators.sizing import save
from tests.llm.support import documents, random_words
from tests.llm.test_packing import assert_all_tokens_packed, validated_sequence_lengths
from tests.llm.test_pii import reference_sanitise
from tests.support import frame, rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path, word_tokenizers):
    rng = random.Random(9)

    def make_lines(count):
        return "\n".join(" ".join(random_words(rng, 60)) for _ in range(count))

    clean = {doc_id: make_lines(2) for doc_id in range(30)} | {30: make_lines(4)}
    low_quality = {
        doc_id: " | ".join(random_words(rng, 60)) for doc_id in range(40, 50)
    }
    unique_line = make_lines(1)
    pii_prefix = " ".join([make_lines(1), *clean[1].split()[:10]])
    dirty = {
        60: None,
        61: "too short",
        62: clean[30],
        63: f"{clean[30]}\n{unique_line}",
        64: f"{clean[0]} and more",
        # The name and email address are synthetic test data.
        65: f"{pii_prefix} Zyxt someone@example.org",
    }
    texts = clean | low_quality | dirty
    records = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in clean), 0) for doc_id in [*range(20), *range(40, 47)]
    ]
    frame(spark, DOCUMENTS_SCHEMA, records).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame(spark, LABELS_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))

    docs_df, dropped_ids = frame(spark, DOCUMENTS_SCHEMA, records), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, save(stage(spark, docs_df, str(tmp_path)))
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("n_chars <> length(text)").isEmpty()
        )
        dropped_ids.append(
            [row[0] for row in rows(input_df.join(docs_df, "doc_id", "anti"))]
        )
    assert dropped_ids == [[*low_quality, 60, 61], [62], [64], []]
    masked = reference_sanitise(clean | {63: unique_line, 65: texts[65]})[65]
    assert masked.endswith(" ".join([*pii_prefix.split()[-10:], "[REMOVED] [EMAIL]"]))
    expected = clean | {63: unique_line, 65: masked}
    assert dict(rows(docs_df.select("doc_id", "text"))) == expected

    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_all_tokens_packed(packed_rows, expected, word_tokenizers[1])
    assert validated_sequence_lengths(packed_rows, 2048)


def test_restart_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    started_stages = []
    work_dir = str(tmp_path / "work [1]")

    def run_with_filters(**conditions):
        def make_stage(name):
            def stage(spark, docs_df, sf_dir):
                started_stages.append(name)
                return docs_df.filter(conditions[name])

            return name, stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_stage, conditions))
        )
        return corpus_pipeline.run(spark, corpus_dir, work_dir)

    with pytest.raises(Exception, match="stopped"):
        run_with_filters(
            first="doc_id < 9",
            second="assert_true(doc_id < 5, 'stopped') IS NULL",
            last="",
        )
    result_df = run_with_filters(first="false", second="doc_id > 5", last="doc_id <> 7")
    assert rows(result_df.select("doc_id")) == [(6,), (8,)]
    assert started_stages == ["first", "second", "second", "last"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(
    spark, corpus_dir, corpus_texts, name, stage
):
    long_text = max(
        corpus_texts.values(), key=lambda text: len(text) * text[:200].count(" of ")
    )
    input_rows = [
        (1, None),
        (2, ""),
        *[(3, "a\nb\nc")] * 2,
        (None, "d"),
        (4, long_text),
    ]
    docs_df = documents(spark, input_rows)
    result_df = stage(spark, docs_df, corpus_dir)
    if name == "packing":
        assert rows(result_df.filter("start = 0").select("doc_id")) == rows(
            docs_df.select("doc_id")
        )
    else:
        assert result_df.columns == docs_df.columns
        assert rows(result_df) == rows(
            docs_df.filter("doc_id = 4") if name == "quality_rules" else docs_df
        )
    assert rows(stage(spark, documents(spark, []), corpus_dir)) == []
