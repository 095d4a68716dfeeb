import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from parcelspark.llm.bpe import BpeTokenizer
from parcelspark.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def corpus_quality(data_root) -> dict[int, int]:
    table = pq.read_table(data_root / "sf0.1" / "labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))


def _load_tokenizer_pair(file_name: str) -> tuple[BpeTokenizer, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], file_name)
    return BpeTokenizer.from_file(file_name), Tokenizer.from_file(str(path))


@pytest.fixture(scope="session")
def word_tokenizers() -> tuple[BpeTokenizer, Tokenizer]:
    return _load_tokenizer_pair(TOKENIZER_FILE)


@pytest.fixture(scope="session", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def any_tokenizers(request) -> tuple[BpeTokenizer, Tokenizer]:
    return _load_tokenizer_pair(request.param)
