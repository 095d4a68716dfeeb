"""Helpers for building small test corpora."""

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import frame

# Names that operators use for intermediate and output columns.
CLASHING_NAMES = (
    *(
        "start",
        "end",
        "length",
        "size",
        "count",
        "counts",
        "key",
        "rank",
        "kept",
        "ids",
        "spans",
    ),
    *(
        "terms",
        "covered",
        "copy",
        "row",
        "others",
        "n_words",
        "n_removed",
        "piece",
        "a.b",
    ),
    "version",
)


def documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns to expose name collisions."""
    extra_cols = {name: lit("extra") for name in CLASHING_NAMES}
    return frame(spark, "doc_id long, text string", rows).withColumns(extra_cols)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 100_000
) -> list[str]:
    """Generate random alphabetic words."""
    to_letters = str.maketrans("0123456789", "ghijklmnop")
    return [
        f"{rng.randrange(vocabulary):x}".translate(to_letters) for _ in range(n_words)
    ]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
