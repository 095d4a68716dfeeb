"""Read corpus tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelspark.sources.filesystem import escape_glob, get_dir_size

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table as a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Read documents, repartitioning small tables so expensive text processing uses every core."""
        df = self._scan("documents", DOCUMENTS_SCHEMA)
        num_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = get_dir_size(self.spark, f"{self.folder}/documents.parquet")
        return (
            df.repartition(num_cores)
            if size_bytes < num_cores * _MIN_SPLIT_BYTES
            else df
        )

    @property
    def labels(self) -> DataFrame:
        """Read labels for a subset of documents: ``quality`` is 1 for good text, ``toxic`` 1 for abuse."""
        return self._scan("labels", LABELS_SCHEMA)

    @property
    def embeddings(self) -> DataFrame:
        return self._scan("embeddings", EMBEDDINGS_SCHEMA)

    def _scan(self, table: str, ddl: str) -> DataFrame:
        path = f"{escape_glob(str(self.folder))}/{table}.parquet"
        return self.spark.read.schema(ddl).parquet(path)
