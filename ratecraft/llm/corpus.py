"""Document table readers, document keys, and helpers for joining per-document decisions back to input rows.

Operators compute decisions on narrow tables of ids and hashes. Only the affected documents, such as those to drop,
are joined back, so texts are not shuffled when that table is measured to be small enough to broadcast. Otherwise,
``screening`` uses a Bloom filter to select the texts that must be shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from ratecraft.llm.screening import split_by_bloom_filter
from ratecraft.operators.joins import fits_broadcast, join_groups
from ratecraft.session import materialise
from ratecraft.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# ``version`` is a hash of the text. It only needs to distinguish documents with the same id or a null id.
KEY_COLUMNS = ("doc_id", "version")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which covers a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table of texts representative of the model's evaluation data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(
        table_path(data_dir, "benchmark")
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to 2 MiB, unless it is already configured.

    Spark's default is 64 MiB, and each task holds several copies of a batch off-heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(2**21))


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name).cast("string"), lit(""))


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes plus one for its separator, so that no document has size zero."""
    return octet_length(text_or_empty()).cast("long") + 1


def key_columns() -> list[Column]:
    """Return the expressions that compute ``KEY_COLUMNS`` from a document table."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
    ]


def document_sort_key() -> Column:
    """Return a sort key that orders keyed documents by id, nulls last, with the text hash as the tie-breaker."""
    return struct(col("doc_id").isNull().alias("unnamed"), *KEY_COLUMNS)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``version`` and ``text``."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``version``, nesting all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def join_document_table(
    df: DataFrame, lookup_df: DataFrame, how: str, on: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Join keyed rows to a table with at most one row per document. Supports inner, left, semi and anti joins."""
    lookup_df = materialise(lookup_df)
    if fits_broadcast(lookup_df):
        return join_groups(df, broadcast(lookup_df), on, how)
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, on)
    joined = join_groups(candidates, lookup_df.hint("merge"), on, how)
    return (
        joined
        if how in ("inner", "semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``select_keyed_rows(docs)`` to a table with at most one row per document."""
    return join_document_table(select_keyed_rows(docs), decisions, how)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the deduplicated documents marked ``kept`` in ``decisions``, which has one row per input row."""
    doc_stats = decisions.groupBy(*KEY_COLUMNS).agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    dropped_or_duplicated = materialise(doc_stats.filter("not kept or n_rows > 1"))
    result = join_decisions(
        docs, dropped_or_duplicated.select(*KEY_COLUMNS), "anti"
    ).select("row")
    duplicate_keys = dropped_or_duplicated.filter("kept").select(*KEY_COLUMNS)
    if not duplicate_keys.isEmpty():
        duplicates = join_decisions(docs, duplicate_keys, "semi").groupBy(*KEY_COLUMNS)
        result = result.union(
            duplicates.agg(
                min_by("row", col("row").cast("string")).alias("row")
            ).select("row")
        )
    return result.select("row.*")
