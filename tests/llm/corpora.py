"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratecraft.session import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "version",
    "kept",
    "size",
    "score",
    "rate",
    "copy",
    "spans",
    "keep_runs",
    "shard",
    "_salt",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int) -> str:
    """Generate a text of random words. Texts with different seeds rarely share a word."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("ghjklmnpqrvwxyzéü", k=rng.randint(3, 10)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any ``extra_schema`` columns, then ``CONFLICTING_COLUMNS``."""
    df = create_local_df(
        spark, rows, "doc_id long, text string" + (extra_schema and f", {extra_schema}")
    )
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def check_passthrough_and_collect(result: DataFrame, docs: DataFrame) -> Counter:
    """Assert that a filter preserved the schema and passthrough columns, then count its ``(doc_id, text)`` pairs."""
    rows = result.toArrow().to_pylist()
    assert result.dtypes == docs.dtypes
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return Counter((row["doc_id"], row["text"]) for row in rows)


def collect_row_counts(result: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a Counter of row tuples, for order-independent comparison."""
    return Counter(zip(*result.select(*columns).toArrow().to_pydict().values()))


def ascii_lower(text: str) -> str:
    """Lowercase A-Z only, leaving all other characters unchanged."""
    return text.translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    """Lowercase A-Z and tokenise on ASCII whitespace."""
    return re.findall("[^\x20\x09-\x0d]+", ascii_lower(text or ""))


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    """Return the text's shingles as tuples of words."""
    words = words_of(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` and ``benchmark`` tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            if Path(data_dir, f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(connection.sql(query))
