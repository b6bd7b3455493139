"""Select documents similar to a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

1. The texts in a batch are concatenated with sentinels and tokenized in a single regex pass. A binary search over the
   document offsets maps each word to its document, so n-grams that cross a document boundary can be masked out.
2. N-gram counts per hash bucket give one distribution for the corpus and one for the target. A document's weight is
   its log-likelihood ratio under the two.
3. Gumbel noise is added to the weights and the top scores are selected. This samples without replacement, in
   proportion to the likelihood ratios.

Texts are read once and never shuffled; later steps read their materialised bucket ids. Logarithms are stored as
integer thousandths, so sums are order-independent. A word is a run of ASCII letters, digits and non-ASCII characters.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    pandas_udf,
    sha2,
    spark_partition_id,
    substring,
    when,
)

from ratecraft.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    configure_arrow_batch_size,
    text_or_empty,
    join_decisions,
)
from ratecraft.llm.words import sizes_to_offsets, iter_chunk_slices, iter_byte_windows
from ratecraft.operators.ordering import fraction_divmod, with_row_index
from ratecraft.operators.passes import sum_batches
from ratecraft.session import materialise
from ratecraft.sources import files

_WEIGHT_SCALE = 1000
_SEPARATOR = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_SENTINEL = b"\x00"
_WINDOW_BYTES = 2**21


@dataclass(frozen=True)
class Features:
    """Word n-grams of up to ``longest`` words, ASCII-lowercased, space-joined and hashed into buckets with CRC-32."""

    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.n_buckets <= 2**22:
            raise ValueError(
                f"Features need at least one word, and 1 to 2**22 buckets: {self}"
            )

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest little-endian dtype that can hold a bucket id."""
        return np.min_scalar_type(self.n_buckets - 1).newbyteorder("<")

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word and feature counts per text, and all bucket ids ordered by text. Texts must be non-null."""
        n_words = np.zeros(len(texts), np.int64)
        n_features = np.zeros(len(texts), np.int64)
        buckets = []
        words = pa.array([], pa.binary())
        text_indices = np.zeros(0, np.int64)
        for new_words, new_indices in _words_by_window(texts):
            # Carry over the previous window's last words, since n-grams can span windows.
            first = max(len(words) - self.longest + 1, 0)
            words = pa.concat_arrays([words[first:], new_words])
            text_indices = np.append(text_indices[first:], new_indices)
            rows, window_buckets = self._ending_from(
                len(words) - len(new_words), words, text_indices
            )
            n_words += np.bincount(new_indices, minlength=len(texts))
            n_features += np.bincount(rows, minlength=len(texts))
            buckets.append(window_buckets[np.argsort(rows, kind="stable")])
        return n_words, n_features, np.concatenate(buckets)

    def _ending_from(
        self, first: int, words: pa.Array, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket id of every n-gram that ends at or after word index ``first``."""
        ngrams = words
        rows = [text_indices[first:]]
        buckets = [self._buckets(words[first:])]
        for shift in range(1, min(self.longest, len(words))):
            ngrams = pc.binary_join_element_wise(ngrams[:-1], words[shift:], b" ")
            is_valid = (text_indices[:-shift] == text_indices[shift:]) & (
                np.arange(shift, len(words)) >= first
            )
            rows.append(text_indices[shift:][is_valid])
            buckets.append(self._buckets(ngrams.filter(is_valid)))
        return np.concatenate(rows), np.concatenate(buckets)

    def _buckets(self, ngrams: pa.Array) -> np.ndarray:
        encoded = ngrams.dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint32,
        )
        return (
            (checksums % self.n_buckets)
            .astype(self.bucket_type)
            .take(encoded.indices.to_numpy())
        )


@dataclass(frozen=True)
class ImportanceModel:
    """Feature counts per bucket for a target and a corpus, used to weight new documents.

    Counts are additive, so a corpus can be counted incrementally. Edge cases are handled as in ``importance_weights``.
    """

    features: Features
    target: np.ndarray
    corpus: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: Features = Features()
    ) -> "ImportanceModel":
        """Count the features in both DataFrames, scanning each once."""
        return cls(
            features,
            _count_text_features(target, features),
            _count_text_features(docs, features),
        )

    def including(self, docs: DataFrame) -> "ImportanceModel":
        """Return a new model with ``docs`` added to the corpus counts."""
        return replace(
            self, corpus=self.corpus + _count_text_features(docs, self.features)
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Compute the ``importance_weights`` columns for a batch or streaming DataFrame, without a shuffle."""
        return _compute_weights(
            _hash_features(select_keyed_texts(docs), self.features), self
        )

    def divergence(self, docs: DataFrame | None = None) -> float:
        """Return the Kullback-Leibler divergence of the target from ``docs`` (default: the corpus), in nats.

        The further a sample's divergence falls below that of the corpus, the more effective the resampling was.
        """
        counts = (
            self.corpus if docs is None else _count_text_features(docs, self.features)
        )
        target_probs, observed_probs = (
            (hist + 1) / (hist + 1).sum() for hist in (self.target, counts)
        )
        return float(target_probs @ np.log(target_probs / observed_probs))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        """Read a saved model."""
        payload = files.read_json(spark, path)
        return cls(
            Features(**payload["features"]),
            np.array(payload["target"]),
            np.array(payload["corpus"]),
        )


def importance_weights(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> DataFrame:
    """Return ``doc_id, version, n_words, n_features, weight`` for each input row. Only the target's ``text`` is read.

    The weight is a log-likelihood ratio in thousandths of a nat, and is higher for texts more similar to the target.
    Both distributions count all rows, including duplicates, and use add-one smoothing. A null or empty text has no
    features and weight 0, and an empty target gives a uniform distribution. Other columns are ignored, and empty input
    gives empty output. Long texts are processed in windows, so a task needs memory for a few copies of its longest
    text plus about 30 MiB per n-gram length.
    """
    hashed = materialise(_hash_features(select_keyed_texts(docs), features))
    return _compute_weights(
        hashed,
        ImportanceModel(
            features,
            _count_text_features(target, features),
            _bucket_counts(hashed, features),
        ),
    )


def bucket_log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Convert bucket counts to scaled log ratios, rounded down: the weight that one feature in each bucket adds."""
    target, corpus = target + 1.0, corpus + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array([math.floor(_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios])


def sample_by_weight(
    weighted: DataFrame, share: float = 0.1, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` and a 1-based ``rank`` (null if not sampled) to ``importance_weights`` output.

    Samples a fraction ``share`` of the rows with at least ``min_words`` words, rounded down. The noise is determined
    by the seed and the id, and a null id is hashed as an empty string. Ties are broken by ascending id, nulls last.
    Duplicate rows get the same score and consecutive ranks, so the cutoff may fall between them.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share to draw must lie between 0 and 1, not {share}")
    digest = sha2(concat(lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    score = col("weight") + floor(-_WEIGHT_SCALE * log(-log(uniform)))
    sort_keys = {
        "too_short": col("n_words") < min_words,
        "shortfall": -col("score"),
        "unnamed": col("doc_id").isNull(),
        **{name: col(name) for name in KEY_COLUMNS},
        # The source partition id acts as a salt, so heavily duplicated rows can spread across partitions.
        "origin": spark_partition_id(),
    }
    scored = materialise(weighted.withColumn("score", score).withColumns(sort_keys))
    sample_size, _ = fraction_divmod(
        lit(scored.where("not too_short").count()).cast("long"), share
    )
    rank = when(col("position") < sample_size, col("position") + 1)
    return with_row_index(scored, list(sort_keys)).select(
        *weighted.columns, "score", rank.alias("rank")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.1,
    features: Features = Features(),
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return the rows selected by ``sample_by_weight``, with all columns. A sampled document keeps all duplicates."""
    ranked = sample_by_weight(
        importance_weights(docs, target, features), share, min_words, seed
    )
    return join_decisions(
        docs, ranked.where("rank is not null").select(*KEY_COLUMNS).distinct(), "semi"
    ).select("row.*")


def _compute_weights(hashed: DataFrame, model: ImportanceModel) -> DataFrame:
    features = model.features
    log_ratios = bucket_log_ratios(model.target, model.corpus)

    @pandas_udf("long")
    def sum_log_ratios(buckets: pd.Series, n_features: pd.Series) -> pd.Series:
        prefix_sums = sizes_to_offsets(log_ratios.take(_unpacked(buckets, features)))
        return pd.Series(np.diff(prefix_sums[sizes_to_offsets(n_features.to_numpy())]))

    return hashed.select(
        *KEY_COLUMNS,
        "n_words",
        "n_features",
        sum_log_ratios("buckets", "n_features").alias("weight"),
    )


def _hash_features(texts: DataFrame, features: Features) -> DataFrame:
    """Replace the ``text`` column with ``n_words, n_features, buckets``."""
    configure_arrow_batch_size(texts.sparkSession)
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    ]
    schema = ", ".join(
        [*passthrough_fields, "n_words long, n_features long, buckets binary"]
    )
    return texts.mapInArrow(partial(_hash_batches, features), schema)


def _words_by_window(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Tokenize the concatenated texts in one pass, yielding each window's words and their text indices."""
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    joined = pc.ascii_lower(pc.binary_join(text_list, _SENTINEL).view(pa.string()))[
        0
    ].as_buffer()
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + len(_SENTINEL))
    for start, end in iter_byte_windows(joined, _SEPARATOR, _WINDOW_BYTES):
        tokens = pc.split_pattern_regex(
            pa.array([joined[start:end].to_pybytes()]), _SEPARATOR
        ).values
        # Every separator is one byte, so token offsets can be derived from token sizes.
        sizes = pc.binary_length(tokens).to_numpy()
        starts = start + sizes_to_offsets(sizes + 1)[:-1][sizes > 0]
        yield tokens.filter(sizes > 0), np.searchsorted(offsets, starts, "right") - 1


def _hash_batches(
    features: Features, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], 2**20)
    ):
        n_words, n_features, buckets = features.of(batch["text"])
        offsets = pa.py_buffer(
            (buckets.itemsize * sizes_to_offsets(n_features)).astype(np.int32)
        )
        packed = pa.Array.from_buffers(
            pa.binary(), len(batch), [None, offsets, pa.py_buffer(buckets)]
        )
        passthrough_columns = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        yield pa.record_batch(
            passthrough_columns
            | {"n_words": n_words, "n_features": n_features, "buckets": packed}
        )


def _unpacked(buckets: pd.Series, features: Features) -> np.ndarray:
    return np.frombuffer(b"".join(buckets), features.bucket_type)


def _count_text_features(docs: DataFrame, features: Features) -> np.ndarray:
    return _bucket_counts(
        _hash_features(docs.select(text_or_empty().alias("text")), features), features
    )


def _bucket_counts(hashed: DataFrame, features: Features) -> np.ndarray:
    def count_buckets(batch: pd.DataFrame) -> list[np.ndarray]:
        return [
            np.bincount(
                _unpacked(batch["buckets"], features), minlength=features.n_buckets
            )
        ]

    return sum(
        sum_batches(hashed.select("buckets"), count_buckets),
        np.zeros(features.n_buckets, np.int64),
    )
