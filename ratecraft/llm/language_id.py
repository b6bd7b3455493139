"""Language identification with a nearest-centroid classifier that has several centroids per language.

Texts are normalised TF-IDF vectors of character n-grams. Each language is clustered so that its scripts and registers
get separate centroids, and a text is assigned the language of the centroid with the highest cosine similarity. A text
is rejected as undetermined if it is far from that centroid compared with the language's own texts of similar length.

Fitting scans the labelled texts three times and shuffles only a bounded sample. Inference needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    pandas_udf,
)

from ratecraft.functions.columns import map_levels, explode_alternatives
from ratecraft.functions.draws import DEFAULT_SEED, uniform
from ratecraft.llm.character_grams import Grams, Vectors
from ratecraft.llm.corpus import configure_arrow_batch_size, text_or_empty
from ratecraft.llm.words import sizes_to_offsets, iter_chunk_slices
from ratecraft.operators.passes import sum_partials, sum_batches
from ratecraft.session import create_local_df

UNDETERMINED = "und"
# The centroids are shipped to every task, so their size is checked before fitting.
MAX_MODEL_BYTES = 2**28

_CHUNK_BYTES = 2**17
_MAX_ITERATIONS = 25
# A cluster of mislabelled texts also matches texts of their true language. A centroid is pruned if its precision is
# more than this far below that of its language's largest cluster.
_PRECISION_SHORTFALL = 0.2
# Histogram resolution for the median cosines, and the number of length buckets (one per doubling of the letter count).
_COSINE_STEPS, _LENGTH_CLASSES = 128, 32
# A saved model stores the IDF weights in row 0, followed by one row per centroid.
_MODEL_SCHEMA = "number int, longest int, bits int, lang string, weights array<float>, usual_cosines array<double>"


@dataclass(frozen=True)
class ClusteringConfig:
    """Each language gets up to ``n_centroids``, fitted on a hash-based sample of about ``max_texts`` distinct texts.

    Only clustering uses the sample. Document frequencies, centroid precisions and rejection thresholds are computed
    from all labelled rows.
    """

    n_centroids: int = 4
    max_texts: int = 1_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Column k of ``centroids`` belongs to ``languages[owners[k]]``.

    ``rarities`` holds the IDF weights. ``usual_cosines`` holds the median cosine similarity between texts and their
    nearest centroid, per language and length bucket.
    """

    grams: Grams
    rarities: np.ndarray
    languages: tuple[str, ...]
    owners: np.ndarray
    centroids: np.ndarray
    usual_cosines: np.ndarray

    def identify(self, text: Column, tolerance: float = 0.35) -> Column:
        """Return a ``language, nearest, cosine`` struct for the whole text; see ``identify_languages``."""

        @pandas_udf("language string, nearest string, cosine double")
        def identify_texts(texts: pd.Series) -> pd.DataFrame:
            return pd.concat(
                self._judge(counts, tolerance)
                for counts in _count_ngrams(self.grams, texts)
            )

        return identify_texts(_to_valid_utf8(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table. The path must not already exist."""
        rows = [(0, *astuple(self.grams), None, self.rarities, None)]
        for number, (lang_idx, centroid) in enumerate(
            zip(self.owners, self.centroids.T), start=1
        ):
            rows.append(
                (
                    number,
                    *astuple(self.grams),
                    self.languages[lang_idx],
                    centroid,
                    self.usual_cosines[lang_idx],
                )
            )
        create_local_df(spark, rows, _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Read a saved model. Its predictions are identical to those of the original."""
        table = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().sort_by("number")
        )
        grams = Grams(table["longest"][0].as_py(), table["bits"][0].as_py())
        weights = (
            table["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, grams.n_buckets)
        )
        median_cosines = (
            table["usual_cosines"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _LENGTH_CLASSES)
        )
        names = np.array(table["lang"].to_pylist()[1:], object)
        languages, first_rows, centroid_labels = np.unique(
            names, return_index=True, return_inverse=True
        )
        return cls(
            grams,
            weights[0],
            tuple(languages),
            centroid_labels,
            weights[1:].T.copy(),
            median_cosines[first_rows],
        )

    def _judge(self, counts: Vectors, tolerance: float) -> pd.DataFrame:
        names = np.array([*self.languages, UNDETERMINED], object)
        nearest = np.full(len(counts.n_letters), -1)
        cosine = 0.0
        accepted = False
        if len(self.owners):
            cosines = counts.weighted(self.rarities).times(self.centroids)
            nearest = np.where(
                counts.n_letters > 0, self.owners[cosines.argmax(axis=1)], -1
            )
            cosine = np.minimum(cosines.max(axis=1), 1).astype(float)
            accepted = (
                cosine
                >= (1 - tolerance) * self.usual_cosines[nearest, _length_bucket(counts)]
            )
        predictions = {
            "language": names[np.where(accepted, nearest, -1)],
            "nearest": names[nearest],
            "cosine": cosine,
        }
        return pd.DataFrame(predictions)


def fit_language_model(
    docs: DataFrame,
    grams: Grams = Grams(),
    clustering: ClusteringConfig = ClusteringConfig(),
) -> LanguageModel:
    """Fit a model on the rows that have both ``text`` and ``lang``. No other column is read.

    Texts without letters are ignored. Duplicate rows all count, except in the clustering sample, which is
    deduplicated. A model fitted on empty input classifies every text as undetermined.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        col("lang").cast("string").alias("lang"),
        _to_valid_utf8(text_or_empty()).alias("text"),
    )
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    rates = _sampling_rates(labelled, grams, clustering)
    languages = tuple(rates)
    idf = _compute_idf(labelled, grams)
    sample = labelled.where(_sampling_draw() <= map_levels("lang", rates)).distinct()
    centroid_labels, centroids = _fit_centroids(
        sample, languages, grams, idf, clustering.n_centroids
    )
    if not len(centroid_labels):
        return LanguageModel(
            grams, idf, (), centroid_labels, centroids, np.zeros((0, _LENGTH_CLASSES))
        )

    match_counts, histogram = sum_batches(
        labelled,
        partial(_evaluate_centroids, grams, idf, languages, centroid_labels, centroids),
    )
    precisions = match_counts[:, 1] / np.maximum(match_counts.sum(axis=1), 1)
    keep_mask = (
        precisions
        >= precisions[np.searchsorted(centroid_labels, centroid_labels)]
        - _PRECISION_SHORTFALL
    )
    return LanguageModel(
        grams,
        idf,
        languages,
        centroid_labels[keep_mask],
        centroids[:, keep_mask].copy(),
        _median_cosines(histogram),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.35
) -> DataFrame:
    """Return ``doc_id``, the ``nearest`` language, its ``cosine`` and the predicted ``language`` for each input row.

    The prediction is the nearest language, or 'und' if the cosine similarity is below ``1 - tolerance`` times the
    median for that language and text length. A text that is null or has no letters gets 'und' in both columns and
    cosine 0. Ties go to the first language in code point order.

    Rows are classified independently, regardless of id. Other columns are ignored, and empty input gives empty output.
    Streaming DataFrames are supported. Long texts are processed in windows, so a task needs memory for a few copies of
    its longest text plus about 20 MiB.
    """
    return docs.select(
        "doc_id", model.identify(text_or_empty(), tolerance).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str],
    tolerance: float = 0.35,
) -> DataFrame:
    """Return the rows whose predicted language is in ``languages``, with all columns."""
    return docs.where(
        model.identify(text_or_empty(), tolerance)["language"].isin(list(languages))
    )


def accuracy_by_language(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.35
) -> DataFrame:
    """Evaluate predictions against the ``lang`` of held-out rows, for tuning ``tolerance``.

    Each labelled or predicted language gets ``n_texts`` (support), ``n_right`` and ``n_rejected`` (out of those texts),
    ``n_verdicts`` (predictions), ``precision`` and ``recall``. A ratio with a zero denominator is null. Unlabelled rows
    are excluded, duplicate rows all count, and a text without letters counts as rejected.
    """
    labelled = docs.select(col("lang").cast("string").alias("label"), "text").dropna(
        subset="label"
    )
    predictions = labelled.select(
        "label", model.identify(text_or_empty(), tolerance)["language"].alias("verdict")
    )
    unpivoted = explode_alternatives(
        {"lang": col(name), "is_label": name == "label"}
        for name in ("label", "verdict")
    )
    conditions = {
        "n_texts": "is_label",
        "n_right": "is_label and label = verdict",
        "n_rejected": f"is_label and verdict = '{UNDETERMINED}'",
        "n_verdicts": "not is_label",
    }
    pair_counts = predictions.groupBy("label", "verdict").count().select("*", unpivoted)
    totals = pair_counts.groupBy("lang").agg(
        *(
            expr(f"sum(if({cond}, count, 0)) {name}")
            for name, cond in conditions.items()
        )
    )
    return totals.selectExpr(
        "*",
        "try_divide(n_right, n_verdicts) precision",
        "try_divide(n_right, n_texts) recall",
    )


def spherical_kmeans(vectors: Vectors, n_buckets: int, n_clusters: int) -> np.ndarray:
    """Cluster unit vectors and return one unit centroid per row, largest cluster first (Dhillon and Modha, 2001).

    Seeds are sampled in proportion to their distance from earlier seeds, so identical vectors give a single centroid.
    """

    def compute_centroids(clusters: np.ndarray) -> np.ndarray:
        value_clusters = np.repeat(clusters, np.diff(vectors.bounds))
        is_assigned = value_clusters >= 0
        size = (clusters.max() + 1) * n_buckets
        sums = np.bincount(
            (value_clusters * n_buckets + vectors.buckets)[is_assigned],
            vectors.values[is_assigned],
            size,
        )
        sums = sums.reshape(-1, n_buckets)
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T.astype(
            np.float32, order="C"
        )

    rng = np.random.default_rng(DEFAULT_SEED)
    clusters, distances = np.full(len(vectors.n_letters), -1), np.ones(
        len(vectors.n_letters)
    )
    while clusters.max() + 1 < n_clusters and distances.any():
        clusters[rng.choice(len(clusters), p=distances / distances.sum())] = (
            clusters.max() + 1
        )
        distances = np.maximum(
            0.999
            - vectors.times(compute_centroids(clusters)).max(axis=1).astype(float),
            0,
        )
    for _ in range(_MAX_ITERATIONS):
        previous, clusters = (
            clusters,
            np.unique(
                vectors.times(compute_centroids(clusters)).argmax(axis=1),
                return_inverse=True,
            )[1],
        )
        if np.array_equal(previous, clusters):
            break
    return compute_centroids(clusters).T[
        np.argsort(-np.bincount(clusters), kind="stable")
    ]


def _to_valid_utf8(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _sampling_draw() -> Column:
    return uniform("text", "centroids")


def _count_ngrams(grams: Grams, texts: pd.Series) -> Iterator[Vectors]:
    return (
        grams.count(texts.iloc[rows].tolist())
        for rows in iter_chunk_slices(pa.array(texts, pa.string()), _CHUNK_BYTES)
    )


def _length_bucket(vectors: Vectors) -> np.ndarray:
    return np.frexp(vectors.n_letters)[1]


def _sampling_rates(
    labelled: DataFrame, grams: Grams, clustering: ClusteringConfig
) -> dict[str, float]:
    """Return the sampling rate for clustering each language, sorted by language. Each selects at least one text."""
    max_languages = MAX_MODEL_BYTES // (4 * grams.n_buckets * clustering.n_centroids)
    rate = greatest(clustering.max_texts / approx_count_distinct("draw"), F.min("draw"))
    rates = (
        labelled.select("lang", _sampling_draw().alias("draw"))
        .groupBy("lang")
        .agg(rate)
        .limit(max_languages + 1)
        .collect()
    )
    if len(rates) > max_languages:
        raise ValueError(
            f"A model with {grams} and {clustering} has room for only {max_languages} languages"
        )
    return dict(sorted(rates))


def _compute_idf(labelled: DataFrame, grams: Grams) -> np.ndarray:
    """Compute smoothed inverse document frequencies."""

    def count_doc_freqs(batch: pd.DataFrame) -> list[np.ndarray]:
        doc_freqs = (
            np.bincount(chunk.buckets, minlength=grams.n_buckets)
            for chunk in _count_ngrams(grams, batch["text"])
        )
        return [sum(doc_freqs), np.array(len(batch))]

    doc_freqs, n_texts = sum_batches(labelled.select("text"), count_doc_freqs) or (
        np.zeros(grams.n_buckets),
        0,
    )
    return (1 + np.log((1 + n_texts) / (1 + doc_freqs))).astype(np.float32)


def _fit_centroids(
    sample: DataFrame,
    languages: Sequence[str],
    grams: Grams,
    rarities: np.ndarray,
    n_centroids: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each centroid's language index and the centroid matrix.

    Each language is clustered in a single task, which receives vectors because raw texts are unbounded in size.
    """

    def vectorise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [
                vector
                for chunk in _count_ngrams(grams, batch["text"])
                for vector in chunk.weighted(rarities).each()
            ]
            buckets, values = map(list, zip(*vectors))
            yield batch.drop(columns="text").assign(
                buckets=pd.Series(buckets), weights=pd.Series(values)
            )

    def cluster_language(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("draw")
        sizes = group["buckets"].map(len).to_numpy()
        flattened = (
            np.concatenate(group[name].tolist()) for name in ("buckets", "weights")
        )
        centroids = spherical_kmeans(
            Vectors(*flattened, sizes_to_offsets(sizes), sizes),
            grams.n_buckets,
            n_centroids,
        )
        return pd.DataFrame(
            {"lang": group["lang"].iloc[:1], "centroids": [centroids.tobytes()]}
        )

    schema = "lang string, draw double, buckets array<int>, weights array<float>"
    vectors = sample.withColumn("draw", _sampling_draw()).mapInPandas(vectorise, schema)
    rows = sorted(
        vectors.groupBy("lang")
        .applyInPandas(cluster_language, "lang string, centroids binary")
        .collect()
    )
    centroid_labels = [
        languages.index(lang)
        for lang, packed in rows
        for _ in range(len(packed) // (4 * grams.n_buckets))
    ]
    centroids = np.frombuffer(
        b"".join(packed for _, packed in rows), np.float32
    ).reshape(-1, grams.n_buckets)
    return np.array(centroid_labels, int), centroids.T.copy()


def _evaluate_centroids(
    grams: Grams,
    rarities: np.ndarray,
    languages: Sequence[str],
    owners: np.ndarray,
    centroids: np.ndarray,
    batch: pd.DataFrame,
) -> list[np.ndarray]:
    """Return incorrect and correct match counts per centroid, and a cosine histogram of the correct matches."""
    labels = pd.Index(languages).get_indexer(batch["lang"])
    partials = []
    histogram = np.zeros((len(languages), _LENGTH_CLASSES, _COSINE_STEPS + 1), np.int64)
    for counts in _count_ngrams(grams, batch["text"]):
        chunk_labels, labels = np.split(labels, [len(counts.n_letters)])
        cosines = counts.weighted(rarities).times(centroids)
        nearest = cosines.argmax(axis=1)
        cosine_bins = (cosines.max(axis=1) * _COSINE_STEPS).astype(int)
        is_correct = owners[nearest] == chunk_labels
        np.add.at(
            histogram, (chunk_labels, _length_bucket(counts), cosine_bins), is_correct
        )
        partials.append(
            [
                np.bincount(
                    2 * nearest + is_correct, minlength=2 * len(owners)
                ).reshape(-1, 2)
            ]
        )
    return [*sum_partials(partials), histogram]


def _median_cosines(histogram: np.ndarray) -> np.ndarray:
    """Return median cosines per language and length bucket. Empty buckets are interpolated, with 0 at length zero."""
    cumulative = histogram.cumsum(axis=2)
    medians = (2 * cumulative < cumulative[:, :, -1:]).sum(axis=2) / _COSINE_STEPS
    lengths = np.arange(_LENGTH_CLASSES)
    is_known = (cumulative[:, :, -1] > 0) | (lengths == 0)
    return np.array(
        [
            np.interp(lengths, lengths[mask], values[mask])
            for values, mask in zip(medians, is_known)
        ]
    )
