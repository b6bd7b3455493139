"""Queries that run each operator on the full ``documents`` table, returning digests instead of texts and tokens."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    split,
    struct,
    transform,
)

from ratecraft.llm.corpus import (
    KEY_COLUMNS,
    key_columns,
    read_benchmark,
    read_documents,
    read_labels,
    stored_size,
    text_or_empty,
    join_decisions,
)
from ratecraft.llm.divergence import audit_sources
from ratecraft.llm.exact_dedup import find_exact_duplicates
from ratecraft.llm.importance import Features, sample_by_weight, importance_weights
from ratecraft.llm.language_id import fit_language_model, identify_languages
from ratecraft.llm.line_dedup import build_keep_bitmaps, apply_keep_bitmap
from ratecraft.llm.minhash import SimilarityConfig
from ratecraft.llm.mixing import repetition_rates, replicate
from ratecraft.llm.near_dedup import find_near_duplicates
from ratecraft.llm.packing import assign_sequences, split_into_pieces
from ratecraft.llm.secret_scan import PATTERNS, scan_secrets
from ratecraft.llm.sharding import assign_shards
from ratecraft.llm.substring_dedup import passage_report
from ratecraft.llm.toxicity import fit_toxicity, score_toxicity
from ratecraft.session import materialise


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's retained duplicate (the one with the largest id) and the number of copies of its text."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("version")


def source_mixture(
    spark: SparkSession, data_dir: str, temperature: float = 2.0
) -> DataFrame:
    """Return one shuffled epoch. By default, a source's byte share is proportional to the square root of its size."""
    docs = read_documents(spark, data_dir)
    copies = replicate(docs, repetition_rates(docs, temperature=temperature))
    return copies.select(
        "row.*", "copy", "n_copies", "target_weight", "rate", "shuffle_key"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext findings, plus all spans, including encoded ones."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    def filter_plaintext(*kinds: str) -> Column:
        return F.filter(
            "findings", lambda x: x["kind"].isin(*kinds) & (size(x["encodings"]) == 0)
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_plaintext(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_plaintext(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents; return each document's line counts and a digest of the rest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    text = text_or_empty("row.text")
    return join_decisions(docs, build_keep_bitmaps(docs)).select(
        "doc_id",
        size(split(text, "\n")).cast("long").alias("n_lines"),
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        sha2(apply_keep_bitmap(text, col("keep_runs")), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    ).drop("version")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans that duplicate an earlier passage of roughly 50+ words, and the remaining text."""
    return passage_report(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for 20% of the ids are held out to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in a 1,024-token sequence. Only a checksum of its token ids is shuffled."""
    pieces = split_into_pieces(docs).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_sequences(pieces)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(read_documents(spark, data_dir))


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Split documents in id order into shards of near-equal byte size, and return each document's shard and slot."""
    metric_columns = stored_size().alias("size"), crc32(text_or_empty()).alias(
        "text_crc32"
    )
    doc_sizes = materialise(
        read_documents(spark, data_dir).select(*key_columns(), *metric_columns)
    )
    return assign_shards(doc_sizes, n_shards, col("size"), struct(*KEY_COLUMNS)).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its ten most overrepresented terms, by language."""
    return audit_sources(read_documents(spark, data_dir))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against ``benchmark``, and its rank if in the 10% sample."""
    weighted = importance_weights(
        read_documents(spark, data_dir),
        read_benchmark(spark, data_dir),
        Features(longest=1),
    )
    return sample_by_weight(weighted).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language, cosine similarity and final label ('und' if the match is too weak).

    25% of the ids are held out from training to measure accuracy.
    """
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        col("cosine").alias("score"),
        col("language").alias("lang_verdict"),
    )
