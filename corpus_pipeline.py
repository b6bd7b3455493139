"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage is written as Parquet and read back as the next stage's input, so losing an executor recomputes only part of
one stage and every intermediate corpus can be inspected. All stages except the last preserve their input columns.
Edge cases are handled as described in ``ratecraft.llm``, and an empty table passes through all stages.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col

from ratecraft.llm.corpus import read_documents, read_labels
from ratecraft.llm.line_dedup import drop_duplicate_lines
from ratecraft.llm.mixing import mix_sources
from ratecraft.llm.near_dedup import drop_near_duplicates
from ratecraft.llm.packing import pack_documents
from ratecraft.llm.toxicity import drop_toxic, fit_toxicity
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the corpus and its labels, and drop flagged documents. Null texts score as empty."""
    return drop_toxic(docs, fit_toxicity(docs, read_labels(spark, sf_dir)))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping every row and recomputing ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", char_length("text").cast("long")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words never match.

    Uses the default similarity threshold of 0.8 on five-word shingles. With three or more copies, line deduplication
    has already removed the shared lines from all but one, so the others' unique lines remain as short documents.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size.

    A null source is treated as its own source. Null or blank texts, such as duplicates emptied by line deduplication,
    are dropped because they contain nothing to train on.
    """
    return mix_sources(docs.filter(col("text").rlike(r"\S")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including the copies made by mixing, into sequences of 1,024 tokens. The output includes ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each under ``out_dir`` or a new folder in ``spark.checkpoint.dir``.

    A stopped run resumes after its last finished stage, if it is started again on the same day and unchanged inputs.
    Any other run into the same folder adds new writes. ``read_output`` reads a stage's newest one.
    """
    job = Run.start(
        spark,
        "corpus_pipeline",
        out_dir,
        inputs=fingerprint_inputs(spark, sf_dir, "documents", "labels"),
    )
    docs = read_documents(spark, sf_dir)
    stage_output = {}
    for name, stage in STAGES:
        write = partial(_write_stage, job, name, partial(stage, spark, docs, sf_dir))
        stage_output = replace(job, folder=job.path(name)).stage(
            name, write, given=stage_output
        )
        docs = spark.read.parquet(stage_output["folder"])
    return docs


def _write_stage(job: Run, name: str, stage: Callable[[], DataFrame]) -> dict[str, str]:
    return {"folder": job.export(name, stage().write.format("parquet"))}
