"""From raw documents to training data, in five stages.

Abusive documents go first, so that nothing later is spent on them. Repeated
passages are cut out before near duplicates are sought, as shared passages make
different documents look alike. What overlaps with benchmarks is dropped, and
the rest is encoded.

Each stage takes the documents that the one before kept, and every result is
written and read again: a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.llm.decontamination import find_benchmark_text
from healthreg.llm.near_duplicates import group_near_duplicates
from healthreg.llm.repeated_lines import remove_repeated_lines
from healthreg.llm.segmentation import encode_documents
from healthreg.llm.toxicity import fit_on_corpus, score_toxicity
from healthreg.session import state_dir
from healthreg.sources.tables import read_table

READ_BY_STAGES = ("doc_id", "text")


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """The rows for which ``keep`` holds after ``judge`` has added its columns.
    The documents' other columns are renamed meanwhile, so that none is taken
    for one of the judge's."""
    names = {c: c if c in READ_BY_STAGES else f"document_column_{i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.withColumnsRenamed(names)).where(keep)
    return judged.select(*(F.col(name).alias(c) for c, name in names.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model fitted on ``labels`` calls toxic."""
    model = fit_on_corpus(docs, read_table(spark, sf_dir, "labels"))
    return _judged(docs, lambda d: score_toxicity(d, model), "predicted = 0")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold, and drop documents of which
    nothing is left."""
    cut = _judged(docs, remove_repeated_lines, "n_removed = 0 or trim(text) != ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _judged(docs, lambda d: find_benchmark_text(d, benchmark), "not contaminated")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as piece ids."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    folder = f"{state_dir(spark, 'corpus_pipeline', sf_dir)}/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
