"""A training corpus from raw documents: select, deduplicate, decontaminate, sanitise, tokenise.

Each stage is a function of (spark, docs, base) that returns a DataFrame; all
but the last keep the columns of ``documents``. ``run`` writes every stage's
rows as Parquet and starts the next one from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.bpe import encode_texts, rank_path
from vellum.llm.decontamination import drop_contaminated
from vellum.llm.resampling import resampled
from vellum.llm.sanitisation import sanitised
from vellum.llm.simhash import drop_near_duplicates
from vellum.llm.tables import stored, table


def select_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that importance resampling draws toward the labelled good ones."""
    return resampled(docs, table(spark, base, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents without passages of the benchmark."""
    return drop_contaminated(docs, table(spark, base, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with personal data replaced and ``n_chars`` counted anew."""
    clean = sanitised(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """(doc_id, tokens): the token ids of every document."""
    return encode_texts(docs, rank_path())


STAGES = [
    ("select quality", select_quality),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("hide personal data", hide_personal_data),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The tokens of the documents in ``base`` that pass every stage."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
