"""Prepare a document collection for training, one stage after another.

Each stage takes (spark, docs, folder) and returns the documents that go on, with the
columns of ``documents``; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, jobs, language_id, mixing, near_duplicates, repeated_passages
from starmart.llm.tables import read, stored


#: A language must be likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the network tells; texts without letters or of no clear language go."""
    own = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    told = language_id.predict(docs.withColumnsRenamed(own), language_id.fit(docs))
    clear = told.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return clear.drop("lang_pred", "score").withColumnsRenamed({new: c for c, new in own.items()}).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def passages_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that another document has already."""
    return repeated_passages.drop_repeated_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; repeats are rows of their own."""
    return mixing.mixed(mixing.with_quality(docs, read(spark, folder, "labels"))).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, bpe.Vocabulary.load(jobs.vocabulary_file())).select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("passages_once", passages_once),
    ("mixed_sources", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder, each stored before the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
