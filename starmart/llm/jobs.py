"""One function of (spark, folder) for each operator, over the tables of a folder.

Tables are Parquet, named ``<table>.parquet``: documents, pages, conversations, embeddings and labels.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe, html_text, language_id, mixing, near_duplicates, repeated_passages, secret_scan, token_alignment, url_rules,
    vector_duplicates, vector_search,
)
from starmart.llm.tables import read, stored

#: Hosts and paths that crawled pages are filtered by, and what happens to them.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def vocabulary_file() -> str:
    """Path of the vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the network fitted on two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes; labelled quality weighs in."""
    docs = mixing.sizes(read(spark, folder, "documents"))
    mixed = mixing.mix_sources(mixing.with_quality(docs, read(spark, folder, "labels")), F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents repeat from others."""
    return repeated_passages.repeated_passages(read(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors of every fiftieth."""
    return vector_search.search(read(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every vector."""
    return vector_duplicates.near_duplicate_vectors(read(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return token_digests(read(spark, folder, "documents").select("doc_id", "text"))


def token_digests(docs: DataFrame) -> DataFrame:
    vocabulary = bpe.Vocabulary.load(vocabulary_file())
    encoded = bpe.decode(bpe.encode(docs.select("doc_id", "text"), vocabulary).drop("text"), vocabulary)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for every page's url."""
    values = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in URL_RULES)
    rules = spark.sql(f"select * from values {values} as rules(host, path, verdict)")
    return url_rules.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two published tokenizers line up in every document, with a digest of the groups."""
    path = os.environ["TOKENIZER_DIR"]
    tokenizers = token_alignment.Tokenizers.load(os.path.join(path, "byte_bpe_50k.json"), os.path.join(path, "piece_bpe_32k.model"))
    return alignment_digests(token_alignment.align_tokens(read(spark, folder, "documents"), tokenizers))


def alignment_digests(aligned: DataFrame) -> DataFrame:
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    digested = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return token_alignment.count_links(digested).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, counted by their known forms and listed as ``kind:begin:end``."""
    return secret_lists(secret_scan.find_secrets(read(spark, folder, "documents")))


def secret_lists(found: DataFrame) -> DataFrame:
    def listed(secrets: str):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))), ",")

    known = found.withColumn("known", F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM))
    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in secret_scan.KNOWN]
    return known.select("doc_id", *counts, F.sha2(listed("known"), 256).alias("base_sha256"), listed("secrets").alias("spans"))
