"""The operators applied to whole tables, as functions of a session and a folder of Parquet tables.

Tables: documents (doc_id, text, lang, source), labels (doc_id, quality, toxic), pages
(page_id, url, html) and embeddings (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import byte_bpe, host_reputation, language_id, warc
from tickerlake.llm.fill_in_middle import fill_in_middle, restored_text
from tickerlake.llm.kmeans_tree import nearest_neighbours
from tickerlake.llm.licence_scan import scan_licences
from tickerlake.llm.line_dedup import drop_repeated_lines
from tickerlake.llm.mixing import mix_to_weights, white_space_tokens
from tickerlake.llm.nn_descent import near_vectors
from tickerlake.llm.odd_sketches import near_duplicates
from tickerlake.llm.site_style_tree import extract_main_text
from tickerlake.llm.source_divergence import source_divergence
from tickerlake.llm.storage import Workspace

#: Wanted parts of the languages in a training mix; each other or unknown language has the last one.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2, None: 0.02}
MIXED_SHARE = 0.8
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_tree() -> dict[str, Column]:
    """Domain, language and source of a document; the domain is the name of its source without the number."""
    return {"domain": F.regexp_extract("source", r"^\D*", 0), "language": F.col("lang"), "source": F.col("source")}


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more."""
    return near_vectors(table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives without repeated payloads, and read back."""
    work = Workspace(spark, "archives")
    archive = f"{work.root}/warc"
    warc.write_archives(table(spark, folder, "pages"), archive)
    return warc.resolve_revisits(work.keep(warc.digest_payloads(warc.read_archives(spark, archive)), "records"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for a mix of languages and sources."""
    docs = table(spark, folder, "documents")
    return mix_to_weights(docs, source_tree(), {"language": LANGUAGE_WEIGHTS}, tokens=white_space_tokens(F.col("text")),
                          share=MIXED_SHARE).select("doc_id", "lang", "source", "times")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each line of the corpus kept once."""
    return drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url allowed or blocked, by rules or by its host's reputation.

    A page is labelled if the number that ends its path is that of a labelled document.
    """
    pages = table(spark, folder, "pages")
    number = F.regexp_extract(host_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    labels = table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    outcomes = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    return host_reputation.judge_urls(pages, outcomes.join(labels, "doc_id"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, predicted from its text; one document in four is kept from learning."""
    docs = table(spark, folder, "documents")
    kept = language_id.held_out(F.col("doc_id"))
    model = learned_languages(docs.where(~kept))
    return language_id.identify_languages(docs.select("doc_id", "text", kept.alias("held_out")), model).drop("text")


def learned_languages(docs: DataFrame) -> language_id.LanguageModel:
    tokens = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    return language_id.learn_languages(docs, language_id.vocabulary_pieces(tokens))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return byte_bpe.token_digests(table(spark, folder, "documents"), byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing 85 % of their word shingles."""
    return near_duplicates(table(spark, folder, "documents"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, as digests of the new text and of the one restored from it."""
    output = F.col("output")
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored_text(output, F.col("form")), 256).alias("restored_sha256"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every source of a language compared with the others, and the terms it uses most beyond the language's habit."""
    return source_divergence(table(spark, folder, "documents"))


def named_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, where its notices stand, and how much they restrict reuse."""
    return scan_licences(table(spark, folder, "documents"))
