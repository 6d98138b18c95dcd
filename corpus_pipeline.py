"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns documents; the last one returns tokens. ``run`` writes
what each stage returns, reads it again for the next and then deletes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import byte_bpe, language_id
from tickerlake.llm.line_dedup import drop_repeated_lines
from tickerlake.llm.mixing import mix_to_weights, white_space_tokens
from tickerlake.llm.odd_sketches import near_duplicates
from tickerlake.llm.queries import LANGUAGE_WEIGHTS, MIXED_SHARE, learned_languages, source_tree, table, vocabulary
from tickerlake.llm.storage import Workspace

#: A document whose best language has less of the probability is no text of any known language.
LEAST_LANGUAGE_SCORE = 0.5
#: Documents that share so much of their shingles, in per cent, are near duplicates.
LEAST_SHARED_PERCENT = 80


def identify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language from its text; what has none goes."""
    scored = language_id.identify_languages(docs, learned_languages(docs), "_lang", "_score")
    kept = scored.where((F.col("_lang") != language_id.UNDETERMINED) & (F.col("_score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.col("_lang")).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line of the corpus once; documents that only repeat others go."""
    left = drop_repeated_lines(docs).where((F.col("lines_removed") == 0) | (F.trim(F.translate("text", "\n", "")) != ""))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    gone = near_duplicates(docs, LEAST_SHARED_PERCENT).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents so that languages and sources reach their weights."""
    return mix_to_weights(docs, source_tree(), {"language": LANGUAGE_WEIGHTS}, tokens=white_space_tokens(F.col("text")),
                          share=MIXED_SHARE).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the character each token begins in."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken")))


STAGES = [
    ("identify languages", identify),
    ("drop repeated lines", drop_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix),
    ("encode tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    work = Workspace(spark, "corpus")
    docs = table(spark, folder, "documents")
    kept = None
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, folder), name.replace(" ", "-"))
        if kept is not None:
            work.drop(kept)
        kept = docs
    return docs
