"""Turn raw documents into packed training sequences, stage by stage.

``run(spark, folder)`` reads the folder's ``documents`` table and applies the
``STAGES`` in order.  Every stage takes the documents that its predecessor
kept, and its result is stored in the cluster's shared folder before the next
one starts, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.byte_bpe import rank_file
from gustline.llm.curve_packing import pack_documents
from gustline.llm.language_id import fit_languages, predict_languages
from gustline.llm.paragraph_dedup import repeated_paragraphs, without_paragraphs
from gustline.llm.quality_rules import fit_rules, judge_quality
from gustline.llm.scratch import stored
from gustline.llm.shingle_join import jaccard_components, one_per_component
from gustline.sources.tables import read_table

#: Least share of a document's words in its main language.
LEAST_SHARE = 0.4


def wrapped(docs: DataFrame) -> DataFrame:
    """The texts, and all columns as one, so that a model's columns clash with none."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("document"))


def unwrapped(kept: DataFrame, columns: list[str]) -> DataFrame:
    return kept.select(*(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language.  If no
    document names a language, nothing can be learned and all stay."""
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = predict_languages(wrapped(docs), model)
    return unwrapped(found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SHARE)), docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a learned one."""
    rules = fit_rules(docs, read_table(spark, sf_dir, "labels"))
    return unwrapped(judge_quality(wrapped(docs), rules).where("kept"), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates."""
    return one_per_component(docs, jaccard_components(docs)).select(docs.columns)


def cut_repeated_paragraphs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove paragraphs that an earlier document has; every document stays."""
    rest = without_paragraphs(docs, repeated_paragraphs(docs))
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the token ids of all documents into training sequences."""
    return pack_documents(docs, rank_file(None, "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("paragraphs", cut_repeated_paragraphs),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences of the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
