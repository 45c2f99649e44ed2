"""Corpus jobs over stored tables: functions of a session and a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import (byte_bpe, curve_packing, language_id, paragraph_dedup, quality_rules, sharding, shingle_join,
                          source_mix, token_alignment, toxicity, url_filter, vector_dedup, vector_whitening)
from gustline.sources.tables import read_table

SHARDS = 8


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by five-word shingles."""
    return shingle_join.jaccard_components(read_table(spark, sf_dir, "documents"))


def vector_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_dedup.vector_components(read_table(spark, sf_dir, "embeddings"))


def repeated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paragraphs that repeat an earlier one in all documents."""
    return paragraph_dedup.repeated_paragraphs(read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; shard sizes are near equal in bytes."""
    shards = sharding.shard_documents(read_table(spark, sf_dir, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = curve_packing.pack_documents(read_table(spark, sf_dir, "documents"),
                                          byte_bpe.rank_file(tokenizers, "byte_bpe_50k.tiktoken"),
                                          special={"<|endoftext|>": 50256})
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = byte_bpe.rank_file(tokenizers, "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    both = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks).drop("text"), ranks)
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _training(df: DataFrame) -> DataFrame:
    """Rows that models may learn from; a fifth of the ids is held out."""
    return df.where(~_held_out())


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = language_id.fit_languages(_training(docs))
    found = language_id.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judge_quality(docs, rules).select(
        "doc_id", *quality_rules.COUNTS[:5], "base_failed", "kept", "rule")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the documents not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(_training(docs), _training(read_table(spark, sf_dir, "labels")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "patterns")


#: Addresses that are blocked or allowed whatever their words say.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    mix = source_mix.mix_sources(read_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    aligned = token_alignment.aligned_corpus(read_table(spark, sf_dir, "documents"),
                                             byte_bpe.rank_file(tokenizers, "byte_bpe_50k.tiktoken"),
                                             byte_bpe.rank_file(tokenizers, "piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the whitening components of all embeddings, a row per component."""
    vectors = read_table(spark, sf_dir, "embeddings")
    model = vector_whitening.fit_whitening(vectors)
    rows = vector_whitening.whiten_vectors(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*(F.lit(float(v / model.variance)) for v in model.values)) if model else F.array().cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                       "deviation", "whitened", F.get(shares, "at").alias("explained"),
                       F.lit(model.identity_error if model else 0.0).alias("identity_error"))
