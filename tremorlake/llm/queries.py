"""Queries that run each operator on the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tremorlake.llm import recipe
from tremorlake.llm.decontamination import find_benchmark_items
from tremorlake.llm.language_id import fit_language_identifier, identify_languages
from tremorlake.llm.language_model import fit_language_model, score_documents
from tremorlake.llm.mixing import mix_corpus
from tremorlake.llm.near_dedup import near_duplicate_groups
from tremorlake.llm.sharding import range_partition_shards, assign_shards
from tremorlake.llm.substring_dedup import remove_repeated_spans
from tremorlake.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tremorlake.llm.top_k import quantize, top_k_search
from tremorlake.llm.toxicity import fit_toxicity_model, score_toxicity
from tremorlake.llm.url_filter import apply_url_rules


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document's id hashes to the one fold held out from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the corpus."""
    docs_df = DOCUMENTS.read(spark, data_dir)
    is_held_out = _is_held_out(5)
    model = fit_language_model(docs_df.filter(~is_held_out))
    return score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL.

    The longest matching site rule takes precedence and is reported in `rule`. If none matches, the
    page is blocked if it matches a spam glob and allowed otherwise.
    """
    verdicts_df = apply_url_rules(
        PAGES.read(spark, data_dir).select("page_id", "url"), recipe.URL_RULES
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs_df = DOCUMENTS.read(spark, data_dir)
    is_held_out = _is_held_out(3)
    model = fit_language_identifier(docs_df.filter(~is_held_out))
    predictions_df = identify_languages(docs_df.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs_df = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    is_held_out = _is_held_out(3)
    model = fit_toxicity_model(
        docs_df.filter(~is_held_out), LABELS.read(spark, data_dir).filter(~is_held_out)
    )
    predicted = (
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored_df = score_toxicity(docs_df, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "log_ratio"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans and hash the remaining text."""
    deduped_df = remove_repeated_spans(
        DOCUMENTS.read(spark, data_dir), recipe.MIN_DUPLICATE_WORDS
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    mixed_df = mix_corpus(
        DOCUMENTS.read(spark, data_dir),
        recipe.mixture_levels(),
        corpus_share=recipe.MIXTURE_SHARE,
        max_epochs=recipe.MAX_EPOCHS,
        seed=recipe.SEED,
    )
    domain = recipe.source_domain().alias("domain")
    return mixed_df.select("doc_id", domain, "lang", "source", "epoch", "n_tokens")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching windows."""
    docs_df = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return find_benchmark_items(docs_df, BENCHMARK.read(spark, data_dir)).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        "matches",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantized to 1/64 steps."""
    vector = quantize(col("embedding"), recipe.EMBEDDING_SCALE).alias("vector")
    vectors_df = EMBEDDINGS.read(spark, data_dir).select("vec_id", vector)
    queries_df = vectors_df.filter(col("vec_id") % recipe.QUERY_ID_STEP == 0)
    return top_k_search(queries_df, vectors_df, recipe.NUM_NEIGHBOURS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), recipe.NEAR_DEDUP_SETTINGS
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and shard, ordering rows so that each shard is contiguous."""
    docs_df = DOCUMENTS.read(spark, data_dir)
    return range_partition_shards(
        assign_shards(docs_df, recipe.NUM_SHARDS, seed=recipe.SEED)
    )
