"""Five-stage pipeline that turns raw documents into a sharded training mixture.

Each stage consumes the previous stage's full output. All but the last preserve the input schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tremorlake.llm import recipe
from tremorlake.llm.decontamination import drop_contaminated
from tremorlake.llm.language_id import fit_language_identifier, filter_by_language_score
from tremorlake.llm.mixing import mix_corpus
from tremorlake.llm.near_dedup import drop_near_duplicates
from tremorlake.llm.sharding import range_partition_shards, assign_shards
from tremorlake.llm.tables import BENCHMARK, DOCUMENTS
from tremorlake.sources.storage import load_or_compute, make_unique_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents and drop texts in no known language."""
    return filter_by_language_score(
        docs, fit_language_identifier(docs), recipe.MIN_LANGUAGE_SCORE
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, recipe.NEAR_DEDUP_SETTINGS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight."""
    return mix_corpus(
        docs,
        recipe.mixture_levels(),
        corpus_share=recipe.MIXTURE_SHARE,
        max_epochs=recipe.MAX_EPOCHS,
        seed=recipe.SEED,
        annotate=False,
    )


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a slot and shard, then range-partition to colocate each shard's rows."""
    return range_partition_shards(
        assign_shards(docs, recipe.NUM_SHARDS, seed=recipe.SEED)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents. Each stage reads the previous stage's Parquet output.

    Outputs are written to `work_dir`, which defaults to a new shared directory. Pass the directory
    of an interrupted run to resume from its first incomplete stage. Use a new directory if the
    documents or settings change.
    """
    work_dir = work_dir or make_unique_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
