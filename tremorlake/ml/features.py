"""Feature preparation and deterministic train/test splits for the magnitude model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, shiftrightunsigned, when, xxhash64

from tremorlake.plans.earthquakes import (
    get_current_earthquakes,
    get_valid_earthquakes,
    fill_defaults,
)
from tremorlake.sources.inputs import QUAKE_REPORTS

# Features used to predict `mag`, and the defaults used to impute missing values.
FEATURES = (
    "depth_km",
    "gap",
    "rms",
    "nst",
    "sig",
    "latitude",
    "longitude",
    "tsunami_flag",
)
FEATURE_DEFAULTS = {"gap": 180.0, "rms": 0.5, "nst": 5, "sig": 0, "tsunami_flag": 0}
SEED = 42
TEST_FRACTION = 0.2


def prepare_features(earthquakes_df: DataFrame) -> DataFrame:
    """Impute the missing features of valid earthquakes with their defaults."""
    return fill_defaults(earthquakes_df, FEATURE_DEFAULTS)


def load_archived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a feature row for every valid archived report, including duplicates."""
    return prepare_features(get_valid_earthquakes(QUAKE_REPORTS.read(spark, data_dir)))


def load_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one feature row per archived event, so duplicates can't leak into the test set."""
    return prepare_features(
        get_current_earthquakes(QUAKE_REPORTS.read(spark, data_dir))
    )


def hash_to_uniform(*key_columns: str, seed: int = SEED) -> Column:
    """Hash the seed and key columns to a deterministic, uniform value in [0, 1).

    `rand` and `randomSplit` depend on partitioning and row order, so a recomputed task could move
    a row from the training set to the test set. Hashing avoids this.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / 2**53


def assign_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `side` column ('train' or 'test'), keeping all reports of an event in one split."""
    event_hash = hash_to_uniform("event_id", seed=seed)
    report_hash = hash_to_uniform("report_id", seed=seed)
    split_hash = when(isnull("event_id"), report_hash).otherwise(event_hash)
    return df.withColumn(
        "side", when(split_hash < test_fraction, "test").otherwise("train")
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and sample standard deviation 1. Constant columns become 0."""
    stats = df.selectExpr(
        *(
            f"struct(avg({name}), stddev_samp({name}), min({name}) < max({name})) AS {name}"
            for name in columns
        )
    ).first()
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(columns, stats)
        }
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the magnitude model's label and features, imputing missing values with defaults.

    Returns one row per valid report. Only nulls are imputed; measured zeros are preserved.
    """
    features_df = load_archived_features(spark, data_dir)
    return features_df.selectExpr(
        "report_id", "event_id", "mag AS label", *FEATURES, "depth_band"
    )


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the model's features to zero mean and unit standard deviation.

    Returns a `z_<feature>` column for each feature, computed after imputation.
    """
    scaled_df = standardize(load_archived_features(spark, data_dir), FEATURES)
    z_score_exprs = (f"{name} AS z_{name.removesuffix('_flag')}" for name in FEATURES)
    return scaled_df.selectExpr("report_id", *z_score_exprs)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign feature rows to a reproducible random train/test split, grouped by event.

    Grouping prevents data leakage from duplicates appearing in both splits. Reports without an
    `event_id` are assigned independently.
    """
    split_df = assign_split(
        load_archived_features(spark, data_dir), test_fraction, seed
    )
    return split_df.select("report_id", "event_id", "side")
