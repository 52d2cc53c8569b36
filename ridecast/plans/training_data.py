"""Jobs that expose the model inputs after splitting, scaling and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.columns import PANEL_COLUMNS, ROW_ORDER
from ridecast.functions.dates import date_parts
from ridecast.models.fits import EncodedFits
from ridecast.operators import encoding, feature_reports
from ridecast.operators.split import assign_folds, mark_holdout
from ridecast.plans.loading import load_clean_panel, load_features


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's rows into a training set and a holdout of its last 90 observed dates."""
    return mark_holdout(load_clean_panel(spark, data_dir)).select(
        *PANEL_COLUMNS, "is_holdout"
    )


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station's training rows to three contiguous cross-validation folds for tuning."""
    train_df = holdout_split(spark, data_dir).where("NOT is_holdout")
    return assign_folds(train_df).select("station", *ROW_ORDER, "fold")


def _load_level_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_reports.count_level_usage(
        holdout_split(spark, data_dir).withColumns(date_parts())
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's one-hot vocabulary, with an index for each level in its training set."""
    return feature_reports.build_vocabulary(_load_level_usage(spark, data_dir))


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout levels, such as a new year or fare, absent from a station's training set."""
    return feature_reports.find_holdout_only_levels(_load_level_usage(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather and event feature drift between each station's training and holdout sets."""
    return feature_reports.compute_holdout_drift(
        mark_holdout(load_features(spark, data_dir))
    )


def _load_encoded_fits(spark: SparkSession, data_dir: str) -> EncodedFits:
    return EncodedFits.learn(mark_holdout(load_features(spark, data_dir)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and z-score the numeric features using each station's training statistics."""
    fits = _load_encoded_fits(spark, data_dir)
    scaled_exprs = (
        f"{encoding.scaled_value(name)} AS {name}" for name in fits.features.numeric
    )
    return fits.beside_encoders().selectExpr(
        "station", *ROW_ORDER, "is_holdout", *scaled_exprs
    )


def _assemble_vectors(fits: EncodedFits, scaled: bool) -> DataFrame:
    vector = encoding.dense_vector(fits.features, scaled)
    return fits.beside_encoders().select(
        "station",
        *ROW_ORDER,
        "is_holdout",
        F.expr("actual AS label"),
        vector.alias("features"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled feature vectors for the linear, nearest-neighbour, kernel and neural models."""
    return _assemble_vectors(_load_encoded_fits(spark, data_dir), scaled=True)


def assemble_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled feature vectors for the tree models."""
    return _assemble_vectors(_load_encoded_fits(spark, data_dir), scaled=False)
