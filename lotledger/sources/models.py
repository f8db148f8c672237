"""Versioned model storage. Each save adds a version, so earlier models remain available."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from lotledger.sources.stored import VersionedFolder


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, including its preprocessing stages, as the latest version at ``path``."""
    store = VersionedFolder(spark, path)
    staging_path = store.draft()
    model.write().session(spark).save(staging_path)
    store.publish(staging_path)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a model has been saved at ``path``."""
    return bool(VersionedFolder(spark, path).newest())


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version from ``path``."""
    return (
        PipelineModel.read().session(spark).load(VersionedFolder(spark, path).latest())
    )
