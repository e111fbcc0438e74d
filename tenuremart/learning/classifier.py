"""Train, save and apply a classifier on numeric feature columns."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.operators.rows import union_all
from tenuremart.session import materialize


def train(
    estimator: Estimator,
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    classes: int,
    path: str,
) -> None:
    """Fit a model on examples with a zero-based class index in `label`, and save it to `path`.

    Missing features are filled with 0. One all-zero example per class is added as a prior, so
    that training succeeds even when the data is empty or contains only one class.
    """
    prior_df = examples_df.sparkSession.range(classes, numPartitions=1).toDF("label")
    labelled_df = examples_df.select(F.col("label").cast("long"), *feature_cols)
    train_df = materialize(union_all([labelled_df, prior_df]).fillna(0), "examples")
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    Pipeline(stages=[assembler, estimator]).fit(train_df).save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Apply the saved model, adding `prediction` and `chances`, an array of class probabilities."""
    model = PipelineModel.load(path)
    scored_df = model.transform(df.fillna(0, subset=model.stages[0].getInputCols()))
    return scored_df.select(
        *df.columns,
        F.col("prediction").cast("int"),
        vector_to_array(F.col("probability")).alias("chances"),
    )
