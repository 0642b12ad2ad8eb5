"""Logistic regression on sparse hashed features, so that every category value has a weight."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tracecost.sources.storage import materialize, create_scratch_folder

_MIN_PROBABILITY = 1e-6
# With this many buckets per distinct value, about 1 value in 64 has a hash collision.
_HASH_BUCKETS_PER_VALUE = 64
_MIN_HASH_BUCKETS = 1 << 14


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model, or a constant ``base_rate`` if either class is absent from training."""

    base_rate: float
    fitted: PipelineModel | None = None

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a predicted probability strictly between 0 and 1. Null features are ignored."""
        if self.fitted is None:
            return df.withColumn(output_col, lit(self.base_rate))
        # Round away floating-point noise that depends on task completion order.
        probability = F.round(vector_to_array(col("probability"))[1], 7)
        low = lit(_MIN_PROBABILITY)
        high = lit(1 - _MIN_PROBABILITY)
        clipped = least(greatest(probability, low), high)
        return self.fitted.transform(df).select(*df.columns, clipped.alias(output_col))


def fit_logistic(
    train_df: DataFrame,
    label_col: str,
    *,
    categories: Sequence[str],
    numbers: Sequence[str],
    prior_precision: float = 1.0,
) -> LogisticModel:
    """Fit a logistic regression for the boolean column ``label_col`` on all rows.

    Training runs on the distinct feature and label combinations, weighted by row count, so bin
    the numeric features in ``numbers`` coarsely. ``prior_precision`` sets the L2 regularization
    strength, which shrinks poorly supported weights towards 0.
    """
    columns = [*categories, *numbers, label_col]
    # Sort so that the optimizer's floating-point summation order is the same on every run.
    grouped = materialize(
        train_df.groupBy(columns).count().sortWithinPartitions(columns), "training"
    )
    cardinality_sql = " + ".join(
        ["0", *(f"approx_count_distinct({name})" for name in categories)]
    )
    count_exprs = (
        "coalesce(sum(count), 0)",
        f"coalesce(sum(count * INT({label_col})), 0)",
    )
    num_rows, num_positive, cardinality = grouped.selectExpr(
        *count_exprs, cardinality_sql
    ).first()
    # Additive smoothing (0.5 per class) keeps the log-odds finite.
    base_rate = (num_positive + 0.5) / (num_rows + 1)
    if num_positive in (0, num_rows):
        return LogisticModel(base_rate)

    num_buckets = max(
        _MIN_HASH_BUCKETS, 1 << (_HASH_BUCKETS_PER_VALUE * cardinality).bit_length()
    )
    hasher = FeatureHasher(
        numFeatures=num_buckets,
        inputCols=[*categories, *numbers],
        categoricalCols=list(categories),
        outputCol="features",
    )
    model = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=prior_precision / num_rows,
        standardization=False,
        tol=1e-5,
    ).fit(
        hasher.transform(grouped).selectExpr(
            "features", f"DOUBLE({label_col}) AS label", "count"
        )
    )
    # Save and reload to drop the model's SparkSession reference, which is not always serializable.
    path = f"{create_scratch_folder(grouped.sparkSession, 'regression')}/model"
    model.write().session(grouped.sparkSession).save(path)
    reloaded_model = (
        LogisticRegressionModel.read().session(grouped.sparkSession).load(path)
    )
    return LogisticModel(base_rate, PipelineModel([hasher, reloaded_model]))
