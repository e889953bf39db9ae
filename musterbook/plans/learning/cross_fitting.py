"""Out-of-fold predictions: each row is scored by a model that was not trained on its label."""

import json
import logging
import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.plans.learning.convergence import MOST_ITERATIONS, check_convergence
from musterbook.session import run_concurrently
from musterbook.workspace import stage_with_metrics, write_table

logger = logging.getLogger(__name__)

NUM_FOLDS = 3

# Intercept for a class that is absent from the training data.
_ABSENT_CLASS_LOGIT = -1e9


def assign_fold(group_col: str) -> Column:
    """Assign a fold by hashing ``group_col``, so all rows in a group are held out together."""
    return F.pmod(F.xxhash64(group_col), F.lit(NUM_FOLDS)).cast("int")


def predict_out_of_fold(
    df: DataFrame,
    group_col: str,
    label: Column,
    features: Sequence[Column],
    classes: int = 2,
) -> DataFrame:
    """Add a ``chances`` column of class probabilities estimated by logistic regression.

    ``label`` is the zero-based class index, or null if unknown. Folds are assigned by ``group_col``, so all
    rows in a group are held out together, and each fold is scored by a model trained on the other folds.
    """
    prepared_df = df.withColumns(
        {
            "fold": assign_fold(group_col),
            "label": label.cast("int"),
            "inputs": F.array(*(feature.cast("double") for feature in features)),
        }
    )
    count_exprs = {
        f"{fold} {class_id}": F.count_if(
            (F.col("fold") != fold) & (F.col("label") == class_id)
        )
        for fold in range(NUM_FOLDS)
        for class_id in range(classes)
    }
    examples, class_counts = stage_with_metrics(prepared_df, "examples", **count_exprs)
    fit_tasks = [
        partial(
            _fit_logistic_regression,
            examples.filter(F.col("fold") != fold),
            [class_counts[f"{fold} {class_id}"] for class_id in range(classes)],
        )
        for fold in range(NUM_FOLDS)
    ]
    models = F.from_json(
        F.lit(json.dumps(run_concurrently(df.sparkSession, *fit_tasks))),
        "array<array<array<double>>>",
    )
    logits = F.transform(
        F.get(models, "fold"), lambda weights: _compute_logit(weights, F.col("inputs"))
    )
    exp_logits = F.transform(
        "margins", lambda logit: F.exp(logit - F.array_max("margins"))
    )
    probabilities = F.transform("odds", lambda x: x / _array_sum(F.col("odds")))
    scored_df = examples.withColumn("margins", logits).withColumn("odds", exp_logits)
    return scored_df.select(*df.columns, probabilities.alias("chances"))


def report_evaluation(metrics: DataFrame, folder: str) -> None:
    """Write a job's single row of held-out metrics to the ``evaluation`` table, and log it."""
    logger.info(
        "held-out evaluation: %s", write_table(metrics, f"{folder}/evaluation").first()
    )


def _fit_logistic_regression(
    examples: DataFrame, class_sizes: list[int]
) -> list[list[float]]:
    """Fit a model and return ``[intercept, *weights]`` per class. Plain lists let all folds be scored in one pass."""
    if sum(size > 0 for size in class_sizes) < 2:
        # With fewer than two classes present, fall back to the smoothed class priors.
        return [[math.log(size + 1)] for size in class_sizes]
    # Collapse duplicate examples into weighted rows, which shrinks the training set for low-cardinality features.
    train_df = examples.dropna(subset="label").groupBy("label", "inputs").count()
    estimator = LogisticRegression(
        family="multinomial", weightCol="count", regParam=0.001, tol=1e-4
    )
    model = estimator.setMaxIter(MOST_ITERATIONS).fit(
        train_df.withColumn("features", array_to_vector("inputs"))
    )
    check_convergence("logistic regression", model.summary.totalIterations)
    coefficients = np.column_stack(
        [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
    ).tolist()
    return coefficients + [[_ABSENT_CLASS_LOGIT]] * (
        len(class_sizes) - len(coefficients)
    )


def _compute_logit(weights: Column, features: Column) -> Column:
    return _array_sum(
        F.array_compact(
            F.zip_with(
                weights, F.array_prepend(features, 1.0), lambda weight, x: weight * x
            )
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
