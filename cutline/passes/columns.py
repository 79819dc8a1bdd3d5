"""Spark SQL training passes for a single model on low-dimensional feature vectors."""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.functions.linear import margin_to_prediction, margin_to_probability
from cutline.functions.matrices import incomplete_vector_message
from cutline.functions.vectors import is_complete, vector_to_columns
from cutline.operators.samples import enforce_constraint
from cutline.passes.cache import CachedSamples, select_training_columns


class SampleColumns(CachedSamples):
    """Labelled samples in Spark's columnar cache, with one column per feature.

    Each pass is a single code-generated aggregate in which each task emits one row of partial sums.
    """

    def __init__(self, samples: DataFrame, dim: int):
        features = F.col("features")
        non_null = features.isNotNull() & F.col("target").isNotNull()
        is_valid = ~non_null | is_complete(features, dim)
        message = F.lit(incomplete_vector_message(dim))
        df = enforce_constraint(
            select_training_columns(samples), is_valid, "fail", message
        ).select(
            F.when(non_null, F.col("part")).alias("part"),
            *vector_to_columns("features", "x", dim),
            "target",
        )
        super().__init__(df, F.lit(1), dim)
        margin = F.expr(" + ".join(f"weights[{j}] * x{j}" for j in range(dim)))
        self._of_prediction = margin_to_prediction(margin) - F.col("target")
        self._of_probability = margin_to_probability(margin) - F.col("target")
        gradient = ", ".join(f"sum(residual * x{j})" for j in range(dim))
        self._sums = F.expr(
            f"array(count(residual), sum(residual * residual), {gradient}) AS sums"
        )

    def totals(
        self, rules: np.ndarray, weights: np.ndarray, on_probability: bool
    ) -> np.ndarray:
        """Compute the totals in one pass for a single model that predicts every row's label."""
        return np.array(
            [row.sums for row in self.aggregate(weights[0], on_probability).collect()]
        )

    def aggregate(self, weights: np.ndarray, on_probability: bool = False) -> DataFrame:
        """Build the aggregation query for one pass."""
        # Supply weights as a column rather than literals so every pass reuses the generated code.
        weights_sql = f"from_json('{json.dumps(weights.tolist())}', 'array<double>')"
        residual = self._of_probability if on_probability else self._of_prediction
        with_weights_df = self._scan().selectExpr(
            "*", f"explode(array({weights_sql})) AS weights"
        )
        return with_weights_df.withColumn("residual", residual).agg(self._sums)
