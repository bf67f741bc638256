"""Compile fitted gradient-boosted trees to column expressions that read only the split features.

The model's built-in ``transform`` needs a full feature vector for each row, and assembling it costs
far more than evaluating a few shallow trees.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from sunloam.functions.columns import codegen_barrier

# toDebugString lists nodes in pre-order (left subtree first) and prints numbers at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class BoostedTrees:
    """A GBT model on continuous features. ``used`` holds the indexes of its split features."""

    def __init__(self, model: GBTRegressionModel) -> None:
        trees = [_NODE_PATTERN.findall(tree.toDebugString) for tree in model.trees]
        if sum(map(len, trees)) != model.totalNumNodes:
            raise ValueError(
                "only splits on continuous inputs can be written as an expression"
            )
        self.used = sorted(
            {int(index) for nodes in trees for index, _, _ in nodes if index}
        )
        self._terms = [
            expr(f"{weight!r}d * {_subtree_to_sql(iter(nodes))}")
            for weight, nodes in zip(model.treeWeights, trees, strict=True)
        ]

    def transform(self, df: DataFrame, features: Sequence[Column]) -> DataFrame:
        """Add a ``prediction`` column from ``features``, which must be non-null and in order."""
        input_columns = {
            f"_input_{index}": features[index].cast("double") for index in self.used
        }
        scored_df = df.withColumns({**input_columns, "prediction": lit(0.0)})
        for tree_expr in self._terms:
            scored_df = scored_df.withColumn(
                "prediction", codegen_barrier(col("prediction") + tree_expr)
            )
        return scored_df.drop(*input_columns)


def _subtree_to_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
    feature_index, threshold, leaf_value = next(nodes)
    if leaf_value:
        return f"{leaf_value}d"
    return f"if(_input_{feature_index} <= {threshold}d, {_subtree_to_sql(nodes)}, {_subtree_to_sql(nodes)})"
