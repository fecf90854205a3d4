"""Why a forest classed a row as it did: what each feature added to the vote.

Every node of a tree has a value, the share of class 1 among the training rows that came
by. On its way from the root to a leaf a row's value changes at each step, and the change is
credited to the feature tested there. A leaf thus has fixed credits, and explaining a row
takes one lookup per tree.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.operators import model as ML


def leaf_credits(nodes: dict[int, tuple], size: int) -> tuple[float, list[list[float]]]:
    """The root's value and the credits of each leaf, from left to right.

    ``nodes`` has (training rows by class, left child, right child, feature) by node number.
    """
    def value(node: int) -> float:
        rows = nodes[node][0]
        return rows[1] / sum(rows) if len(rows) > 1 else 0.0

    leaves, open_nodes = [], [(0, [0.0] * size)]
    while open_nodes:
        node, credits = open_nodes.pop()
        _, left, right, feature = nodes[node]
        if left < 0:
            leaves.append(credits)
            continue
        for child in (right, left):  # the left one is taken first
            own = list(credits)
            own[feature] += value(child) - value(node)
            open_nodes.append((child, own))
    return value(0), leaves


def explained(spark: SparkSession, model_path: str, rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Rows scored by a saved binary forest, with ``base`` and ``credits`` (an array by feature).

    ``base`` plus all credits is the probability of class 1. Only the model's nodes reach the driver.
    """
    model = ML.load_model(model_path)
    forest = ML.forest_stage(model)
    size, trees = forest.numFeatures, forest.getNumTrees
    saved = spark.read.parquet(f"{model_path}/stages/{model.stages.index(forest)}_{forest.uid}/data")
    found: dict[int, dict[int, tuple]] = {}
    for r in saved.select("treeID", "nodeData.*").collect():
        found.setdefault(r.treeID, {})[r.id] = (r.impurityStats, r.leftChild, r.rightChild, r.split.featureIndex)
    roots, tables = zip(*(leaf_credits(found[t], size) for t in range(trees)))
    forest.setLeafCol("leaf")
    scored = ML.score(model, rows).withColumn("leaf", vector_to_array("leaf"))
    # one array of leaves per tree, each with its credits
    table = lambda leaves: "array(" + ", ".join("array(" + ", ".join(f"{c!r}D" for c in leaf) + ")" for leaf in leaves) + ")"
    steps = scored.select("*", *[F.expr(f"get({table(leaves)}, int(leaf[{t}]))").alias(f"_tree{t}") for t, leaves in enumerate(tables)])
    credits = [sum((F.get(f"_tree{t}", F.lit(k)) for t in range(1, trees)), F.get("_tree0", F.lit(k))) / trees for k in range(size)]
    return model, steps.select(*scored.columns, F.lit(sum(roots) / trees).alias("base"), F.array(*credits).alias("credits"))
