"""Training and scoring of the three classifiers.

Models are Spark ML pipelines over a feature array column.  Logistic
regression standardises its inputs with a scaler fitted on the training rows
only (never on test rows).  Trees and forests split on raw values: a split is
unchanged by standardisation, and raw thresholds stay readable.

Every fit takes a fixed seed, and the weight column (when given) is used as a
sample weight, never as a feature.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_SEED = 1

LOGISTIC = "logistic_regression"
TREE = "decision_tree"
FOREST = "random_forest"
BAYES = "naive_bayes"
NETWORK = "neural_network"


def logistic(max_iter: int = 10, reg_param: float = 0.3, elastic_net: float = 0.8,
             weight_col: str | None = None) -> Pipeline:
    """Standard scaler and elastic-net binary logistic regression."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=reg_param, elasticNetParam=elastic_net)
    if weight_col:
        lr.setWeightCol(weight_col)
    scaler = StandardScaler(inputCol="vec", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[scaler, lr])


def decision_tree(max_depth: int = 3, weight_col: str | None = None,
                  seed: int = MODEL_SEED) -> Pipeline:
    """One Gini classification tree over raw feature values."""
    dt = DecisionTreeClassifier(featuresCol="vec", labelCol="label", maxDepth=max_depth,
                                impurity="gini", seed=seed)
    if weight_col:
        dt.setWeightCol(weight_col)
    return Pipeline(stages=[dt])


def random_forest(num_trees: int = 8, max_depth: int = 5, min_instances: int = 1,
                  weight_col: str | None = None, seed: int = MODEL_SEED) -> Pipeline:
    """A bootstrap forest of Gini trees over raw feature values."""
    rf = RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=num_trees,
                                maxDepth=max_depth, minInstancesPerNode=min_instances,
                                impurity="gini", seed=seed)
    if weight_col:
        rf.setWeightCol(weight_col)
    return Pipeline(stages=[rf])


def naive_bayes() -> Pipeline:
    """Bayes' rule with one normal distribution per feature and class."""
    return Pipeline(stages=[NaiveBayes(featuresCol="vec", labelCol="label", modelType="gaussian")])


def neural_network(inputs: int, hidden: int = 8, max_iter: int = 50, seed: int = MODEL_SEED) -> Pipeline:
    """Standard scaler and a network with one hidden layer."""
    scaler = StandardScaler(inputCol="vec", outputCol="features", withMean=True, withStd=True)
    network = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=[inputs, hidden, 2],
                                             maxIter=max_iter, seed=seed)
    return Pipeline(stages=[scaler, network])


def with_vector(rows: DataFrame) -> DataFrame:
    """Add the ``vec`` feature vector that the pipelines read from ``raw``."""
    return rows.withColumn("vec", array_to_vector("raw"))


# Training rows per partition of a laid-out frame.  Iterative fits run one
# job per iteration, so tiny partitions cost more in scheduling than they save.
ROWS_PER_PARTITION = 500_000


def stable_layout(rows: DataFrame, keep: Sequence[str] = (),
                  rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Training rows in a repeatable layout: ``(ID, label, raw, vec, *keep)``.

    Bootstrap samples and split candidates depend on partitioning and row
    order, so rows are hash-partitioned by ID and sorted inside partitions.
    The partition count follows the row count (one count of the input), so a
    small frame is not split into many tiny tasks on every iteration while a
    large one spreads over the cluster.  Filters on the result (such as
    cross-validation folds) keep that order.
    """
    n = max(1, -(-rows.count() // rows_per_partition))
    laid = (rows.select("ID", F.col("label").cast("double").alias("label"), "raw", *keep)
            .repartition(n, "ID").sortWithinPartitions("ID", "label", "raw"))
    return with_vector(laid)


def fit(estimator: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit on rows prepared by :func:`stable_layout`."""
    return estimator.fit(rows)


def fits_at_once(spark: SparkSession, n_rows: int, most: int = 8) -> int:
    """How many models to fit side by side on ``n_rows`` rows each.

    Small fits leave most of the cluster idle, so several run at once.  Every fit holds its own copy of
    its rows in memory; large ones fill the cluster two at a time, and more would only push each other to disk.
    """
    return max(2, min(most, 2 * spark.sparkContext.defaultParallelism * ROWS_PER_PARTITION // max(1, n_rows)))


def fit_many(work: dict[str, tuple[Pipeline, DataFrame]]) -> dict[str, PipelineModel]:
    """Fit several independent models from a small thread pool, so
    the cluster runs their jobs side by side."""
    from concurrent.futures import ThreadPoolExecutor

    rows = next(iter(work.values()))[1]
    with ThreadPoolExecutor(max_workers=fits_at_once(rows.sparkSession, rows.count())) as pool:
        futures = {name: pool.submit(fit, est, rows) for name, (est, rows) in work.items()}
        return {name: f.result() for name, f in futures.items()}


def save(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a fitted model.  The mark written last tells a whole model from one whose saving was stopped."""
    model.write().overwrite().save(f"{path}/model")
    spark.range(1).write.mode("overwrite").parquet(f"{path}/saved")


def load(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model saved under ``path``, or None if there is no whole one."""
    try:
        spark.read.parquet(f"{path}/saved")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return PipelineModel.load(f"{path}/model")


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("ID", "label")) -> DataFrame:
    """Add ``score`` (probability of class 1) and ``prediction``
    (1.0 when score > 0.5) to ``rows``; keep the listed columns."""
    src = rows if "vec" in rows.columns else with_vector(rows)
    out = model.transform(src)
    s = vector_to_array("probability")[1]
    return out.select(*keep, s.alias("score"),
                      F.when(s > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def score_all(fitted: Sequence[PipelineModel], rows: DataFrame) -> DataFrame:
    """``label`` and ``score`` of every row under each model, in one pass over
    ``rows``; ``_setting`` is the model's place in ``fitted``."""
    return _scored_by_all([lambda df, model=model: (model.transform(df), [vector_to_array("probability")[1]]) for model in fitted], rows)


def score_depths(forests: Sequence[tuple[PipelineModel, list[list]]], rows: DataFrame) -> DataFrame:
    """Like :func:`score_all` for forests with their :func:`depth_votes`: one ``_setting`` per forest and depth."""
    def scored(df, model, depths):
        forest = classifier(model)
        leaves = forest.transform(df, {forest.leafCol: "_leaves"}).withColumn("_leaves", vector_to_array("_leaves"))
        return leaves, [_share_of_ones(votes) for votes in depths]

    return _scored_by_all([lambda df, forest=forest: scored(df, *forest) for forest in forests], rows)


def _scored_by_all(scorers: Sequence, rows: DataFrame) -> DataFrame:
    out = (rows if "vec" in rows.columns else with_vector(rows)).select("label", "vec")
    names = []
    for scorer in scorers:
        df, scores = scorer(out)
        new = [f"_score{len(names) + i}" for i in range(len(scores))]
        out = df.select("label", "vec", *names, *[s.alias(n) for s, n in zip(scores, new)])
        names += new
    return out.select("label", F.posexplode(F.array(*names)).alias("_setting", "score"))


def depth_votes(model: PipelineModel, depths: Sequence[int]) -> list[list]:
    """How each leaf of a forest votes if its trees had been grown to each of ``depths`` only.

    Trees grow level by level, so a forest holds every shallower one of the same seed and rows: cut at a depth, it
    is the forest that a fit to that depth gives.  Per depth and class there is one list per tree
    with the class's share in each leaf, in the order of the leaf numbers.
    """
    trees = [_class_counts(tree._java_obj.rootNode()) for tree in classifier(model).trees]
    out = []
    for depth in depths:
        leaves = [_cut(tree, depth)[0] for tree in trees]
        out.append([[[counts[c] / sum(counts) for counts in tree] for tree in leaves] for c in range(len(leaves[0][0]))])
    return out


def _class_counts(node) -> tuple[list[float], tuple]:
    """A node as its training rows per class and its two children, if any."""
    children = (_class_counts(node.leftChild()), _class_counts(node.rightChild())) if node.subtreeDepth() else ()
    return list(node.impurityStats().stats()), children


def _cut(node: tuple[list[float], tuple], depth: int) -> tuple[list[list[float]], int | None]:
    """The class counts that decide in each leaf under ``node`` once the tree ends ``depth`` levels below it, and
    the class predicted if the node is a leaf then."""
    counts, children = node
    predicted = counts.index(max(counts))
    if not children:
        return [counts], predicted
    (left, left_class), (right, right_class) = (_cut(child, depth - 1) for child in children)
    # Fitting joins two leaves that predict the same class.
    if depth <= 0 or (left_class is not None and left_class == right_class):
        return [counts] * len(left + right), predicted
    return left + right, None


def _share_of_ones(votes: list[list[list[float]]]) -> Column:
    """Probability of class 1 from the leaf numbers in ``_leaves`` and the votes of :func:`depth_votes`."""
    total = lambda of_class: F.aggregate(
        F.zip_with(F.from_json(F.lit(json.dumps(of_class)), "array<array<double>>"), "_leaves", lambda shares, leaf: F.get(shares, leaf.cast("int"))),
        F.lit(0.0), lambda so_far, share: so_far + share)
    sums = [total(of_class) for of_class in votes]
    return sums[1] / sum(sums[1:], sums[0])


def classifier(model: PipelineModel):
    return model.stages[-1]


def logistic_terms(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """``('intercept', b)`` and one ``(feature, coefficient)`` per feature, on the
    standardised scale."""
    lr = classifier(model)
    coefs = lr.coefficients.toArray().tolist()
    return [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, coefs)]


def tree_structure(model: PipelineModel, features: Sequence[str]) -> list[dict]:
    """Nodes of a fitted tree, numbered 1 at the root and ``2k``, ``2k + 1`` for
    the children of ``k``.  Rows with ``feature <= threshold`` go left."""
    root = classifier(model)._java_obj.rootNode()
    out = []
    stack = [(root, 1, 0, [])]
    while stack:
        node, node_id, depth, path = stack.pop()
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            name = features[split.featureIndex()]
            threshold = float(split.threshold())
            out.append({"node_id": node_id, "depth": depth, "feature": name,
                        "threshold": threshold, "path": path})
            stack.append((node.rightChild(), 2 * node_id + 1, depth + 1, path + [(name, threshold, False)]))
            stack.append((node.leftChild(), 2 * node_id, depth + 1, path + [(name, threshold, True)]))
        else:
            out.append({"node_id": node_id, "depth": depth, "feature": None,
                        "threshold": None, "path": path})
    return sorted(out, key=lambda d: d["node_id"])


def node_counts(nodes: list[dict], rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Training rows and defaults reaching each node, recounted in one pass.

    ``rows`` carries ``raw`` (feature array) and ``label``.  The number of
    nodes is bounded by the tree depth.
    """
    index = {f: i for i, f in enumerate(features)}
    aggs = []
    for k, node in enumerate(nodes):
        cond = F.lit(True)
        for name, threshold, left in node["path"]:
            v = F.col("raw")[index[name]]
            cond = cond & ((v <= F.lit(threshold)) if left else (v > F.lit(threshold)))
        aggs += [F.count_if(cond).alias(f"n{k}"), F.count_if(cond & (F.col("label") == 1)).alias(f"d{k}")]
    row = rows.agg(*aggs)
    structs = []
    for k, node in enumerate(nodes):
        structs.append(F.struct(
            F.lit(node["node_id"]).cast("int").alias("node_id"),
            F.lit(node["depth"]).cast("int").alias("depth"),
            F.lit(node["feature"]).cast("string").alias("feature"),
            F.lit(node["threshold"]).cast("double").alias("threshold"),
            F.col(f"n{k}").cast("bigint").alias("n"),
            F.col(f"d{k}").cast("bigint").alias("n_default"),
        ))
    return row.select(F.inline(F.array(*structs))).withColumn(
        "prediction", F.when(F.col("n_default") > F.col("n") - F.col("n_default"), 1).otherwise(0).cast("int"))


def feature_importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    imp = classifier(model).featureImportances.toArray().tolist()
    return [(f, float(v)) for f, v in zip(features, imp)]
