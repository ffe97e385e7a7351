"""Fitted models: churn classifiers, L1 selection, an embedding classifier
and boosting curves, all with ``pyspark.ml``.

Every preparation step that learns from data (screening, imputation,
scaling, level indexing, selection) is fitted on training rows only and then
applied to held-out rows. Fitted pipelines are saved under the session's
checkpoint folder (a shared location on a cluster) and read back before
scoring, so scoring is what a separate scoring job would run.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.random import poisson1, uniform
from tidemark.operators.partitioning import right_size
from tidemark.plans import baskets, churn
from tidemark.session import ensure_checkpoint_dir, materialize
from tidemark.sources.tables import read_table

SEED = 42
L1_STRENGTH = 0.005
# Solver iterations tried for the embedding classifier.
ITERATION_CHOICES = (10, 30, 100)
TRAIN_SHARE = 0.8


def model_path(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def churn_1(prob: str = "probability") -> Column:
    return vector_to_array(F.col(prob))[1]


# Churn ---------------------------------------------------------------------------------------

class ChurnData:
    """Labelled churn rows with split, fold and class weight, and the
    columns kept by screening fitted on the training rows (all without ``screen``)."""

    def __init__(self, spark: SparkSession, root: str, screen: bool = True):
        records = read_table(spark, root, "churn_records")
        table = churn.training_table(records, read_table(spark, root, "churn_labels"))
        ids = materialize(table.select("record_id", "label"))
        splits = materialize(churn.split_rows(ids).select("record_id", "split"))
        folds = churn.stratified_folds(ids).select("record_id", "fold")
        weights = churn.class_weights(ids.join(splits.where("split = 'train'"), "record_id", "left_semi")) \
            .select("record_id", "weight")
        # Screening and fits read single columns many times, so the joined rows are stored by column.
        path = model_path(spark, "churn_rows")
        table.join(splits.join(folds, "record_id").join(weights, "record_id", "left"), "record_id").write.parquet(path)
        self.table = spark.read.parquet(path)
        self.train = self.table.where(F.col("split") == "train")
        self.test = self.table.where(F.col("split") == "test")
        self.numeric, self.text = list(churn.CHURN_NUMERIC), list(churn.CHURN_TEXT)
        if not screen:
            return
        kept = churn.screen_features(self.train, self.train).where("keep").select("column").collect()
        kept = {r[0] for r in kept}
        self.numeric = [c for c in churn.CHURN_NUMERIC if c in kept]
        self.text = [c for c in churn.CHURN_TEXT if c in kept]


def churn_preparation(numeric: list[str], text: list[str], one_hot: bool) -> list:
    """Mean imputation and scaling of numeric columns; text levels indexed by
    training frequency (unseen levels get their own index), one-hot encoded
    when ``one_hot``."""
    from pyspark.ml.feature import OneHotEncoder
    stages = [Imputer(inputCols=numeric, outputCols=[f"{c}_imp" for c in numeric], strategy="mean"),
              VectorAssembler(inputCols=[f"{c}_imp" for c in numeric], outputCol="_num", handleInvalid="keep"),
              StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True)]
    parts = ["_num_scaled"]
    if text:
        idx = [f"{c}_idx" for c in text]
        stages.append(StringIndexer(inputCols=text, outputCols=idx, handleInvalid="keep"))
        if one_hot:
            ohe = [f"{c}_ohe" for c in text]
            stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"))
            parts += ohe
        else:
            parts += idx
    stages.append(VectorAssembler(inputCols=parts, outputCol="features", handleInvalid="keep"))
    return stages


def _fill_text(df: DataFrame, text: list[str]) -> DataFrame:
    return df.na.fill(churn.MISSING, subset=text) if text else df


def churn_model(spark: SparkSession, root: str, folds: int = churn.FOLDS) -> DataFrame:
    """Screened, weighted logistic regression tuned by cross-validated ROC-AUC
    over the stratified folds; saved, reloaded and used to score the test rows.

    The preparation is fitted once on the training rows and its output
    cached, so cross-validation refits only the classifier."""
    data = ChurnData(spark, root)
    train_rows = right_size(_fill_text(data.train, data.text))
    prep = Pipeline(stages=churn_preparation(data.numeric, data.text, one_hot=True)).fit(train_rows)
    train = right_size(prep.transform(train_rows).select("features", "label", "weight", "fold"))
    train_rows.unpersist()
    lr = LogisticRegression(labelCol="label", weightCol="weight", maxIter=100)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.001, 0.01, 0.1]).build()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid,
                        evaluator=BinaryClassificationEvaluator(numBins=0, labelCol="label"), foldCol="fold",
                        numFolds=folds, seed=SEED, parallelism=4)
    best = cv.fit(train).bestModel
    train.unpersist()
    path = model_path(spark, "churn_model")
    PipelineModel(stages=[*prep.stages, best]).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(_fill_text(data.test, data.text))
    proba = churn_1()
    return scored.select("record_id", proba.alias("proba"), (proba > 0.5).cast("int").alias("predicted"))


def boosted_trees_fit(spark: SparkSession, root: str, max_iter: int = 200, max_depth: int = 2) -> DataFrame:
    """Class-weighted gradient-boosted trees with early stopping on training
    fold 0; scores the test rows. All columns take part: numeric ones filled
    and standardised, text levels numbered by how often training rows have
    them. Shallow trees: with deeper ones the small validation fold stops
    boosting after a tree or two."""
    data = ChurnData(spark, root, screen=False)
    scaled = list(churn.scaled_columns(churn.fit_imputer(data.train)).values())
    levels = [f"{c}_idx" for c in data.text]
    train = right_size(_fill_text(data.train, data.text))
    indexer = StringIndexer(inputCols=data.text, outputCols=levels, handleInvalid="keep").fit(train)

    def vectors(rows: DataFrame) -> DataFrame:
        features = array_to_vector(F.array(*[c.cast("double") for c in scaled], *levels))
        return indexer.transform(_fill_text(rows, data.text)).select(
            "record_id", features.alias("features"), "label", "weight", (F.col("fold") == 0).alias("is_val"))

    gbt = GBTClassifier(labelCol="label", weightCol="weight", validationIndicatorCol="is_val",
                        maxIter=max_iter, maxDepth=max_depth, stepSize=0.1, validationTol=0.001, maxBins=64,
                        seed=SEED)
    rows = right_size(vectors(train))
    model = gbt.fit(rows)
    rows.unpersist()
    train.unpersist()
    return model.transform(vectors(data.test)).select("record_id", churn_1().alias("proba"))


def helmert_arrays(train: DataFrame, df: DataFrame, text: list[str]) -> tuple[DataFrame, list[str]]:
    """Helmert codes of each text column as an array column ``<c>_helmert``
    (levels fitted on ``train``, null as 'missing', unseen levels all zero)
    and the feature names in order."""
    if not text:
        return df, []
    idx = churn.level_index(train, text).cache()
    sizes = {r["column"]: r["K"] for r in idx.select("column", "K").distinct().collect()}
    names, out = [], df
    for c in text:
        k = sizes.get(c, 0)
        if k < 2:
            continue
        levels = idx.where(F.col("column") == c).select(F.col("level").alias("_lvl"), F.col("idx").alias(f"_i_{c}"))
        out = out.join(levels, F.coalesce(F.col(c), F.lit(churn.MISSING)) == F.col("_lvl"), "left").drop("_lvl")
        i = F.col(f"_i_{c}")
        code = F.transform(F.sequence(F.lit(1), F.lit(k - 1)),
                           lambda j: F.when(i.isNull(), 0).when(i < j, -1).when(i == j, j).otherwise(0)
                           .cast("double"))
        out = out.withColumn(f"{c}_helmert", code).drop(f"_i_{c}")
        names += [f"{c}_h{j}" for j in range(1, k)]
    return out, names


def select_by_l1(spark: SparkSession, root: str, strength: float = L1_STRENGTH) -> DataFrame:
    """Features with non-zero weight under an L1-penalised logistic model
    fitted on training rows: scaled kept numeric columns and Helmert codes of
    kept text columns."""
    data = ChurnData(spark, root)
    stats = churn.fit_imputer(data.train, data.numeric)
    scaled = churn.scaled_columns(stats)
    num_names = list(scaled)
    rows = data.train.select("record_id", "label", *data.text, *[e.alias(c) for c, e in scaled.items()])
    rows, helmert_names = helmert_arrays(data.train, rows, data.text)
    parts = [F.array(*[F.col(c).cast("double") for c in num_names])] if num_names else []
    parts += [F.col(f"{c}_helmert") for c in data.text if f"{c}_helmert" in rows.columns]
    if not parts:
        return spark.createDataFrame([], "feature string, coefficient double")
    vec = array_to_vector(F.concat(*parts)) if len(parts) > 1 else array_to_vector(parts[0])
    train = right_size(rows.select("label", vec.alias("features")))
    model = LogisticRegression(labelCol="label", regParam=strength, elasticNetParam=1.0, maxIter=200,
                               standardization=False).fit(train)
    names = num_names + helmert_names
    coefs = model.coefficients.toArray()
    kept = [(names[i], float(coefs[i])) for i in range(len(names)) if coefs[i] != 0.0]
    return spark.createDataFrame(kept, "feature string, coefficient double")


# Embeddings -----------------------------------------------------------------------------------

def embedding_classifier(embeddings: DataFrame, hidden: tuple[int, ...] = (256, 128), seed: int = SEED,
                         train_share: float = TRAIN_SHARE, positive_label: int = 0) -> DataFrame:
    """Feed-forward classifier d-256-128-2 on embedding vectors for
    ``label == positive_label`` against the rest, fitted on a seeded share of
    rows with a label; every row gets a probability and a prediction (null
    when its vector is missing, has missing entries or the wrong length)."""
    emb = F.col("embedding")
    dim = embeddings.where(emb.isNotNull()).agg(F.mode(F.size(emb))).first()[0]
    complete = emb.isNotNull() & (F.size(emb) == F.lit(dim)) & F.forall(emb, lambda v: v.isNotNull())
    rows = embeddings.select("vec_id", "embedding", "label", complete.alias("_ok"))
    usable = rows.where("_ok").select(
        "vec_id", array_to_vector(F.col("embedding").cast("array<double>")).alias("features"),
        (F.col("label") == positive_label).cast("double").alias("target"),
        ((uniform(seed, "vec_id") < train_share) & F.col("label").isNotNull()).alias("is_train"))
    train = right_size(usable.where("is_train").withColumn("_val", uniform(seed + 1, "vec_id") < 0.2))
    proba = churn_1()

    def fit(rows: DataFrame, iters: int):
        return MultilayerPerceptronClassifier(featuresCol="features", labelCol="target", layers=[dim, *hidden, 2],
                                              maxIter=iters, seed=seed, blockSize=128).fit(rows)

    # Spark's perceptron has no weight penalty, so the number of solver
    # iterations is chosen by accuracy on a seeded validation share of the
    # training rows (ties to fewer iterations), then refitted on all of them.
    def val_accuracy(iters: int) -> float:
        scored = fit(train.where(~F.col("_val")), iters).transform(train.where("_val"))
        return scored.agg(F.avg(((proba > 0.5).cast("double") == F.col("target")).cast("double"))).first()[0] or 0.0

    best_iters = max(ITERATION_CHOICES, key=lambda it: (val_accuracy(it), -it))
    model = fit(train, best_iters)
    train.unpersist()
    scored = model.transform(usable).select("vec_id", proba.alias("proba"),
                                            (proba > 0.5).cast("int").alias("predicted"))
    missing = rows.where(~F.col("_ok")).select("vec_id", F.lit(None).cast("double").alias("proba"),
                                               F.lit(None).cast("int").alias("predicted"))
    return scored.unionByName(missing)


# Next basket ----------------------------------------------------------------------------------

def feature_columns(table: DataFrame) -> list[str]:
    skip = {baskets.USER, baskets.ITEM, "target"}
    return [f.name for f in table.schema.fields if f.name not in skip
            and f.dataType.typeName() in ("integer", "long", "double", "float", "short", "boolean")]


def churn_model_job(spark, root):
    return churn_model(spark, root)


def boosted_trees_fit_job(spark, root):
    return boosted_trees_fit(spark, root)


def select_by_l1_job(spark, root):
    return select_by_l1(spark, root)


def embedding_classifier_job(spark, root):
    return embedding_classifier(read_table(spark, root, "embeddings"))


def boosting_curves(spark: SparkSession, root: str, folds: int = 3, rounds: int = 30, seed: int = SEED
                    ) -> DataFrame:
    """Validation log-loss of boosted trees after each round on the
    next-basket training table: per round the mean and deviation over folds
    (buyers are assigned to folds by a seeded hash, so a buyer's pairs stay
    together), and whether the round has the lowest mean."""
    import numpy as np
    log = read_table(spark, root, "basket_log")
    table = baskets.reorder_feature_table(baskets.trim_heavy_users(log))
    features = feature_columns(table)
    assembled = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(table)
    data = right_size(assembled.select("features", F.col("target").cast("double").alias("label"),
                                       F.pmod(F.xxhash64(F.lit(seed), F.col(baskets.USER)), F.lit(folds))
                                       .alias("fold")))
    curves = []
    for k in range(folds):
        model = GBTClassifier(maxIter=rounds, maxDepth=5, seed=seed).fit(data.where(F.col("fold") != k))
        curves.append(model.evaluateEachIteration(data.where(F.col("fold") == k)))
    data.unpersist()
    arr = np.array(curves)
    mean, std = arr.mean(axis=0), arr.std(axis=0, ddof=1) if folds > 1 else np.zeros(arr.shape[1])
    best = int(np.argmin(mean))
    rows = [(i + 1, float(mean[i]), float(std[i]), i == best) for i in range(arr.shape[1])]
    return spark.createDataFrame(rows, "round int, mean_loss double, std_loss double, is_best boolean")


SAMPLERS = ("none", "class_weight", "undersample", "oversample")


def resample(train: DataFrame, strategy: str, seed: int = SEED) -> DataFrame:
    """Training-fold resampling: class weights, random undersampling of the
    majority class, or oversampling of the minority class, whose rows stay and
    are drawn again, some more often than others, until the classes are about
    equal. Draws come from hashes of (seed, record_id); ``w`` counts a row's copies."""
    n1, n0 = train.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if strategy == "none":
        return train.withColumn("w", F.lit(1.0))
    if strategy == "class_weight":
        total = n1 + n0
        return train.withColumn("w", F.when(F.col("label") == 1, total / (2 * n1)).otherwise(total / (2 * n0)))
    if strategy == "undersample":
        keep = (F.col("label") == 1) | (uniform(seed, "record_id") < n1 / max(n0, 1))
        return train.where(keep).withColumn("w", F.lit(1.0))
    if strategy == "oversample":
        extra = max(0, round(n0 / max(n1, 1)) - 1)
        again = F.aggregate(F.sequence(F.lit(1), F.lit(extra)), F.lit(0),
                            lambda drawn, i: drawn + poisson1(uniform(seed, F.col("record_id"), i))) if extra else F.lit(0)
        return train.withColumn("w", F.when(F.col("label") == 1, 1.0 + again).otherwise(1.0))
    raise ValueError(strategy)


def cross_validate_samplers(spark: SparkSession, root: str, strategies: tuple[str, ...] = SAMPLERS,
                            folds: int = churn.FOLDS) -> DataFrame:
    """Mean and deviation of cross-validated ROC-AUC of a logistic model for
    each resampling strategy; resampling touches training folds only."""
    import numpy as np
    data = ChurnData(spark, root)
    train_rows = right_size(_fill_text(data.train, data.text))
    prep = Pipeline(stages=churn_preparation(data.numeric, data.text, one_hot=True)).fit(train_rows)
    x = right_size(prep.transform(train_rows).select("record_id", "features", "label", "fold"))
    evaluator = BinaryClassificationEvaluator(numBins=0, labelCol="label")
    out = []
    for strategy in strategies:
        aucs = []
        for k in range(folds):
            fit_rows = resample(x.where(F.col("fold") != k), strategy)
            model = LogisticRegression(labelCol="label", weightCol="w", regParam=0.01, maxIter=100).fit(fit_rows)
            aucs.append(evaluator.evaluate(model.transform(x.where(F.col("fold") == k))))
        out.append((strategy, float(np.mean(aucs)), float(np.std(aucs, ddof=1))))
    x.unpersist()
    train_rows.unpersist()
    return spark.createDataFrame(out, "strategy string, mean_auc double, std_auc double")


def boosting_curves_job(spark, root):
    return boosting_curves(spark, root)


def cross_validate_samplers_job(spark, root):
    return cross_validate_samplers(spark, root)


def prepared_churn_features(spark: SparkSession, root: str) -> DataFrame:
    """Training rows as (record_id, features, label, fold), preparation fitted
    on the training rows, cached and right-sized for repeated fits."""
    data = ChurnData(spark, root)
    train_rows = right_size(_fill_text(data.train, data.text))
    prep = Pipeline(stages=churn_preparation(data.numeric, data.text, one_hot=True)).fit(train_rows)
    x = right_size(prep.transform(train_rows).select("record_id", "features", "label", "fold"))
    train_rows.unpersist()
    return x


def feature_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the prepared churn training matrix (vector plus slot names) to
    the checkpoint folder, read it back and return its non-zero slots by
    name: the feature store other jobs read instead of re-preparing."""
    from tidemark.sources.features import named_slots, read_feature_matrix, write_feature_matrix
    x = prepared_churn_features(spark, root)
    path = model_path(spark, "churn_features")
    write_feature_matrix(x.select("record_id", "label", "features"), path)
    x.unpersist()
    return named_slots(read_feature_matrix(spark, path), "record_id")


def feature_store_roundtrip_job(spark, root):
    return feature_store_roundtrip(spark, root)
