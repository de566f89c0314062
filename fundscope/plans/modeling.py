"""Approval models: feature sets, boosted-tree cross-validation, fold-averaged scoring, feature
importance and submission files.

Feature rows are one per application, keyed by ``id``; dense columns come straight from column
expressions and joins on ``id``, sparse text blocks from long-form TF-IDF weights. Training uses
Spark ML's ``GBTClassifier`` (distributed per boosting round), with folds trained concurrently from
a small thread pool on the driver, each as its own set of Spark jobs; for wide sparse vectors
``operators.sparse_trees`` grows the trees of all folds together.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions import dates as dt
from fundscope.functions import text as tx
from fundscope.operators import encoders as enc
from fundscope.operators import rollups as ru
from fundscope.operators import sparse_trees
from fundscope.operators import textfeatures as tf
from fundscope.operators.stats import rank_auc
from fundscope.operators.vectors import assemble, feature_index, sparse_vectors
from fundscope.session import checkpoint_root, work_dir
from fundscope.sources import stage, tables

log = logging.getLogger(__name__)

TEXT_COLUMNS = {"title": "project_title", "essay_1": "project_essay_1", "essay_2": "project_essay_2",
                "essay_3": "project_essay_3", "essay_4": "project_essay_4", "summary": "project_resource_summary"}
ROLLUP_FEATURES = ["price_count", "price_sum", "price_min", "price_max", "price_range", "price_mean",
                   "mean_price", "quantity_sum", "quantity_min", "quantity_max", "quantity_mean"]
CODE_COLUMNS = ["teacher_id", "teacher_prefix", "school_state", "project_grade_category",
                "project_subject_categories", "project_subject_subcategories"]
DATE_FEATURES = ["year", "month", "day", "weekday", "hour", "minute", "epoch"]

# Boosted-tree settings of the tuned jobs: learning rate 0.025, at most 100 rounds, 85 % row and
# feature sampling, depth 4, and at least 20 rows per leaf (the usual leaf-size floor of
# leaf-wise boosting libraries, which the tuned settings leave at its default).
TUNED_GBT = {"stepSize": 0.025, "maxIter": 100, "subsamplingRate": 0.85,
             "featureSubsetStrategy": "0.85", "maxDepth": 4, "minInstancesPerNode": 20}
# The stand-alone job bounds trees by 31 leaves rather than by depth; depth 5 (at most 32 leaves)
# is the closest level-wise bound.
FOLD_GBT = dict(TUNED_GBT, maxDepth=5)
# Vectors with more features than this hold text terms, few of which are set in a row.
WIDE = 256


def _essay(prefix: str = "project_essay_") -> F.Column:
    return tx.join_essays(*[f"{prefix}{i}" for i in range(1, 5)])


def text_and_date_features(apps: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per application: text lengths and blank word counts, date fields and epoch, beside the
    categorical columns as they are. Copies of an application give equal numbers, so repeated rows of
    ``apps`` are removed here, after its texts have become numbers, and no text is shuffled."""
    ts = "project_submitted_datetime"
    stats = []
    names = []
    for short, col in list(TEXT_COLUMNS.items()) + [("project_essay", None)]:
        c = _essay() if col is None else F.col(col)
        stats += [tx.char_length(c).alias(f"{short}_len"), tx.blank_word_count(c).alias(f"{short}_wc")]
        names += [f"{short}_len", f"{short}_wc"]
    base = apps.select("id", "split", "project_is_approved", *CODE_COLUMNS, *stats,
                       F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
                       F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour"), F.minute(ts).alias("minute"),
                       dt.epoch_nanos(ts).cast("double").alias("epoch"))
    return base if apps.isStreaming else tables.distinct_on_id(base), names + DATE_FEATURES


def fit_category_codes(apps: DataFrame) -> DataFrame:
    """Dictionary ``(column_name, value, code)`` of the six categorical columns of ``apps``."""
    return enc.fit_codes(enc.unpivot(apps, {c: tx.nan_if_null(c) for c in CODE_COLUMNS}))


def add_category_codes(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``rows`` with a code in place of each categorical column, null for values not in ``dictionary``."""
    if rows.isStreaming:
        # A stream is joined to each column's fixed dictionary (stream-static joins, no state).
        out = rows
        for c in CODE_COLUMNS:
            d = dictionary.where(F.col("column_name") == c).select(
                F.col("value").alias(f"_{c}_v"), F.col("code").alias(f"{c}_code"))
            out = out.join(d, tx.nan_if_null(out[c]) == d[f"_{c}_v"], "left").drop(f"_{c}_v")
        return out.drop(*CODE_COLUMNS)
    long_codes = enc.unpivot(rows, {c: tx.nan_if_null(c) for c in CODE_COLUMNS}).join(
        dictionary, ["column_name", "value"], "left")
    wide_codes = long_codes.groupBy("id").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("code"))).alias(f"{c}_code") for c in CODE_COLUMNS])
    return rows.join(wide_codes, "id", "left").drop(*CODE_COLUMNS)


def fitted_features(apps: DataFrame, rollup: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per-application dense features with a given resource rollup (null without lines) and given
    label codes."""
    base, names = text_and_date_features(apps)
    rows = add_category_codes(base, dictionary).join(rollup.select("id", *ROLLUP_FEATURES), "id", "left")
    return rows, names + ROLLUP_FEATURES + [f"{c}_code" for c in CODE_COLUMNS]


def dense_features(apps: DataFrame, resources: DataFrame, code_source: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Per-application dense features: text lengths and blank word counts, date fields and epoch,
    the resource rollup (null without lines) and label codes of six categorical columns.

    ``code_source`` is the application set the codes are fitted on (default: ``apps``).
    """
    roll = ru.resource_rollup(resources).select("id", *ROLLUP_FEATURES)
    dictionary = fit_category_codes(code_source if code_source is not None else apps)
    if apps.isStreaming:
        # The static sides of a stream-static join are re-evaluated for every micro-batch; they
        # are stored once (reliably, in the shared checkpoint folder) so each batch joins stored
        # rows instead of recomputing the rollup and the dictionaries.
        checkpoint_root(apps.sparkSession)
        roll = roll.checkpoint(eager=True)
        dictionary = dictionary.checkpoint(eager=True)
    return fitted_features(apps, roll, dictionary)


def application_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.application_rows(tables.train_applications(spark, base_dir), tables.test_applications(spark, base_dir))


def baseline_frame(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """Assembled baseline features ``(id, split, label, features)`` and the feature names."""
    dense, names = dense_features(application_rows(spark, base_dir), tables.resources(spark, base_dir))
    framed = assemble(dense, names).select("id", "split", F.col("project_is_approved").alias("label"), "features")
    return framed, names


def tfidf_frame(spark: SparkSession, base_dir: str, docs: DataFrame, sizes: dict[str, int]) -> tuple[DataFrame, list[str]]:
    """Baseline dense features followed by a sparse TF-IDF block of the given texts and sizes."""
    dense, names = dense_features(application_rows(spark, base_dir), tables.resources(spark, base_dir))
    weights = tf.tfidf(docs, sizes).select("id", F.concat_ws(":", "text_column", "term").alias("feature"),
                                           F.col("weight").alias("value"))
    index = feature_index(weights.select("feature")).cache()
    vocab = [r["feature"] for r in index.orderBy("idx").collect()]
    ids = application_rows(spark, base_dir).select("id").distinct()
    joined = dense.join(sparse_vectors(ids, weights, index, len(vocab)), "id")
    framed = assemble(joined, names, "sparse", sparse_size=len(vocab)).select(
        "id", "split", F.col("project_is_approved").alias("label"), "features")
    return framed, names + vocab


def gbt(params: dict | None = None, **extra) -> GBTClassifier:
    """A boosted-tree binary classifier on ``features`` / ``label`` with the given settings."""
    p = dict(params or {})
    p.update(extra)
    return GBTClassifier(featuresCol="features", labelCol="label", seed=7, **p)


def stored_model(spark: SparkSession, path: str, fit: Callable[[], GBTClassificationModel], reuse: bool = True) -> GBTClassificationModel:
    """The model stored at ``path`` when a complete copy exists, else the result of ``fit``, stored there
    (the ``_SUCCESS`` marker is written after the model, so a stop half-way leaves no reusable copy)."""
    if reuse and stage.is_complete(spark, path):
        return GBTClassificationModel.load(os.path.join(path, "model"))
    model = fit()
    model.write().overwrite().save(os.path.join(path, "model"))
    fs, p = stage.fs_path(spark, os.path.join(path, "_SUCCESS"))
    fs.create(p, True).close()
    return model


def positive_probability(model, rows: DataFrame) -> DataFrame:
    """``(id, prob)``: the model's probability of approval."""
    return model.transform(rows).select("id", vector_to_array("probability")[1].alias("prob"))


def auc_by_round(model: GBTClassificationModel, held: DataFrame) -> list[float | None]:
    """The rank AUC on the rows ``held`` (features, label) after each boosting round of one fitted model.

    All trees score the rows in one pass; a row's margin after a round is the sum of its trees so far.
    """
    scored = held.select("features", "label")
    for i, tree in enumerate(model.trees):
        scored = tree.copy().setPredictionCol(f"tree_{i}").transform(scored)
    steps = F.array(*[F.col(f"tree_{i}") * w for i, w in enumerate(model.treeWeights)])
    rounds = F.sequence(F.lit(1), F.size("steps"))
    margins = F.transform(rounds, lambda n: F.reduce(F.slice("steps", 1, n), F.lit(0.0), lambda a, b: a + b))
    long = scored.select("label", steps.alias("steps")).select("label", F.posexplode(margins).alias("round", "score"))
    found = {int(x["feature"]): x["auc"] for x in rank_auc(long.select(F.col("round").cast("string").alias("feature"), "score", "label")).collect()}
    return [found.get(i) for i in range(len(model.treeWeights))]


def stopping_round(aucs: list[float | None], patience: int) -> int:
    """The number of rounds to keep when training stops after ``patience`` rounds without a better AUC."""
    best = 0
    for i, auc in enumerate(aucs):
        if (auc or 0) > (aucs[best] or 0):
            best = i
        if i - best >= patience:
            break
    return best + 1


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it was after ``rounds`` boosting rounds."""
    gateway = SparkSession.active().sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(model.trees[:rounds], model.treeWeights[:rounds], strict=True)):
        trees[i], weights[i] = tree._java_obj, float(weight)
    return model._copyValues(GBTClassificationModel(ml.classification.GBTClassificationModel(model.uid, trees, weights)))


def fit_until_stopped(train: DataFrame, held: DataFrame, params: dict, patience: int) -> GBTClassificationModel:
    """A boosted-tree model of the rounds up to the best AUC on ``held`` that ``patience`` further rounds do not
    beat. All rounds are fitted, so a patience of as many or more changes nothing."""
    return cut_when_stopped(gbt(params).fit(train), held, patience)


def cut_when_stopped(model: GBTClassificationModel, held: DataFrame, patience: int) -> GBTClassificationModel:
    """The rounds of a fitted model that ``fit_until_stopped`` keeps."""
    if patience >= len(model.treeWeights):
        return model
    return first_rounds(model, stopping_round(auc_by_round(model, held), patience))


def training_rows(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder once and read back, for the many passes of training.

    Each part of the rows sends the statistics of all features in every pass. A shuffle may leave many small
    parts, for which that takes far longer than going over their rows; files are read in about as many parts
    as there are cores, and in more only when they are large.
    """
    return stage.materialize(rows, os.path.join(work_dir(rows.sparkSession, "training"), "rows"), reuse=False)


def fit_folds(data: DataFrame, folds: list[int | None], params: dict | None = None,
              parallelism: int = 11) -> dict[int | None, GBTClassificationModel]:
    """For each of ``folds`` a boosted-tree model trained on the rows of ``data`` (features, label, fold) in the other
    folds; for None, one trained on all rows."""
    first = data.select("features").first() if folds else None
    if first and len(first["features"]) > WIDE:
        return sparse_trees.fit_folds(data, folds, gbt(params))

    def fit(k: int | None) -> GBTClassificationModel:
        return gbt(params).fit(data if k is None else data.where(F.col("fold") != k))

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(folds)))) as pool:
        return dict(zip(folds, pool.map(fit, folds), strict=True))


def fold_aucs(models: dict[int, GBTClassificationModel], data: DataFrame) -> list[tuple[int, float | None]]:
    """The rank AUC of each fold's model on the rows of ``data`` (features, label, fold) in that fold."""
    scored = [model.transform(data.where(F.col("fold") == k)).select(
        F.lit(k).alias("feature"), vector_to_array("probability")[1].alias("score"), "label") for k, model in models.items()]
    found = {r["feature"]: r["auc"] for r in rank_auc(reduce(DataFrame.unionByName, scored)).collect()}
    return [(k, found.get(k)) for k in models]


def cross_validate(train: DataFrame, folds: DataFrame, params: dict | None = None,
                   parallelism: int = 11) -> list[tuple[int, float]]:
    """Per-fold rank AUC of models trained on the other folds; folds train concurrently."""
    scores, _ = cross_validate_and_refit(train, folds, params, parallelism=parallelism)
    return scores


def cross_validate_and_refit(train: DataFrame, folds: DataFrame, params: dict | None = None,
                             score_rows: DataFrame | None = None,
                             parallelism: int = 11) -> tuple[list[tuple[int, float]], DataFrame | None]:
    """Per-fold rank AUC, and (when ``score_rows`` is given) the ``(id, prob)`` of a model refit on
    all of ``train``. The fold fits and the refit are independent, so all of them run
    concurrently: a boosting round is a handful of small Spark jobs, and interleaving the fits
    keeps the executors busy while each fit waits on its own jobs."""
    data = training_rows(train.join(folds.select("id", "fold"), "id", "left"))
    fold_ids = sorted(r["fold"] for r in data.where("fold IS NOT NULL").select("fold").distinct().collect())
    models = fit_folds(data, fold_ids + ([None] if score_rows is not None else []), params, parallelism)
    refit = models.pop(None, None)
    scores = fold_aucs(models, data)
    for k, auc in scores:
        log.info("fold %d AUC %.4f", k, auc if auc is not None else float("nan"))
    probs = positive_probability(refit, score_rows) if refit else None
    return scores, probs


def summarize(scores: list[tuple[int, float]]) -> tuple[float, float]:
    vals = [a for _, a in scores if a is not None]
    mean = sum(vals) / len(vals)
    std = (sum((a - mean) ** 2 for a in vals) / len(vals)) ** 0.5
    return round(mean, 3), round(std, 3)


def submission_name(mean: float, std: float, when: _dt.datetime | None = None) -> str:
    """``dd_mm_yy_HHMM_<mean>_<std>.csv``."""
    w = when or _dt.datetime.now()
    return f"{w.strftime('%d_%m_%y_%H%M')}_{mean}_{std}.csv"


def write_submission(template: DataFrame, probs: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Attach probabilities to every template id (null when missing) and write a headed CSV
    folder named ``name`` under ``out_dir``; returns the written rows."""
    sub = template.select("id").join(probs.select("id", F.col("prob").alias("project_is_approved")), "id", "left")
    path = os.path.join(out_dir, name)
    sub.write.mode("overwrite").option("header", True).csv(path)
    log.info("wrote submission %s", path)
    return sub.sparkSession.read.schema("id string, project_is_approved double").option("header", True).csv(path)


def submissions_dir(spark: SparkSession) -> str:
    return os.path.join(checkpoint_root(spark), "fundscope", "submissions")
