"""Credit default learning jobs: folds, cross-fitted predictions, importances, learner
comparisons, parameter search, learning curves and stacked ensembles.

All learners read one ``features`` vector assembled from encoded applicant columns and
learn ``label`` (the default flag). Folds are stratified by the label and come from the
portable hash of the applicant key, so every job here sees the same folds.
"""

from __future__ import annotations

import hashlib
import json
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import learners as L
from foldwise.operators.folds import stratified_kfold
from foldwise.operators.metrics import accuracy, roc_auc
from foldwise.operators.saved import StackedModel, load_fold_models, load_model, save_fold_models, score_folds
from foldwise.plans import credit_mart
from foldwise.plans.credit import KEY, applicants, application_fill_encode
from foldwise.session import checkpoint_root, ensure_checkpoint_dir, new_work_dir
from foldwise.sources.sinks import write_csv
from foldwise.sources.tables import read_table

log = logging.getLogger("foldwise")
LABEL = "target"
K = 4
SEED = 71


def credit_stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Each training applicant's fold in 0..3, stratified by the default label, seed 71."""
    train = read_table(spark, root, "application_train")
    return stratified_kfold(train.select(KEY, LABEL), [KEY], LABEL, K, SEED).select(KEY, "fold")


def _prepared(table: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Training rows with folds and features, and test rows with features, of the applicant columns alone."""
    feats = [c for c in table.columns if c not in (KEY, LABEL, "split")]
    train = table.where(F.col("split") == "train")
    train = stratified_kfold(train, [KEY], LABEL, K, SEED)
    train = train.withColumn("label", F.col(LABEL).cast("double")).withColumn("__key", F.col(KEY))
    test = table.where(F.col("split") == "test").withColumn("__key", F.col(KEY))
    tr = L.assemble(train, feats, [KEY, "__key", LABEL, "label", "fold"])
    te = L.assemble(test, feats, [KEY, "__key"])
    return tr, te, feats


def encoded_sets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str]]:
    return _prepared(application_fill_encode(spark, root))


def report(name: str, **values) -> None:
    log.warning("%s %s", name, json.dumps({k: (round(v, 6) if isinstance(v, float) else v) for k, v in values.items()}))


def oof_scores(oof: DataFrame) -> dict[str, float]:
    auc = roc_auc(oof, LABEL, "prob").first()["auc"]
    acc = accuracy(oof, LABEL, "label_pred").first()["accuracy"]
    return {"auc": auc, "accuracy": acc}


# ---------------------------------------------------------------- feature mart model

def default_model() -> L.RandomForest:
    """The default-risk learner: a shallow, wide forest.

    The mart has hundreds of mostly weak columns; shallow trees that each see a third
    of them, with a floor on leaf size, rank applicants more stably than deeper
    boosting, and all trees of all folds grow together in one pass per depth level.
    """
    return L.RandomForest(n_trees=200, depth=5, among="onethird", least=5, seed=SEED)


def mart_features(mart: DataFrame, values: credit_mart.MartValues) -> tuple[DataFrame, list[str]]:
    """Key, label, fold and one feature vector of every applicant, and the names of the vector's places."""
    dense = [c for c in mart.columns if c not in credit_mart.BESIDE and c != credit_mart.CATEGORIES]
    names = dense + credit_mart.category_names(values)
    sized = VectorSizeHint(inputCol=credit_mart.CATEGORIES, size=len(names) - len(dense), handleInvalid="optimistic").transform(mart)
    rows = VectorAssembler(inputCols=[*dense, credit_mart.CATEGORIES], outputCol=L.FEATURES, handleInvalid="keep").transform(sized)
    return rows.select(*[c for c in credit_mart.BESIDE if c in mart.columns], L.FEATURES), names


@dataclass
class DefaultModels:
    """The default model of every fold, what its features were fitted with, its out-of-fold predictions, and the feature rows of all applicants.

    ``rows`` are persisted; whoever fitted the models releases them.
    """

    models: list
    values: credit_mart.MartValues
    features: list[str]
    oof: DataFrame
    rows: DataFrame


def fit_default_models(spark: SparkSession, root: str) -> DefaultModels:
    """Folds join the narrow applicant rows, which are checkpointed before the mart grows wide.

    The mart is built once for both sides: test applicants have no label and no fold, so they train nothing.
    """
    ensure_checkpoint_dir(spark)
    values = credit_mart.fit_values(spark, root)
    apps = applicants(spark, root).join(credit_stratified_folds(spark, root), KEY, "left").checkpoint()
    rows, names = mart_features(credit_mart.build_feature_mart(spark, root, apps, values), values)
    of_train = lambda column: F.when(F.col("split") == "train", column)
    rows = rows.withColumns({"label": of_train(F.col(LABEL).cast("double")), "fold": of_train(F.col("fold"))}).persist(StorageLevel.MEMORY_AND_DISK)
    result = L.cross_fit(rows, [KEY, LABEL, "fold"], "label", default_model, K, L.classifier_output)
    return DefaultModels(result.models, values, names, result.oof, rows)


_RUNS = "path string, saved_at timestamp"


def saved_runs(spark: SparkSession, root: str) -> str:
    """Folder that lists the saved default models for the tables in ``root``."""
    return f"{checkpoint_root(spark)}/credit-default-models/{hashlib.md5(root.rstrip('/').encode()).hexdigest()[:16]}"


def latest_default_models(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest saved default models, None if there are none yet."""
    try:
        runs = spark.read.schema(_RUNS).json(saved_runs(spark, root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = runs.orderBy(F.desc("saved_at"), "path").first()
    return newest and newest.path


def credit_default_cv_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the 4 fold models' default probabilities for every test applicant; writes the submission.

    Out-of-fold accuracy and ROC AUC are logged. The fold models are saved with all that their features need, for later
    scoring, and the submission is written as CSV with a header.
    """
    fitted = fit_default_models(spark, root)
    report("credit_default_cv", **oof_scores(fitted.oof))
    work = new_work_dir(spark, "credit-default")
    fitted.values.save(spark, f"{work}/values")
    save_fold_models(spark, fitted.models, f"{work}/models")
    # The run is listed once all of it is saved, so that no one finds half of it.
    spark.createDataFrame([(work, datetime.now(UTC))], _RUNS).coalesce(1).write.mode("append").json(saved_runs(spark, root))
    test = fitted.rows.where("split = 'test'").select(KEY, L.FEATURES)
    sub = score_folds(fitted.models, test, KEY).select(KEY, F.col("prob").alias(LABEL)).checkpoint()
    fitted.rows.unpersist()
    write_csv(sub, f"{work}/submission")
    return sub


def score_saved_models(spark: SparkSession, root: str, apps: DataFrame, path: str) -> DataFrame:
    """(sk_id_curr, fold_probs, target) of applicants by the models and fitted values saved in ``path``; nothing is fitted.

    ``apps`` has the columns of an applicant table. Each applicant is scored alone; unknown text values get a score too.
    """
    values = credit_mart.MartValues.load(spark, f"{path}/values")
    models = load_fold_models(spark, f"{path}/models")
    rows, _ = mart_features(credit_mart.build_feature_mart(spark, root, apps, values), values)
    return score_folds(models, rows, KEY).select(KEY, "fold_probs", F.col("prob").alias(LABEL))


def credit_score_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """Default probabilities of all test applicants by the newest saved fold models, which are made first if there are none."""
    path = latest_default_models(spark, root)
    if path is None:
        credit_default_cv_predictions(spark, root)
        path = latest_default_models(spark, root)
    ensure_checkpoint_dir(spark)
    scored = score_saved_models(spark, root, read_table(spark, root, "application_test"), path).checkpoint()
    write_csv(scored.select(KEY, LABEL), f"{new_work_dir(spark, 'credit-scores')}/submission")
    return scored


def credit_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Feature-mart columns ranked by the fold models' normalized importances, averaged."""
    fitted = fit_default_models(spark, root)
    fitted.rows.unpersist()
    shares = [model.importances for model in fitted.models]
    mean = np.mean([share / (share.sum() or 1.0) for share in shares], axis=0)
    table = spark.createDataFrame(list(zip(fitted.features, mean.tolist())), "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return table.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- single learners

def _learner_cv(spark: SparkSession, root: str, make: Callable[[int], object], name: str) -> DataFrame:
    tr, _, _ = encoded_sets(spark, root)
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
    n = tr.count()
    result = L.cross_fit(tr, [KEY, LABEL, "fold"], "label", lambda: make(n), K, L.classifier_output)
    oof = result.oof.select(KEY, "fold", F.least(F.greatest(F.col("prob"), F.lit(0.0)), F.lit(1.0)).alias("prob"), LABEL)
    oof = oof.withColumn("label", (F.col("prob") > 0.5).cast("int"))
    report(name, **{"auc": roc_auc(oof, LABEL, "prob").first()["auc"]})
    tr.unpersist()
    return oof.select(KEY, "fold", "prob", "label")


def linear_classifier_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold probabilities of an L2 logistic regression (C = 1) on standardized features."""
    return _learner_cv(spark, root, lambda n: L.logistic(C=1.0, n_rows=n), "linear_classifier_cv")


def kernel_classifier_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold probabilities of an RBF-kernel classifier (gamma 0.1, C 10) via Fourier features."""
    return _learner_cv(spark, root, lambda n: L.KernelLearner(gamma=0.1, C=10.0, dim=200, seed=SEED), "kernel_classifier_cv")


def random_forest_classifier_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold probabilities of a Gini random forest (the shallow, wide default-risk forest)."""
    return _learner_cv(spark, root, lambda n: default_model(), "random_forest_classifier_cv")


def bagging_classifier_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold probabilities of trees bagged over seeded row and feature samples."""
    return _learner_cv(spark, root, lambda n: L.BaggingLearner(n_estimators=10, max_features=0.7, max_depth=4, seed=SEED, min_leaf=10), "bagging_classifier_cv")


def adaboost_classifier_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold probabilities of SAMME-boosted shallow trees."""
    return _learner_cv(spark, root, lambda n: L.AdaBoostClassifier(n_estimators=20, max_depth=2, seed=SEED), "adaboost_classifier_cv")


def gradient_boosted_classifier_cv(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold probabilities of gradient-boosted trees with logistic loss."""
    return _learner_cv(spark, root, lambda n: L.gradient_boosted(max_iter=40, max_depth=3, step=0.1, seed=SEED, subsample=0.8, min_leaf=10), "gradient_boosted_classifier_cv")


def misclassified_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training applicants whose out-of-fold boosted-tree label is wrong, most confident first."""
    oof = gradient_boosted_classifier_cv(spark, root)
    train = read_table(spark, root, "application_train").select(KEY, LABEL)
    wrong = oof.join(train, KEY, "inner").where(F.col("label") != F.col(LABEL))
    return wrong.select(KEY, LABEL, "label", "prob").orderBy(F.desc(F.abs(F.col("prob") - 0.5)), KEY)


# ---------------------------------------------------------------- parameter search

GRID_DEPTHS = (3, 5, 7)
GRID_RATES = (0.05, 0.1, 0.3)


def _pooled_accuracies(tr: DataFrame, makes: list[Callable[[], object]]) -> list[float]:
    """Pooled out-of-fold accuracy of every learner. The trees of all settings and folds grow together."""
    def score(make: Callable[[], object], models: list | None) -> float:
        result = L.cross_fit(tr, [KEY, LABEL, "fold"], "label", make, K, L.classifier_output, models=models)
        return accuracy(result.oof, LABEL, "label_pred").first()["accuracy"]

    fitted = L.fit_tree_settings(tr, [make() for make in makes], K)
    return L.fit_concurrently([lambda make=make, models=models: score(make, models) for make, models in zip(makes, fitted)], parallelism=3)


def grid_search_classifier(spark: SparkSession, root: str) -> DataFrame:
    """4-fold pooled accuracy of boosted trees at every (depth, rate) grid point; the best is refitted."""
    tr, _, _ = encoded_sets(spark, root)
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
    points = [(d, r) for d in GRID_DEPTHS for r in GRID_RATES]
    scores = _pooled_accuracies(tr, [lambda d=d, r=r: L.gradient_boosted(max_iter=20, max_depth=d, step=r, seed=SEED) for d, r in points])
    rows = [(d, r, acc) for (d, r), acc in zip(points, scores)]
    order = sorted(range(len(rows)), key=lambda i: (-rows[i][2], i))
    ranks = {i: pos + 1 for pos, i in enumerate(order)}
    best = rows[order[0]]
    refit = L.gradient_boosted(max_iter=20, max_depth=best[0], step=best[1], seed=SEED).fit(tr)
    work = new_work_dir(spark, "grid-search")
    refit.save(f"{work}/best-model")
    out = [(d, r, a, ranks[i]) for i, (d, r, a) in enumerate(rows)]
    return spark.createDataFrame(out, "max_depth int, learning_rate double, accuracy double, rank int")


def sample_space(rng: np.random.Generator) -> dict[str, object]:
    """One draw from mixed spaces: categorical, integer, uniform, stepped and log-uniform."""
    return {
        "learner": str(rng.choice(["gbt", "forest"])),
        "max_depth": int(rng.integers(2, 7)),
        "subsample": float(rng.uniform(0.6, 1.0)),
        "n_trees": int(rng.choice([10, 20, 30])),
        "learning_rate": float(math.exp(rng.uniform(math.log(0.02), math.log(0.3)))),
    }


def _from_params(p: dict[str, object]):
    if p["learner"] == "gbt":
        return L.gradient_boosted(max_iter=p["n_trees"], max_depth=p["max_depth"], step=p["learning_rate"], seed=SEED, subsample=p["subsample"])
    return L.random_forest(num_trees=p["n_trees"], max_depth=p["max_depth"], seed=SEED, subsample=p["subsample"])


def random_search_tuning(spark: SparkSession, root: str, n_trials: int = 8, seed: int = SEED) -> DataFrame:
    """Seeded parameter draws scored by pooled 4-fold accuracy; a trial table; the best is refitted."""
    tr, _, _ = encoded_sets(spark, root)
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
    rng = np.random.default_rng(seed)
    draws = [sample_space(rng) for _ in range(n_trials)]
    scores = _pooled_accuracies(tr, [lambda p=p: _from_params(p) for p in draws])
    trials = [(t, p, acc) for t, (p, acc) in enumerate(zip(draws, scores))]
    best = min(trials, key=lambda x: (-x[2], x[0]))
    model = _from_params(best[1]).fit(tr)
    work = new_work_dir(spark, "random-search")
    model.save(f"{work}/best-model")
    rows = [(t, {k: str(v) for k, v in p.items()}, acc, t == best[0]) for t, p, acc in trials]
    return spark.createDataFrame(rows, "trial int, params map<string,string>, accuracy double, best boolean")


def learning_curve(spark: SparkSession, root: str, rounds: int = 60, patience: int = 10) -> DataFrame:
    """Training and validation log loss per boosting round, with early stopping and the best round.

    Validation rows are one training fold; the model never sees them while fitting. All rounds are fitted and
    listed; ``before_stop`` marks those up to the end of ``patience`` rounds without a better validation loss.
    """
    tr, _, _ = encoded_sets(spark, root)
    data = tr.withColumn("__valid", F.col("fold") == 0).persist(StorageLevel.MEMORY_AND_DISK)
    gbt = GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=4, stepSize=0.1, seed=SEED)
    model = gbt.fit(data.where(~F.col("__valid")))
    train_loss = model.evaluateEachIteration(data.where(~F.col("__valid")))
    valid_loss = model.evaluateEachIteration(data.where(F.col("__valid")))
    best, best_loss, since = 0, float("inf"), 0
    for i, v in enumerate(valid_loss):
        if v < best_loss - 1e-12:
            best, best_loss, since = i, v, 0
        else:
            since += 1
            if since >= patience:
                break
    stopped = min(len(valid_loss), best + patience + 1)
    rows = [(i + 1, float(train_loss[i]), float(valid_loss[i]), i == best, i < stopped) for i in range(len(valid_loss))]
    return spark.createDataFrame(rows, "round int, train_loss double, valid_loss double, best boolean, before_stop boolean")


# ---------------------------------------------------------------- stacking

def _member_factories(n: int) -> dict[str, Callable[[], object]]:
    return {
        "logistic": lambda: L.logistic(C=1.0, n_rows=n),
        "forest": lambda: L.random_forest(num_trees=40, max_depth=6, seed=SEED),
        "boosted": lambda: L.gradient_boosted(max_iter=30, max_depth=4, step=0.1, seed=SEED),
        "adaboost": lambda: L.AdaBoostClassifier(n_estimators=15, max_depth=2, seed=SEED),
    }


def _level(train: DataFrame, test: DataFrame, members: dict[str, Callable[[], object]], value: str) -> tuple[DataFrame, DataFrame, dict]:
    """Cross-fit each member; out-of-fold values for train rows, fold means for test rows, one column each."""
    oof_cols, test_cols, scores = None, None, {}
    fitted = L.cross_fit_members(train, test, members, [KEY, LABEL, "label", "fold"], K, L.classifier_output, [KEY])
    for name, res in fitted.items():
        col = F.col("label_pred").cast("double") if value == "label" else F.col("prob")
        o = res.oof.select(KEY, col.alias(name))
        t = res.test.groupBy(KEY).agg(F.avg(col).alias(name))
        scores[name] = accuracy(res.oof, LABEL, "label_pred").first()["accuracy"]
        oof_cols = o if oof_cols is None else oof_cols.join(o, KEY)
        test_cols = t if test_cols is None else test_cols.join(t, KEY)
    return oof_cols, test_cols, scores


def stacked_ensemble_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Three-level stack: four classifiers, then two, then a final cross-fitted logistic model.

    Each level learns only from the previous level's out-of-fold hard labels (test rows
    see the mean of the fold models' labels); all levels share one fold column; each
    level's predictions are checkpointed to the shared folder to cut the lineage.
    """
    ensure_checkpoint_dir(spark)
    tr, te, _ = encoded_sets(spark, root)
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
    n = tr.count()
    base = tr.select(KEY, LABEL, "label", "fold")
    levels = [_member_factories(n),
              {"logistic2": lambda: L.logistic(C=1.0, n_rows=n), "boosted2": lambda: L.gradient_boosted(max_iter=20, max_depth=3, seed=SEED)}]
    cur_tr, cur_te = tr, te
    for depth, members in enumerate(levels, start=1):
        oof, tst, scores = _level(cur_tr, cur_te, members, "label")
        report(f"stack_level_{depth}", **scores)
        oof = oof.checkpoint()
        tst = tst.checkpoint()
        cols = list(members)
        cur_tr = L.assemble(base.join(oof, KEY), cols, [KEY, LABEL, "label", "fold"])
        cur_te = L.assemble(tst, cols, [KEY])
    final = L.cross_fit(cur_tr, [KEY, LABEL, "label", "fold"], "label", lambda: LogisticRegression(labelCol="label"),
                        K, L.classifier_output, test=cur_te, test_keep=[KEY])
    report("stack_final", accuracy=accuracy(final.oof, LABEL, "label_pred").first()["accuracy"])
    votes = final.test.groupBy(KEY).agg(F.avg(F.col("label_pred").cast("double")).alias("__v"))
    sub = votes.select(KEY, (F.col("__v") > 0.5).cast("int").alias(LABEL))
    write_csv(sub, f"{new_work_dir(spark, 'stacked-classifier')}/submission")
    return sub


def stack_refit_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Final logistic model on members' out-of-fold probabilities; members refitted on all rows and saved."""
    tr, te, _ = encoded_sets(spark, root)
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
    n = tr.count()
    factories = _member_factories(n)
    members = {"logistic": factories["logistic"], "forest": default_model, "adaboost": factories["adaboost"]}
    oof, _, _ = _level(tr, te, members, "prob")
    oof = oof.persist(StorageLevel.MEMORY_AND_DISK)
    cols = list(members)
    meta = L.assemble(tr.select(KEY, LABEL, "label", "fold").join(oof, KEY), cols, [KEY, LABEL, "label", "fold"])
    stack_cv = L.cross_fit(meta, [KEY, LABEL, "fold"], "label", lambda: LogisticRegression(labelCol="label"), K, L.classifier_output)
    member_auc = {c: roc_auc(oof.join(tr.select(KEY, LABEL), KEY), LABEL, c).first()["auc"] for c in cols}
    report("stack_refit", stack_auc=roc_auc(stack_cv.oof, LABEL, "prob").first()["auc"], **member_auc)
    path = f"{new_work_dir(spark, 'stack-refit')}/model"
    refitted = L.fit_concurrently([lambda make=make: make().fit(tr) for make in members.values()])
    StackedModel(refitted, LogisticRegression(labelCol="label").fit(meta)).save(path)
    for table in (tr, oof):
        table.unpersist()
    # The scores come from the model as it was saved, so what is kept is what was judged.
    out = load_model(spark, path).transform(te)
    p = L.positive_probability()
    return out.select(KEY, p.alias("prob"), (p > 0.5).cast("int").alias("label"))


KNN_FEATURES = ["amt_income_total", "amt_credit", "days_birth"]


def knn_classifier(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Majority label of each test applicant's 3 nearest training applicants in standardized space."""
    from foldwise.operators import clean
    from foldwise.operators.neighbors import knn

    ensure_checkpoint_dir(spark)
    train = read_table(spark, root, "application_train")
    test = read_table(spark, root, "application_test")
    complete = lambda df: df.where(F.col(KNN_FEATURES[0]).isNotNull() & F.col(KNN_FEATURES[1]).isNotNull() & F.col(KNN_FEATURES[2]).isNotNull())
    train, test = complete(train), complete(test)
    scaler = clean.fit_standardize(train, KNN_FEATURES)
    tr = scaler.transform(train.select(KEY, LABEL, *KNN_FEATURES))
    te = scaler.transform(test.select(KEY, *KNN_FEATURES))
    found = knn(tr, te, KEY, KNN_FEATURES, k, carry=[LABEL])
    votes = F.aggregate(F.col("neighbors"), F.lit(0.0), lambda a, r: a + r[LABEL].cast("double"))
    prob = votes / F.size("neighbors")
    return found.select(KEY, F.transform("neighbors", lambda r: r[KEY]).alias("neighbors"), prob.alias("prob"),
                        (prob > 0.5).cast("int").alias("label"))
