"""Models and fitted values that are saved, loaded and scored with; the feature mart that they read."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from foldwise.operators import clean, saved
from foldwise.operators import learners as L
from foldwise.plans import credit, credit_models
from foldwise.sources.tables import read_table


@pytest.fixture(scope="module")
def labelled(spark):
    # made-up rows: the label follows the first feature, with every ninth row turned round
    rows = [(i, i, float((i % 10 > 4) != (i % 9 == 0)), i % 3, float(i % 10), float(i % 7)) for i in range(120)]
    table = spark.createDataFrame(rows, "id long, __key long, label double, fold int, a double, b double")
    return L.assemble(table, ["a", "b"], ["id", "__key", "label", "fold"])


@pytest.mark.parametrize("learner", [
    L.KernelLearner(dim=12), L.KernelLearner(dim=12, task="regression"), L.BaggingLearner(n_estimators=2), L.AdaBoostClassifier(n_estimators=3),
    L.AdaBoostRegressor(n_estimators=2, max_depth=2),
], ids=lambda learner: type(learner).__name__)
def test_models_of_models_predict_the_same_once_loaded(spark, labelled, tmp_path, learner):
    model = learner.fit(labelled)
    model.save(f"{tmp_path}/model")
    again = saved.load_model(spark, f"{tmp_path}/model")
    assert type(again) is type(model) and saved.model_size(again) == saved.model_size(model) > 0
    before, after = (m.transform(labelled).select("id", "prediction").orderBy("id").collect() for m in (model, again))
    assert before == after


def test_fold_models_score_as_before_and_only_whole(spark, labelled, tmp_path):
    persisted = spark.sparkContext._jsc.getPersistentRDDs().size()
    result = L.cross_fit(labelled, ["id", "label", "fold"], "label", lambda: LogisticRegression(regParam=0.1), 3, L.classifier_output)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == persisted
    path = f"{tmp_path}/folds"
    saved.save_fold_models(spark, result.models, path)
    rows = saved.score_folds(saved.load_fold_models(spark, path), labelled, "id").orderBy("id").collect()
    expected = np.array([[row.probability[1] for row in model.transform(labelled).orderBy("id").collect()] for model in result.models]).T
    assert np.allclose([row.fold_probs for row in rows], expected) and np.allclose([row.prob for row in rows], expected.mean(1))
    shutil.rmtree(f"{path}/fold-1")
    with pytest.raises(Exception, match="fold-1"):
        saved.load_fold_models(spark, path)
    shutil.copytree(f"{path}/fold-0", f"{path}/fold-1")
    saved.load_fold_models(spark, path)
    LogisticRegression().fit(L.assemble(labelled.select("label", F.lit(1).alias("c")), ["c"], ["label"])).save(f"{path}/other")
    shutil.rmtree(f"{path}/fold-1")
    shutil.copytree(f"{path}/other", f"{path}/fold-1")
    with pytest.raises(ValueError, match="incomplete"):
        saved.load_fold_models(spark, path)


def test_a_stack_is_saved_as_one_model(spark, labelled, tmp_path):
    members = [LogisticRegression(regParam=0.1).fit(labelled), L.BaggingLearner(n_estimators=2).fit(labelled)]
    rows, names = saved.with_probabilities(members, labelled)
    final = LogisticRegression().fit(L.assemble(rows, names, ["id", "label"]))
    expected = final.transform(L.assemble(rows, names, ["id"])).orderBy("id").select("probability").collect()
    saved.StackedModel(members, final).save(f"{tmp_path}/stack")
    found = saved.load_model(spark, f"{tmp_path}/stack").transform(labelled)
    assert found.orderBy("id").select("probability").collect() == expected and "features" in found.columns


def test_label_codes_are_the_same_once_loaded(spark, tmp_path):
    df = spark.createDataFrame([(f"v{i % 50}é", "x" if i % 2 else None) for i in range(200)], "many string, few string")
    new = df.unionByName(spark.createDataFrame([("unseen", "unseen")], df.schema))
    for cap in (10, 1000):
        encoder = clean.fit_label_encoder(df, cap=cap)
        encoder.save(spark, f"{tmp_path}/{cap}")
        again = clean.LabelEncoderModel.load(spark, f"{tmp_path}/{cap}")
        assert sorted(again.transform(new).collect()) == sorted(encoder.transform(new).collect())


@pytest.fixture(scope="module")
def many_values(spark, tiny, tmp_path_factory) -> str:
    """The tables with a made-up bureau table that has 20,000 credit types."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(tiny):
        if name != "bureau.parquet":
            os.symlink(f"{tiny}/{name}", f"{root}/{name}")
    apps = [row[0] for row in read_table(spark, tiny, "application_train").select("sk_id_curr").orderBy("sk_id_curr").limit(40).collect()]
    bureau = read_table(spark, tiny, "bureau").limit(1).drop("sk_id_curr", "sk_id_bureau", "credit_type", "credit_currency")
    rows = bureau.crossJoin(spark.range(20_010)).select(
        F.array(*map(F.lit, apps))[(F.col("id") % 39).cast("int")].alias("sk_id_curr"), (F.col("id") + 9_000_000).alias("sk_id_bureau"),
        F.format_string("type %05d", F.col("id") % 20_000).alias("credit_type"), F.when(F.col("id") % 2 == 0, "a`b ").alias("credit_currency"), "*").drop("id")
    rows.select(read_table(spark, tiny, "bureau").columns).write.parquet(f"{root}/bureau.parquet")
    return root


def test_saved_default_models_score_new_applicants(spark, tiny):
    first = credit_models.credit_default_cv_predictions(spark, tiny).toPandas().set_index("sk_id_curr").target
    scored = credit_models.credit_score_saved_models(spark, tiny).toPandas().set_index("sk_id_curr")
    assert scored.target.sort_index().equals(first.sort_index())
    assert np.allclose(np.mean(scored.fold_probs.tolist(), axis=1), scored.target) and {len(x) for x in scored.fold_probs} == {4}
    path = credit_models.latest_default_models(spark, tiny)
    some = read_table(spark, tiny, "application_test").orderBy(F.desc("sk_id_curr")).limit(3)
    alone = credit_models.score_saved_models(spark, tiny, some, path).toPandas().set_index("sk_id_curr")
    assert alone.target.equals(scored.target.reindex(alone.index))
    unknown = credit_models.score_saved_models(spark, tiny, some.withColumn("code_gender", F.lit("not seen before")), path)
    assert all(0 <= row.target <= 1 for row in unknown.collect())
