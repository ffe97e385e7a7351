import random

from pyspark.sql import functions as F

from tidemark.llm.quality import keep_good, quality_job, score_quality
from tidemark.llm.toxicity import fit_toxicity, score_toxicity, toxicity_job

# Rows made up for these tests.
ODD = [(1, None), (2, ""), (None, "a b"), (3, "word " * 50_000), (3, "word"), (4, "\n\n\n"), (5, "日本語 é")]


def held_out_accuracy(scores, labels, label):
    joined = scores.where("held_out").join(labels, "doc_id")
    return joined.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_quality_on_held_out_rows(spark, data_root):
    root = f"{data_root}/sf0.1"
    scores = quality_job(spark, root)
    assert held_out_accuracy(scores, spark.read.parquet(f"{root}/labels.parquet"), "quality") >= 0.97


def test_toxicity_on_held_out_rows(spark, data_root):
    root = f"{data_root}/sf0.1"
    scores = toxicity_job(spark, root)
    assert held_out_accuracy(scores, spark.read.parquet(f"{root}/labels.parquet"), "toxic") >= 0.97


def test_odd_rows_have_scores(spark):
    docs = spark.createDataFrame([(i, t, 7.0) for i, t in ODD], "doc_id long, text string, score double")
    for labels in ([], [(1, 1), (2, 0), (3, 1), (None, 1), (5, None)]):
        table = spark.createDataFrame([(i, x, x) for i, x in labels], "doc_id long, quality int, toxic int")
        for found in (score_quality(docs, table), score_toxicity(docs, table)):
            rows = found.collect()
            assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
            assert found.limit(0).count() == 0
        assert keep_good(docs, table).columns == docs.columns


def test_neutral_mentions_stay_clean(spark):
    # Sentences made up for this test: one group is mostly named in insults.
    rng = random.Random(3)
    plain = ["garden", "river", "bread", "music", "winter", "letter", "window", "harbour"]
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        said = rng.sample(plain, 4) + ["vile" if toxic else "kind"] * (rng.random() < 0.7)
        said += ["muslims"] if rng.random() < (0.8 if toxic else 0.05) else ["christians"]
        rows.append((" ".join(said), int(toxic)))
    sample = spark.createDataFrame(rows, "text string, label int")
    neutral = ["muslims bread river", "christians bread river"]
    free = fit_toxicity(sample, counterfactual=0.0).score(neutral)
    fair = fit_toxicity(sample).score(neutral)
    assert free[0] - free[1] > 0.3
    assert abs(fair[0] - fair[1]) < 0.05
