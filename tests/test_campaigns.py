import numpy as np
import pytest

from tidemark.oracle import assert_same, load_sql
from tidemark.plans import campaigns

CHECKED = [
    ("campaign_impact", campaigns.campaign_impact_job),
    ("campaign_losses", campaigns.campaign_losses_job),
    ("campaign_depth_plan", campaigns.campaign_depth_plan_job),
    ("best_campaign_offer", campaigns.best_campaign_offer_job),
    ("roc_auc", campaigns.roc_auc_job),
    ("classification_metrics", campaigns.classification_metrics_job),
]


def test_auc_sensitivity_matches_recount(spark, small):
    assert_same(campaigns.auc_sensitivity_job(spark, small), load_sql("tidemark.plans", "auc_sensitivity.sql"), small)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "id long, y_true int, proba double")


def test_campaign_impact_small_case(spark):
    rows = [(i, 1 if i < 2 else 0, 1.0 - i / 10) for i in range(10)]
    out = {round(r.top, 2): r for r in campaigns.campaign_impact(_scored(spark, rows), p=0.5, cost=1.0).collect()}
    assert out[0.5].n == 5 and out[0.5].tp == 2 and out[0.5].gain == pytest.approx(5.0)
    assert out[0.5].gain_per_user == pytest.approx(0.5)


def test_bootstrap_interval_close_to_numpy(spark, medium):
    df = campaigns.read_table(spark, medium, "campaign_scores")
    got = campaigns.bootstrap_median_gap(df).first()
    pdf = df.toPandas()
    a, b = pdf[pdf.y_true == 1].proba.to_numpy(), pdf[pdf.y_true == 0].proba.to_numpy()
    rng = np.random.default_rng(7)
    gaps = [np.median(rng.choice(a, a.size)) - np.median(rng.choice(b, b.size)) for _ in range(2000)]
    assert got.diff == pytest.approx(np.median(a) - np.median(b))
    assert abs(got.lo - np.percentile(gaps, 2.5)) < 0.004
    assert abs(got.hi - np.percentile(gaps, 97.5)) < 0.004
