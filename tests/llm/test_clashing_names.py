"""Documents may have columns of any name, those that the operators use inside too."""

from pyspark.sql import functions as F

from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.near_dedup import drop_near_duplicates
from tidemark.llm.quality import keep_good, score_quality
from tidemark.llm.secret_scan import mask_secrets
from tidemark.llm.toxicity import score_toxicity

NAMES = ["_id", "_hash", "_own", "_label", "row", "gone", "left", "values", "text_hash", "label", "node", "component"]


def test_rows_keep_their_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumns({n: F.lit("x") for n in NAMES})
    labels = spark.read.parquet(f"{small}/labels.parquet")
    for result in (keep_good(docs, labels), mask_secrets(docs), drop_near_duplicates(docs), drop_repeated_lines(docs)):
        assert result.columns == docs.columns
        assert 0 < result.where(" AND ".join(f"{n} = 'x'" for n in NAMES)).count() == result.count() <= docs.count()
    for scored in (score_quality(docs, labels), score_toxicity(docs, labels)):
        assert scored.count() == docs.count()
