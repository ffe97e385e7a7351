"""Files matched by row position, and the intake of the churn extract."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans.churn_extract import filled_cells, take_in
from tidemark.sources.positional import attach_by_position, with_position
from tidemark.sources.tables import SCHEMAS, write_csv


def test_rows_match_across_different_files_and_partitions(spark, tmp_path):
    n = 5_000
    spark.range(n, numPartitions=7).write.csv(str(tmp_path / "a"))
    spark.range(n, numPartitions=3).select(F.col("id") * 2).write.option("maxRecordsPerFile", 400).csv(str(tmp_path / "b"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900b")  # several tasks read each file
    try:
        a, b = (spark.read.schema(f"{c} long").csv(str(tmp_path / c)) for c in "ab")
        assert a.rdd.getNumPartitions() > 7
        found = attach_by_position(a, b)
        assert found.count() == n and found.where("b != 2 * a").isEmpty()
        assert with_position(a).where("position != row.a").isEmpty()
        with pytest.raises(ValueError, match="cannot be matched"):
            attach_by_position(a, spark.read.text(str(tmp_path / "b" / "part-00000*")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_extract_keeps_texts_and_labels(spark, tmp_path):
    # Odd texts, made up to try the file format.
    texts = [' a,"b"\r\nc ', "", None, "NA", "  ", "\\", '"', "null", "\U0001F600é"]
    blank = {f.name: None for f in SCHEMAS["churn_records"]}
    rows = [blank | {"record_id": i, "Var1": -1.5 * i, "Var2": float("nan"), "Var191": t, "Var230": "x"} for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, SCHEMAS["churn_records"])
    write_csv(records.orderBy("record_id"), str(tmp_path / "features"))
    (tmp_path / "labels.csv").write_text("".join(f"{1 if i % 3 else -1}\n" for i in range(len(texts))))
    table = take_in(spark, str(tmp_path / "features"), str(tmp_path / "labels.csv"), str(tmp_path / "table"))
    assert {r.record_id: r.Var191 for r in table.collect()} == {i: t or None for i, t in enumerate(texts)}
    found = {r.record_id: tuple(r)[1:] for r in filled_cells(table).collect()}
    assert found == {i: (int(i % 3 > 0), 1, 1 + bool(t), 1.5 * i, 1 + len(t or "")) for i, t in enumerate(texts)}
