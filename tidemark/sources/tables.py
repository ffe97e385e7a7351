"""Declared schemas and readers for the raw input tables.

Every reader takes the folder that holds one ``<name>.parquet`` per table and
reads it with a declared schema, so no job depends on schema inference and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Churn extract layout: Var1..Var190 numeric, Var191..Var230 categorical.
CHURN_NUMERIC = [f"Var{i}" for i in range(1, 191)]
CHURN_TEXT = [f"Var{i}" for i in range(191, 231)]

# Steel plant melts: element families and their sample stages.
STAGE_ELEMENTS = ["C", "Mn", "Si", "P", "S", "Cr"]
FINAL_ELEMENTS = ["C", "Mn", "Si", "P", "S", "Cr", "Ni", "Cu", "Ti", "Al"]
LADLE_ELEMENTS = ["C", "Mn", "Si", "P", "S", "Cr", "Ti", "Al"]
ALLOYS = ["FeSiMn", "FeMn", "FeSi", "CaSi", "FeTi", "AB"]


def _melt_fields() -> list[T.StructField]:
    fields = [
        T.StructField("melt_id", T.LongType()),
        T.StructField("furnace", T.StringType()),
        T.StructField("n_items", T.IntegerType()),
        T.StructField("n_defects", T.IntegerType()),
        T.StructField("melt_volume", T.DoubleType()),
    ]
    fields += [T.StructField(a, T.DoubleType()) for a in ALLOYS]
    for el in STAGE_ELEMENTS:
        fields += [T.StructField(f"{el}_{s}", T.DoubleType()) for s in range(4)]
        fields.append(T.StructField(el, T.DoubleType()))
    for el in ("Ni", "Cu"):
        fields += [T.StructField(f"{el}_0", T.DoubleType()), T.StructField(el, T.DoubleType())]
    for el in ("Ti", "Al"):
        fields += [T.StructField(f"{el}_3", T.DoubleType()), T.StructField(el, T.DoubleType())]
    return fields


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


SCHEMAS: dict[str, T.StructType] = {
    "basket_log": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("order_completed_at", T.TimestampNTZType()),
        T.StructField("cart", T.LongType()),
    ]),
    "requested_pairs": _strings("id"),
    "leads": _strings("lead_id", "created_at", "d_utm_source", "l_manager_id", "l_client_id"),
    "crm_clients": _strings("client_id", "created_at", "l_manager_id"),
    "payments": _strings("transaction_id", "created_at", "m_real_amount", "l_client_id"),
    "managers": _strings("manager_id", "d_manager", "d_club"),
    "churn_records": T.StructType(
        [T.StructField("record_id", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in CHURN_NUMERIC]
        + [T.StructField(c, T.StringType()) for c in CHURN_TEXT]
    ),
    "churn_labels": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "campaign_scores": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("y_true", T.IntegerType()),
        T.StructField("proba", T.DoubleType()),
    ]),
    "melts": T.StructType(_melt_fields()),
    "castings": T.StructType(
        [T.StructField("melt_id", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in ("C", "Si", "P", "Ni", "Cu", "Al", "castability")]
    ),
    "additive_composition": T.StructType(
        [T.StructField("additive", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in ("Mn", "Si", "Ti", "Al")]
    ),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; declared tables use their schema.

    Every job reads through here, so this is also where the package is made
    available to the Python workers (once per application)."""
    from tidemark.session import ship_package
    ship_package(spark)
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Quotes are doubled, as in RFC 4180, and white space around values is kept.
_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True, sep: str = ",",
             line_breaks: bool = False) -> DataFrame:
    """Delimited text with a header or supplied names; never infers types.

    An empty value is read as null. With ``line_breaks``, quoted values may
    hold some; each file is then read by one task.
    """
    return spark.read.schema(schema).options(**_CSV, header=header, sep=sep, multiLine=line_breaks, mode="FAILFAST").csv(path)


def write_csv(df: DataFrame, path: str, columns: dict[str, str] | None = None, mode: str = "overwrite",
              header: bool = True) -> None:
    """Write a result as CSV, optionally renaming columns."""
    out = df
    if columns:
        out = df.select([df[src].alias(dst) for src, dst in columns.items()])
    out.write.mode(mode).options(**_CSV, header=header).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a result as Parquet, the format later jobs read."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
