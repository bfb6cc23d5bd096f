"""Readers: tables of a landing folder and text deliveries with rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.schemas import SCHEMAS

CORRUPT_COLUMN = "_corrupt_record"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table against its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one landing folder: ``Tables(spark, d).postings``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def _json_records(spark: SparkSession, path: str, schema: T.StructType, options: dict) -> DataFrame:
    """JSON lines with declared types; the raw text of records that don't fit is in the corrupt-record column."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    written = T.StructType([f if isinstance(f.dataType, nested) else T.StructField(f.name, T.StringType()) for f in schema.fields])
    written = written.add(CORRUPT_COLUMN, T.StringType())
    lines = spark.read.text(path).filter(F.trim("value") != "")
    records = lines.select("value", F.from_json("value", written, options).alias("r"))
    typed = [F.col("r")[f.name].try_cast(f.dataType) for f in schema.fields]
    fits = F.col("r")[CORRUPT_COLUMN].isNull()
    for field, value in zip(schema.fields, typed):
        fits = fits & (F.col("r")[field.name].isNull() | value.isNotNull())
    return records.select(*[value.alias(f.name) for f, value in zip(schema.fields, typed)], F.when(~fits, F.col("value")).alias(CORRUPT_COLUMN))


def read_source(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                options: dict | None = None, stage_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read Parquet, CSV or JSON lines against a declared schema.

    Returns ``(rows, rejects)``.  Text formats are parsed in PERMISSIVE mode
    with a corrupt-record column: a record with any value that fails its type
    is set aside in ``rejects`` (with its raw text in ``_corrupt_record``)
    while the other records load.  JSON values may be written as text or as
    numbers; both are cast to the declared type.  Parquet carries its own types and yields
    no rejects.

    Spark cannot split a raw text scan on the corrupt-record column alone,
    so the parsed records are materialized once: written to ``stage_path``
    (a typed staging table, the normal first step of a load) or, without
    one, persisted.
    """
    fmt = fmt.lower()
    if fmt == "parquet":
        rows = spark.read.schema(schema).parquet(path)
        rejects = rows.limit(0).withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))
        return rows, rejects
    read_schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    if fmt == "csv":
        opts.update({"header": "true", "multiLine": "true", "escape": '"'})
    opts.update(options or {})
    if fmt == "json":
        parsed = _json_records(spark, path, schema, opts)
    else:
        parsed = spark.read.schema(read_schema).options(**opts).format(fmt).load(path)
    if stage_path:
        parsed.write.mode("errorifexists").parquet(stage_path)
        parsed = spark.read.parquet(stage_path)
    else:
        from pyspark import StorageLevel
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    bad: Column = F.col(CORRUPT_COLUMN).isNotNull()
    rows = parsed.filter(~bad).drop(CORRUPT_COLUMN)
    rejects = parsed.filter(bad)
    return rows, rejects
