"""Raw feeds: declared schemas, readers and the raw-layer load.

Both feeds arrive as one row per reported line. Values are kept exactly as delivered; conforming
happens later, in the warehouse builders.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.store import staged

_COMMON = [
    ("record_id", T.LongType()),
    ("activity_period", T.LongType()),
    ("activity_period_start_date", T.StringType()),
    ("operating_airline", T.StringType()),
    ("operating_airline_iata_code", T.StringType()),
    ("published_airline", T.StringType()),
    ("published_airline_iata_code", T.StringType()),
    ("geo_summary", T.StringType()),
    ("geo_region", T.StringType()),
]
_LOAD_TIMES = [("data_as_of", T.TimestampType()), ("data_loaded_at", T.TimestampType())]

PASSENGER_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in _COMMON]
    + [
        T.StructField("activity_type_code", T.StringType()),
        T.StructField("price_category_code", T.StringType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("boarding_area", T.StringType()),
        T.StructField("passenger_count", T.LongType()),
    ]
    + [T.StructField(n, t) for n, t in _LOAD_TIMES]
)

LANDING_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in _COMMON]
    + [
        T.StructField("landing_aircraft_type", T.StringType()),
        T.StructField("aircraft_body_type", T.StringType()),
        T.StructField("aircraft_manufacturer", T.StringType()),
        T.StructField("aircraft_model", T.StringType()),
        T.StructField("aircraft_version", T.StringType()),
        T.StructField("landing_count", T.LongType()),
        T.StructField("total_landed_weight", T.LongType()),
    ]
    + [T.StructField(n, t) for n, t in _LOAD_TIMES]
)

DOC_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

AIRLINE_RENAME_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("airline_key", T.StringType()),
        T.StructField("new_name", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

REGION_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("geo_summary", T.StringType()),
        T.StructField("geo_region", T.StringType()),
        T.StructField("new_region", T.StringType()),
        T.StructField("effective_date", T.DateType()),
    ]
)

GATE_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("boarding_area", T.StringType()),
        T.StructField("new_boarding_area", T.StringType()),
        T.StructField("effective_date", T.DateType()),
    ]
)

SCHEMAS = {
    "passenger_stats": PASSENGER_SCHEMA,
    "landing_stats": LANDING_SCHEMA,
    "passenger_docs": DOC_PAGE_SCHEMA,
    "airline_renames": AIRLINE_RENAME_SCHEMA,
    "region_changes": REGION_CHANGE_SCHEMA,
    "gate_changes": GATE_CHANGE_SCHEMA,
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table of a feed folder, `<source_dir>/<name>.parquet`, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "passenger_stats")


def landings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landing_stats")


def document_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "passenger_docs")


# Texts that stand for a missing value in a CSV export.
NULL_TOKENS = ("", "NA", "<NA>", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
               "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def column_name(heading: str) -> str:
    """The column that a heading such as 'GEO Region' stands for: geo_region."""
    return re.sub("[^a-z0-9]+", "_", heading.lower()).strip("_")


def _csv_fields(spark: SparkSession, path: str, null_tokens: tuple[str, ...]) -> DataFrame:
    """The fields of a headed CSV file or folder as text under their headings, with the null tokens as null."""
    raw = spark.read.csv(path, header=True, escape='"', multiLine=True, inferSchema=False)
    fields = {c: F.col("`" + c.replace("`", "``") + "`") for c in raw.columns}
    return raw.select([F.when(~f.isin(list(null_tokens)), f).alias(c) for c, f in fields.items()])


def column_types(fields: DataFrame) -> DataFrame:
    """(column_name, data_type, missing_count): the narrowest type that fits all values of each text column.

    Tried in turn are 'bigint', 'double' and 'boolean' (true or false, also capitalised or in capitals), else
    it is 'string'. ASCII white space around a number and leading zeros don't matter. A whole number beyond 64 bits is
    text, as a double would round it, and so is a column without any value. Each column keeps one count a type of
    the values that fit it, so all columns are judged in one pass, by partial sums: a single odd value widens its own
    column only.
    """
    counts = []
    for i, c in enumerate(fields.columns):
        value = F.col("`" + c.replace("`", "``") + "`")
        number = F.btrim(value, F.lit(" \t\n\x0b\f\r"))
        whole = number.rlike(r"^[+-]?[0-9]+\z")
        fits = {"bigint": whole & number.try_cast("bigint").isNotNull(),
                "double": F.when(whole, number.try_cast("bigint").isNotNull()).otherwise(number.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")),
                "boolean": value.isin("True", "TRUE", "true", "False", "FALSE", "false")}
        counts += [F.count(value).alias(f"given_{i}"), *(F.count_if(f).alias(f"{t}_{i}") for t, f in fits.items())]
    total = fields.agg(F.count(F.lit(1)).alias("total"), *counts)

    def chosen(i: int) -> Column:
        out = F.lit("string")
        for t in ("boolean", "double", "bigint"):
            out = F.when((F.col(f"given_{i}") > 0) & (F.col(f"{t}_{i}") == F.col(f"given_{i}")), t).otherwise(out)
        return out

    rows = [F.struct(F.lit(c).alias("column_name"), chosen(i).alias("data_type"), (F.col("total") - F.col(f"given_{i}")).alias("missing_count"))
            for i, c in enumerate(fields.columns)]
    return total.select(F.inline(F.array(*rows)))


def with_types(fields: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns cast to the named types, where they are given one."""
    def cast(c: str) -> Column:
        value, kind = F.col("`" + c.replace("`", "``") + "`"), types.get(c, "string")
        return (F.btrim(value, F.lit(" \t\n\x0b\f\r")).cast(kind) if kind in ("bigint", "double") else value.cast(kind)).alias(c)
    return fields.select([cast(c) for c in fields.columns])


def with_column_names(fields: DataFrame) -> DataFrame:
    """The columns under the names that their headings stand for."""
    names = [column_name(c) for c in fields.columns]
    twice = sorted({n for n in names if names.count(n) > 1})
    if twice:
        raise ValueError(f"several headings stand for {', '.join(twice)}")
    return fields.toDF(*names)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read a headed CSV export of a feed, a file or a folder of files.

    Columns are found by heading, in any order. Fields may hold commas, line breaks and doubled quotes;
    the listed null tokens become null and all else stays as it is. With a schema each column is cast to
    its declared type; `record_id`, which exports lack, may be missing and is null then. Without one, the types are
    found from all values (see column_types), which reads the export once more. A file is read by
    one task, as line breaks within fields leave no place to split it: deliver a large feed as many files.
    """
    fields = _csv_fields(spark, path, null_tokens)
    if schema is None:
        return with_column_names(with_types(fields, {r.column_name: r.data_type for r in column_types(fields).collect()}))
    columns = with_column_names(fields)
    missing = set(schema.names) - set(columns.columns) - {"record_id"}
    if missing:
        raise ValueError(f"{path} has no column for {', '.join(sorted(missing))}")
    return columns.select([(F.col(f.name) if f.name in columns.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_fields(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """An export of undeclared types, parsed once: its rows with the types found, and the column_types report by heading."""
    fields = staged(_csv_fields(spark, path, null_tokens), "csv_fields")
    report = column_types(fields)
    rows = report.collect()
    return with_column_names(with_types(fields, {r.column_name: r.data_type for r in rows})), spark.createDataFrame(rows, report.schema)


def require_period(df: DataFrame, column: str = "activity_period") -> DataFrame:
    """Fail the job if any row has a null period; the check runs before anything is written."""
    bad = df.where(F.col(column).isNull()).limit(1).count()
    if bad:
        raise ValueError(f"feed has rows with a null {column}; nothing was written")
    return df.withColumn(column, F.col(column).cast("long"))
