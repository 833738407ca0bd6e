"""CSV ingestion: header CSV drops to typed tables, mapping columns by header name.

Conventions of a drop: a header line; fields quoted when they hold a comma, quote or line
break, with quotes doubled; NULL as an empty unquoted field (a quoted empty field is the
empty string); timestamps as ISO-8601 in UTC.

Every column is read as text and then cast by name to the declared type, since Spark
applies a CSV schema by position. A row with the wrong number of fields, or a value that
does not fit its type, fails the job instead of being dropped. ``ingest_damaged`` is for drops
where such records are expected: it sets them aside and loads the rest.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.records import read_records
from rollcall.sources.schemas import SOURCE_SCHEMAS, conform
from rollcall.sources.tables import fresh_folder, read_table, write_and_read_back, write_table

# Stand-in the reader gives a quoted empty field, so it stays apart from an unquoted
# empty field (NULL); it is mapped back to the empty string right after reading.
_EMPTY_MARK = "\ue000"


def _read(spark: SparkSession, path: str, schema: T.StructType | None, multi_line: bool, options: dict[str, str]) -> DataFrame:
    """A drop with the columns of ``schema``, which are in the order of its header; all text if it is None."""
    options = {"escape": '"', "emptyValue": _EMPTY_MARK, **options}
    plain = spark.read.options(header=True, enforceSchema=False, **options)
    if not multi_line:
        return (plain.schema(schema) if schema else plain).csv(path)
    header = read_header(spark, path)
    schema = schema or T.StructType([T.StructField(name, T.StringType()) for name in header])
    row = F.from_csv("record", schema.toDDL(), {**options, "multiLine": "true", "lineSep": "\n"})
    return read_records(spark, path, header).select(row.alias("row")).select("row.*")


def read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(header=True, escape='"', multiLine=True).csv(path).columns


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """All columns as text, named by the header. ``multi_line`` allows quoted line breaks, at the
    cost of reading the drop once more to find where its records begin."""
    raw = _read(spark, path, None, multi_line, {"mode": "FAILFAST"})
    return raw.select(
        *[F.when(F.col(f"`{c}`") == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """A drop as a typed relation with the columns and types of ``schema``."""
    return conform(read_csv_text(spark, path, multi_line), schema, strict=True)


def _load(text: DataFrame, schema: T.StructType, path: str) -> tuple[int, int]:
    """Writes a drop as a typed table; the records read are counted while they are written."""
    read = Observation()
    write_table(conform(text.observe(read, F.count(F.lit(1)).alias("n")), schema, strict=True), path)
    return read.get["n"], read_table(text.sparkSession, path).count()


def ingest_sources(spark: SparkSession, drops: Mapping[str, str], target: str, multi_line: bool = True) -> DataFrame:
    """Loads each source's drop into ``{target}/{source}``, replacing the old table, and
    reports (source, rows_read, rows_written). Drops whose fields hold no line breaks load faster
    without ``multi_line``."""
    rows = [
        (source, *_load(read_csv_text(spark, path, multi_line), SOURCE_SCHEMAS[source], f"{target.rstrip('/')}/{source}"))
        for source, path in drops.items()
    ]
    return spark.createDataFrame(rows, "source string, rows_read bigint, rows_written bigint")


# Holds a record's text where the reader could not make a row of it.
_DAMAGED = "damaged record"
# A quoted field, which may hold commas and doubled quotes.
_QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"(?=,|\z)'


def _with_outcome(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("outcome", T.StringType()), T.StructField("record", T.StringType())])


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """A drop as ``(columns of schema..., outcome, record)``.

    A record with as many fields as the header, all fitting their declared types, is a row whose
    ``outcome`` is ``loaded``. Any other has its unchanged text in ``record`` and as outcome
    ``too few fields``, ``too many fields`` or ``wrong type``. A quote that is never closed takes
    the rest of its file into one record, or only its line without ``multi_line``.
    """
    header = read_header(spark, path)
    declared = {f.name.lower(): f.dataType for f in schema.fields}
    fields = [T.StructField(name, declared.get(name.lower(), T.StringType())) for name in header]
    damaged = T.StructField(_DAMAGED, T.StringType())
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _DAMAGED}
    rows = _read(spark, path, T.StructType([*fields, damaged]), multi_line, options)
    record = F.col(f"`{_DAMAGED}`")
    n_fields = F.regexp_count(F.regexp_replace(record, _QUOTED_FIELD, "$1"), F.lit(",")) + 1
    outcome = (
        F.when(record.isNull(), "loaded")
        .when(n_fields < len(header), "too few fields")
        .when(n_fields > len(header), "too many fields")
        .otherwise("wrong type")
    )
    typed = conform(rows.withColumns({"outcome": outcome, "record": record}), _with_outcome(schema))
    return typed.replace(_EMPTY_MARK, "", [f.name for f in schema.fields if f.dataType == T.StringType()])


def ingest_damaged(
    spark: SparkSession, drops: Mapping[str, str], target: str, quarantine: str, multi_line: bool = True
) -> DataFrame:
    """Loads drops in which some records are damaged, and counts ``(source, outcome, n_rows)``.

    Good rows go to ``{target}/{source}`` and damaged records, as ``(source, outcome, record)``,
    to the table at ``quarantine``; both replace what was there. Every drop is parsed once.
    """
    damaged, loaded = [], []
    for source, path in drops.items():
        schema = SOURCE_SCHEMAS[source]
        parsed = write_and_read_back(
            read_csv_records(spark, path, schema, multi_line), fresh_folder(spark, "parsed_records")
        )
        table = f"{target.rstrip('/')}/{source}"
        good = write_and_read_back(parsed.where("outcome = 'loaded'").select(*schema.names), table)
        loaded.append(good.select(F.lit(source).alias("source"), F.lit("loaded").alias("outcome")))
        damaged.append(parsed.where("outcome <> 'loaded'").select(F.lit(source).alias("source"), "outcome", "record"))
    aside = write_and_read_back(reduce(DataFrame.union, damaged), quarantine)
    records = reduce(DataFrame.union, loaded, aside.select("source", "outcome"))
    return records.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("n_rows"))


# Texts that count as numbers and times when nobody has declared a column's type.
WHOLE_NUMBER = r"\A-?(0|[1-9][0-9]*)\z"
BROKEN_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)\z"
NOT_FINITE = ("NaN", "Infinity", "-Infinity")
ISO_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def infer_types(text: DataFrame) -> T.StructType:
    """The first of BIGINT, DOUBLE, TIMESTAMP and STRING that fits all values of each column.

    Every row is looked at, in one pass. Numbers with leading zeros or more than 64 bits stay
    text, and so does a column without values.
    """
    checks = []
    for i, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        whole = value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()
        fits = (
            (T.LongType(), whole),
            (T.DoubleType(), whole | value.rlike(BROKEN_NUMBER) | value.isin(*NOT_FINITE)),
            (T.TimestampType(), value.rlike(ISO_TIME) & value.try_cast("timestamp").isNotNull()),
        )
        checks += [F.bool_and(F.when(value.isNotNull(), fit)).alias(f"{i} {kind.typeName()}") for kind, fit in fits]
    found = text.agg(*checks).first()
    kinds = (T.LongType(), T.DoubleType(), T.TimestampType())
    return T.StructType(
        [
            T.StructField(name, next((k for k in kinds if found[f"{i} {k.typeName()}"]), T.StringType()))
            for i, name in enumerate(text.columns)
        ]
    )


def ingest_untyped(spark: SparkSession, drops: Mapping[str, str], target: str, multi_line: bool = True) -> DataFrame:
    """Loads drops without declared types into ``{target}/{source}``, replacing the old tables,
    and reports the type chosen for every column."""
    rows = []
    for source, path in drops.items():
        text = read_csv_text(spark, path, multi_line)
        schema = infer_types(text)
        _load(text, schema, f"{target.rstrip('/')}/{source}")
        rows += [(source, f.name, f.dataType.simpleString().upper()) for f in schema.fields]
    return spark.createDataFrame(rows, "source string, column_name string, column_type string")
