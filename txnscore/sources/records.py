"""JSON landing records: parse, validate, deduplicate and infer their schema.

Lines are parsed with Spark's ``try_parse_json`` into a VARIANT and viewed as a
``map<string, variant>``; a line that is not one JSON object (torn, an array,
a bare value) gives NULL. Fields are then matched to schema columns ignoring
case, and a value is kept only when its JSON type fits the column: integers
for integer columns (``"1"`` and ``1.5`` do not fit), any number for
floating-point columns. All of it is built-in expressions, so parsing runs in
the JVM next to the scan, batch or streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.schema import KEY, RAW_LABEL

RECORD = "_record"
NAMES = "_names"
INTEGER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT)$"
NUMBER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

VALID = "valid"
MALFORMED = "malformed"
MISSING_KEY = "missing_key"
BAD_LABEL = "bad_label"


def record_map(line: Column) -> Column:
    """The line as ``map<string, variant>``; NULL unless it is one JSON object."""
    return F.try_variant_get(F.try_parse_json(line), "$", "map<string,variant>")


def field_value(record: Column, name: str) -> Column:
    """The variant under ``name`` (ignoring case); the first one when spelled twice."""
    return named_value(lower_names(record), F.map_values(record), name)


def lower_names(record: Column) -> Column:
    """The field names of a record in small letters, in the order of its values."""
    return F.transform(F.map_keys(record), F.lower)


def named_value(names: Column, values: Column, name: str) -> Column:
    """The value at the place where ``names`` (in small letters) first holds ``name``; NULL if nowhere."""
    return F.get(values, F.array_position(names, F.lit(name.lower())).cast("int") - 1)


def typed(value: Column, dtype: T.DataType) -> Column:
    """A variant as ``dtype`` when its JSON type fits, else NULL."""
    kind = F.schema_of_variant(value)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(kind.rlike(INTEGER_TYPES), F.try_variant_get(value, "$", dtype.simpleString()))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(kind.rlike(NUMBER_TYPES), F.try_variant_get(value, "$", dtype.simpleString()))
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string")) \
                .when(kind != "VOID", F.to_json(value))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    return F.try_variant_get(value, "$", dtype.simpleString())


def all_typed(values: Column, dtype: T.DataType) -> Column:
    """An array of variants as an array of ``dtype``, NULL where the JSON type does not fit."""
    return F.transform(values, lambda value: typed(value, dtype))


def with_record(df: DataFrame, line: str = "line") -> DataFrame:
    return df.withColumn(RECORD, record_map(F.col(line)))


def parse_records(df: DataFrame, schema: T.StructType, line: str = "line",
                  keep: list[str] | None = None, objects_only: bool = True) -> DataFrame:
    """Typed columns of ``schema`` from each line; unknown fields are ignored.

    ``keep`` names input columns carried along (file name, batch, arrival).
    Lines that are not JSON objects are dropped unless ``objects_only`` is off.
    """
    rec = record_map(F.col(line))
    base = df.select(*[F.col(k) for k in (keep or [])], rec.alias(RECORD))
    if objects_only:
        base = base.where(F.col(RECORD).isNotNull())
    return read_fields(base, schema, keep)


def read_fields(df: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and the typed columns of ``schema`` from ``df``'s parsed records.

    Names and values are converted once for a record, not once for each field that is looked for.
    """
    kept = [F.col(k) for k in (keep or [])]
    types = {f.dataType.simpleString(): f.dataType for f in schema.fields}
    values = F.map_values(RECORD)
    read = df.select(*kept, lower_names(F.col(RECORD)).alias(NAMES),
                     *[all_typed(values, dtype).alias(f"_as_{name}") for name, dtype in types.items()])
    cols = [named_value(F.col(NAMES), F.col(f"`_as_{f.dataType.simpleString()}`"), f.name).alias(f.name)
            for f in schema.fields]
    return read.select(*kept, *cols)


def _has_int_field(record: Column, name: str, allowed: tuple[int, ...] | None = None) -> Column:
    lname = name.lower()

    def ok(entry):
        kind_ok = F.schema_of_variant(entry["value"]).rlike(INTEGER_TYPES)
        cond = (F.lower(entry["key"]) == F.lit(lname)) & kind_ok
        if allowed is not None:
            cond = cond & F.try_variant_get(entry["value"], "$", "bigint").isin(*allowed)
        return cond

    return F.exists(F.map_entries(record), ok)


def validation_status(line: Column) -> Column:
    """First rule a line breaks, in order: malformed, missing_key, bad_label; else valid."""
    rec = record_map(line)
    return (F.when(rec.isNull(), F.lit(MALFORMED))
            .when(~_has_int_field(rec, KEY), F.lit(MISSING_KEY))
            .when(~_has_int_field(rec, RAW_LABEL, (0, 1)), F.lit(BAD_LABEL))
            .otherwise(F.lit(VALID)))


def validate_lines(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    return lines.select(*[F.col(k) for k in (keep or [])], validation_status(F.col(line)).alias("status"))


def dedup_records(lines: DataFrame, line: str = "line", arrived: str = "arrived_at") -> DataFrame:
    """One row per distinct record text: key, copies and first arrival.

    Counting is a partial aggregation on the line text, so a record replayed
    many times collapses map-side before the shuffle.
    """
    objs = lines.where(record_map(F.col(line)).isNotNull())
    grouped = objs.groupBy(line).agg(F.count(F.lit(1)).cast("int").alias("copies"),
                                     F.min(arrived).alias("first_arrived_at"))
    key = typed(field_value(record_map(F.col(line)), KEY), T.LongType())
    return grouped.select(F.col(line).alias("line"), key.alias(KEY), "copies", "first_arrived_at")


def infer_schema_rows(lines: DataFrame, line: str = "line") -> DataFrame:
    """Inferred fields of a set of lines: position, field, type.

    Names that differ only in case are one field, spelled as their most
    frequent spelling (ties to the smaller string). ``bigint`` when every
    non-null value is a JSON integer, ``double`` when all are numbers and some
    are not, ``boolean`` when all are true or false, else ``string``.
    """
    entries = (lines.select(F.explode(record_map(F.col(line))).alias("key", "value"))
               .select("key", F.schema_of_variant("value").alias("kind")))
    spell = entries.groupBy(F.lower("key").alias("lkey"), "key").agg(F.count(F.lit(1)).alias("n"))
    best = spell.groupBy("lkey").agg(
        F.min_by("key", F.struct(-F.col("n"), F.col("key").cast("binary"))).alias("field"))
    kinds = entries.groupBy(F.lower("key").alias("lkey")).agg(
        F.max(F.when(F.col("kind") == "STRING", 1).otherwise(0)).alias("any_string"),
        F.max(F.when(F.col("kind").rlike(NUMBER_TYPES) & ~F.col("kind").rlike(INTEGER_TYPES), 1)
              .otherwise(0)).alias("any_fraction"),
        F.max(F.when(F.col("kind").rlike(NUMBER_TYPES), 1).otherwise(0)).alias("any_number"),
        F.max(F.when(F.col("kind") == "BOOLEAN", 1).otherwise(0)).alias("any_boolean"),
        F.max(F.when(~F.col("kind").isin("VOID", "STRING", "BOOLEAN") & ~F.col("kind").rlike(NUMBER_TYPES), 1)
              .otherwise(0)).alias("any_other"))
    typed_fields = best.join(kinds, "lkey").select(
        "field",
        F.when((F.col("any_string") == 1) | (F.col("any_other") == 1)
               | (F.col("any_boolean") + F.col("any_number") == 2), F.lit("string"))
         .when(F.col("any_boolean") == 1, F.lit("boolean"))
         .when(F.col("any_fraction") == 1, F.lit("double"))
         .when(F.col("any_number") == 1, F.lit("bigint"))
         .otherwise(F.lit("string")).alias("type"))
    order = Window.orderBy(F.col("field").cast("binary"))
    return typed_fields.select(F.row_number().over(order).cast("int").alias("position"), "field", "type")


def schema_from_rows(rows: list, hints: T.StructType | None = None) -> T.StructType:
    """A StructType from inferred (field, type) rows, with hinted fields' types overridden.

    A hint matches its field ignoring case; the files' spelling is kept.
    """
    hinted = {f.name.lower(): f.dataType for f in (hints.fields if hints else [])}
    names = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
             "boolean": T.BooleanType()}
    fields = []
    for r in rows:
        dtype = hinted.get(r.field.lower(), names.get(r.type, T.StringType()))
        fields.append(T.StructField(r.field, dtype))
    return T.StructType(fields)
