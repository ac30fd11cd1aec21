"""CSV files as they arrive, one per row, split into typed fact rows and rejected lines.

A file is rejected whole unless its first line names its table's columns.  Any
later line is rejected when its quotes are broken, its number of fields differs
or a number is none.  Everything is decided from the file alone by column
expressions, so batch sizes, stops and restarts cannot change the outcome, and
accepted and rejected lines leave in one write that happens once.

Line breaks always end a line, also within quotes; empty lines count for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater import schemas

#: One field with the comma before it: in quotes, where a doubled quote stands for one, or without any quote.
FIELD = r'\G,("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
WHOLE_NUMBER = "^-?[0-9]+$"
FILE_REJECTED, BROKEN_QUOTES, FIELD_COUNT, NOT_A_NUMBER = "wrong_header", "broken_quotes", "field_count", "not_a_number"


def _output_fields() -> dict[str, T.DataType]:
    """Every column of the three fact tables under its lower-case name, each once."""
    return {field.name.lower(): field.dataType for schema in schemas.FACT_RAW_SCHEMAS.values() for field in schema}


ACCEPTED = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("table_name", T.StringType()),
                         *(T.StructField(name, kind) for name, kind in _output_fields().items())])
LINES = T.StructType([*ACCEPTED, T.StructField("line_number", T.IntegerType()), T.StructField("line", T.StringType()),
                      T.StructField("reason", T.StringType()), T.StructField("accepted", T.BooleanType())])


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array, empty ones as NULL; NULL for a line with broken quotes."""
    started = F.concat(F.lit(","), line)
    found = F.regexp_extract_all(started, F.lit(FIELD), F.lit(1))
    # The fields and a comma before each make up the whole line, unless something is left between them.
    length = F.aggregate(found, F.lit(0), lambda total, field: total + F.length(field) + 1)
    plain = F.transform(found, lambda field: F.nullif(
        F.when(field.startswith('"'), F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')))
        .otherwise(field), F.lit("")))
    return F.when(length == F.length(started), plain)


def split_files(files: DataFrame) -> DataFrame:
    """Every line of ``files`` (``file_id, table_name, content``) that counts, with its values or its ``reason``.

    A rejected file gives one row with its first line.  Files for an unknown
    table have no right header; a file without any line has no rows at all.
    """
    header = None
    for table, schema in schemas.FACT_RAW_SCHEMAS.items():
        names = F.array(*map(F.lit, schema.fieldNames()))
        header = F.when(F.col("table_name") == table, names) if header is None else header.when(
            F.col("table_name") == table, names)
    numbered = F.transform(F.split("content", "\r?\n"), lambda line, i: F.struct(
        (i + 1).alias("line_number"), line.alias("line")))
    lines = (files.select("file_id", "table_name", header.alias("header"),
                          F.filter(numbered, lambda x: x["line"] != "").alias("lines"))
             .withColumn("good", F.coalesce(split_fields(F.get("lines", F.lit(0))["line"]) == F.col("header"), F.lit(False)))
             .select("file_id", "table_name", "header", "good", F.explode(
                 F.when(F.col("good"), F.slice("lines", F.lit(2), F.size("lines"))).otherwise(F.slice("lines", 1, 1))))
             .select("file_id", "table_name", "header", "good", "col.*", split_fields(F.col("col.line")).alias("fields")))
    values, wrong_number = {}, F.lit(False)
    for name, kind in _output_fields().items():
        place = F.array_position(F.transform("header", F.lower), F.lit(name)).cast("int")
        text = F.when(place > 0, F.get("fields", place - 1))
        values[name] = text
        if not isinstance(kind, T.StringType):
            values[name] = F.when(text.rlike(WHOLE_NUMBER), text.try_cast(kind))
            wrong_number = wrong_number | text.isNotNull() & values[name].isNull()
    reason = (F.when(~F.col("good"), FILE_REJECTED).when(F.col("fields").isNull(), BROKEN_QUOTES)
              .when(F.size("fields") != F.size("header"), FIELD_COUNT).when(wrong_number, NOT_A_NUMBER))
    judged = lines.select("*", reason.alias("reason"))
    kept = F.col("reason").isNull()
    return judged.select("file_id", "table_name", *(F.when(kept, value).alias(name) for name, value in values.items()),
                         "line_number", F.when(~kept, F.col("line")).alias("line"), "reason", kept.alias("accepted"))


def store_lines(files: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the lines of arriving files to the table at ``path``, accepted and rejected ones in folders of their own."""
    writer = (split_files(files).writeStream.format("parquet").outputMode("append").partitionBy("accepted")
              .option("path", path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def accepted_rows(lines: DataFrame) -> DataFrame:
    return lines.where("accepted").select(ACCEPTED.fieldNames())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``file_id, table_name, line_number, line, reason`` of what was set aside."""
    return lines.where("NOT accepted").select("file_id", "table_name", "line_number", "line", "reason")
