"""Reading CSV files that are held as text, one file per row.

Replication writes the ``books`` table to the raw zone as CSV objects; the
lake listing stores each object's whole content as a string. Records and fields
are cut inside the JVM by regular expressions that never go back over what they
have matched, so a file takes one pass and its size doesn't matter. A file's
records then stand in rows of their own, and everything after the cut runs in
parallel.

CSV rules: records end at LF or CRLF outside quotes; a field in double
quotes may hold commas, line breaks and doubled quotes; an empty unquoted
field is NULL and ``""`` is the empty string; a quote left open at the end
of the file, or text after a closing quote, makes its record malformed.
Empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.operators.layout import target_partitions

# What an unquoted field holds, and what may follow a closing quote: a CR ends a record only before an LF.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED}(?:"{_PLAIN}|\z)|(?!"){_PLAIN})'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
#: Numbers as Spark writes them; a cast would also take '9.5f' or ' 12'.
_NUMBERS = {
    "bigint": r"^-?[0-9]+$", "int": r"^-?[0-9]+$",
    "double": r"^(?:-?[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?|NaN|-?Infinity)$",
}


def split_records(content: Column) -> Column:
    """The records of a CSV text without their line ends; empty lines are left out."""
    return F.filter(F.regexp_extract_all(content, F.lit(_RECORD), F.lit(1)), lambda r: r != "")


def split_fields(record: Column) -> Column:
    """The fields of a record as they are written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1))


def field_value(field: Column) -> Column:
    """What a field stands for."""
    inner = F.regexp_replace(F.regexp_substr(field, F.lit(rf"^{_QUOTED}")), r'^"', "")
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(F.nullif(field, F.lit("")))


def quote_error(fields: Column) -> Column:
    """Why a record's quotes are malformed, or NULL."""
    after = F.transform(F.filter(fields, lambda f: f.startswith('"')), lambda f: F.regexp_replace(f, rf"^{_QUOTED}", ""))
    return F.when(F.exists(after, lambda a: a == ""), "unterminated_quote").when(F.exists(after, lambda a: a != '"'), "text_after_quote")


def csv_records(files: DataFrame) -> DataFrame:
    """(path, written_at, record_no, header, fields, error) for every data
    record of every file, numbered from 1; the header travels with its
    file's records, so no join is needed to name the fields."""
    cut = files.where(F.col("content").isNotNull()).select("path", "written_at", split_records(F.col("content")).alias("records"))
    head = split_fields(F.get("records", F.lit(0)))
    # The header is read first, so that a record's row never carries the whole file.
    headed = cut.select("path", "written_at", F.when(quote_error(head).isNull(), F.transform(head, field_value)).alias("header"), "records")
    rows = headed.select("path", "written_at", "header", F.posexplode("records").alias("record_no", "record")).where("record_no > 0")
    rows = rows.repartition(target_partitions(files), "path", "record_no").withColumn("written", split_fields(F.col("record")))
    return rows.select("path", "written_at", "record_no", "header", F.transform("written", field_value).alias("fields"), quote_error(F.col("written")).alias("error"))


def typed_csv_rows(files: DataFrame, schema: T.StructType) -> DataFrame:
    """Records of CSV files mapped by their header to ``schema``.

    Returns every data record with ``ok`` and ``reason``: malformed records
    (a quote problem, a field count other than the header's, or a value that
    isn't written as its declared type) have ``ok`` false and keep their raw
    fields for the quarantine, and so do all records under a header that leaves
    a name empty or gives one twice. Other files aren't affected.
    """
    header, fields = F.col("header"), F.col("fields")
    cols, checks = [], []
    for f in schema.fields:
        raw = F.get(fields, F.array_position(header, f.name).cast("int") - 1)
        if isinstance(f.dataType, T.StringType):
            value = raw
        else:
            value = F.when(raw.rlike(_NUMBERS[f.dataType.simpleString()]), raw.try_cast(f.dataType))
            checks.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"{f.name}_invalid")))
        cols.append(value.alias(f.name))
    reason = F.coalesce(
        F.col("error"),
        F.when(header.isNull(), F.lit("no_header")),
        F.when((F.size(F.array_distinct(header)) < F.size(header)) | F.exists(header, lambda name: name.isNull()), F.lit("bad_header")),
        F.when(F.size(fields) != F.size(header), F.lit("field_count")),
        *checks)
    return csv_records(files).select("path", "written_at", "record_no", *cols, "fields", reason.alias("reason")).withColumn("ok", F.col("reason").isNull())
