"""CSV deliveries: fixed schema, malformed records kept apart instead of stopping the load.

A delivery is a CSV file or a folder of them, UTF-8 with a header row.  An empty
field is null and ``""`` is an empty string; quotes inside a quoted field are
doubled; white space belongs to the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAD_RECORD = "bad_record"

# An empty field is read as ``nullValue``; a character that no text holds keeps it apart from "".
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": "\ufffe", "emptyValue": "", "lineSep": "\n"}


def read_delivery(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """The records of ``path`` with the columns of ``schema`` and ``bad_record``.

    ``bad_record`` is null for a sound record.  A record with too few or too many
    fields, or with a value that does not fit its type, has its text there and
    nulls elsewhere.  A header that names other columns stops the load.

    With ``multi_line`` quoted fields may hold line breaks and one task reads a
    whole file, so deliver many files.  Without it every line is a record: large
    files are read by many tasks, and an unclosed quote spoils only its own line.
    """
    wanted = T.StructType([*schema.fields, T.StructField(BAD_RECORD, T.StringType())])
    reader = spark.read.schema(wanted).options(**CSV_OPTIONS, enforceSchema=False, multiLine=multi_line)
    records = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BAD_RECORD).csv(path)
    bad = F.regexp_replace(BAD_RECORD, r"\r?\n\z", "")
    sound = [F.when(F.col(BAD_RECORD).isNull(), F.col(name)).alias(name) for name in schema.fieldNames()]
    return records.select(*sound, bad.alias(BAD_RECORD))
