"""Load exported CSV folders back into typed tables.

The reader's own rule makes every empty field NULL. In an export an empty text is a
value, so a text column is NULL only where a line ends before it. Such short lines are
told by their number of fields, counted in the line as written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuecraft.sources.store import _hadoop_path

#: Quotes inside a field are doubled; spaces around text and line breaks within quotes belong to it.
FORM = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
LINE = "__line"


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all files under ``path``, each with one header line, in the types of ``schema``.

    Numbers and dates that are empty or cannot be read are NULL, and so are the last
    fields of a line that has too few. Text is kept exactly as exported.
    """
    columns = T._parse_datatype_string(schema).fields
    text = T.StructType([T.StructField(c.name, T.StringType()) for c in columns] + [T.StructField(LINE, T.StringType())])
    rows = spark.read.options(multiLine=True, columnNameOfCorruptRecord=LINE, **FORM).schema(text).csv(path)
    unquoted = F.regexp_replace(LINE, r'"(?:[^"]|"")*+"', "")
    fields = F.when(F.col(LINE).isNotNull(), F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1)
    typed = []
    for i, c in enumerate(columns):
        value = F.col(c.name)
        if isinstance(c.dataType, T.StringType):
            value = F.when(F.coalesce(fields > i, F.lit(True)), F.coalesce(value, F.lit("")))
        else:
            value = value.try_cast(c.dataType)
        typed.append(value.alias(c.name))
    return rows.select(*typed)


def parts(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """The folders ``column=value`` under ``path`` by value; one without files is left out."""
    fs, folder = _hadoop_path(spark, path)
    found = {}
    for f in fs.listStatus(folder) if fs.exists(folder) else []:
        name = f.getPath().getName()
        if name.startswith(f"{column}=") and any(x.getPath().getName().startswith("part-") for x in fs.listStatus(f.getPath())):
            found[name.removeprefix(f"{column}=")] = os.path.join(path, name)
    return found
