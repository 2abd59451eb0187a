"""Gzip tab-separated exports with a header line, no quoting and ``NA`` for missing values.

Writing refuses any text value holding a tab or a line break: without quoting such a value would
shift columns or split rows. The check runs inside the write job itself (``raise_error`` in the
projection), so it costs no extra pass over the data. Reading binds columns by header name and casts
them to the requested schema. ``NA`` reads back as null, and so does an empty field of a column that is not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from genedup.schemas import bind_schema
from genedup.sources.publish import publish

NULL_TEXT = "NA"

_WRITE_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "compression": "gzip",
    "nullValue": NULL_TEXT,
    "emptyValue": "",
    "quote": "",
    "escapeQuotes": "false",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

def refuse_separators(df: DataFrame, what: str = "value") -> DataFrame:
    """Fail the job when a text column holds a tab, carriage return or line feed."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            bad = c.rlike("[\t\r\n]")
            message = F.lit(f"{what} in column {field.name} holds a tab or line break: ")
            c = F.when(bad, F.raise_error(F.concat(message, c))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_tsv_gzip(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as gzip TSV under ``path``, replacing what was there once all is written.

    The output is a folder of part files; ``single_file`` merges to one part, which only suits small
    tables because one task then writes everything.
    """
    write_all_tsv_gzip({path: df.coalesce(1) if single_file else df})


def write_all_tsv_gzip(tables: dict[str, DataFrame]) -> None:
    """Write each table as gzip TSV under its path. If a value of any is refused, all earlier files stay as they were."""
    def writer(df: DataFrame):
        return lambda path: refuse_separators(df).write.options(**_WRITE_OPTIONS).csv(path)

    spark = next(iter(tables.values())).sparkSession
    publish(spark, {path: writer(df) for path, df in tables.items()})


def read_tsv(spark: SparkSession, path: str, schema: StructType | None = None,
             rename: dict[str, str] | None = None, empty_as_null: bool = False) -> DataFrame:
    """Read a gzip (or plain) TSV export by header name; codec comes from the file extension.

    Downloads leave missing values empty: ``empty_as_null`` reads them as such in text columns too.
    """
    lines = spark.read.text(path)
    first = lines.first()
    header = first[0] if first else "\t".join(schema.names if schema else [])
    fields = F.split("value", "\t", -1)
    # Every part file starts with the header.
    raw = lines.where(F.col("value") != header).select(
        *(F.nullif(F.get(fields, F.lit(i)), F.lit(NULL_TEXT)).alias(name) for i, name in enumerate(header.split("\t"))))
    if empty_as_null:
        raw = raw.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns))
    if rename:
        raw = raw.withColumnsRenamed({k: v for k, v in rename.items() if k in raw.columns})
    if schema is None:
        return raw
    numbers = [f.name for f in schema.fields if f.name in raw.columns and not isinstance(f.dataType, StringType)]
    return bind_schema(raw.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in numbers}), schema)
