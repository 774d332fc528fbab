"""CSV with a header row, RFC 4180 quoting and no type inference.

Text is written and read without trimming, so leading and trailing white space survives a
round trip. Malformed lines are kept, with their text, apart from the parsed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"
# A file with line breaks in its texts is read by one task, so exports are cut into files of this many rows.
ROWS_PER_FILE = 200_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Export rows as CSV with a header; NULL is an empty field, no index column is added."""
    df.write.mode("errorifexists").options(**_COMMON, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    multiline: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Read CSV under a declared schema; returns ``(rows, malformed)``.

    ``rows`` has exactly the declared columns; ``malformed`` holds the text of every record that did
    not fit the schema, in column ``line``, next to whatever fields did parse. Quoted texts may have line
    breaks, so each file is read by one task; without ``multiline`` they may not, and files are split.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
    raw = (
        spark.read.schema(with_corrupt)
        .options(**_COMMON)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("multiLine", "true" if multiline else "false")
        .option("enforceSchema", "false")
        .csv(path)
    )
    good = raw.where(F.col(CORRUPT).isNull()).select(*[f"`{f.name}`" for f in schema.fields])
    bad = raw.where(F.col(CORRUPT).isNotNull()).withColumnRenamed(CORRUPT, "line")
    return good, bad
