"""Read and write CSV extracts of the staging table for the downstream system."""

from pyspark.sql import DataFrame, SparkSession

from merchfeed.sources.schemas import STAGING_SCHEMA

# RFC 4180 quoting. Spark would otherwise trim whitespace, treat backslashes as escapes, infer the
# line separator and drop NUL characters and microseconds.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
RECORDSET_KEY = ("segment_count", "row_id")


def write_extract(staging: DataFrame, output_dir: str) -> None:
    """Write sorted CSV files to `output_dir`, which must not already exist.

    Partitioning by workbook row keeps each row in one file and spreads large workbooks across files.
    """
    partitioned = staging.select(*STAGING_SCHEMA.names).repartition(*RECORDSET_KEY)
    partitioned.sortWithinPartitions(*RECORDSET_KEY, "sort_order").write.options(
        **CSV_OPTIONS
    ).csv(output_dir)


def read_extract(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read CSV extract files with the staging schema.

    Parsing fails on a mismatched header, a record with the wrong number of fields, or a value of
    the wrong type in a column that the query uses.
    """
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    return (
        spark.read.schema(STAGING_SCHEMA)
        .options(multiLine=True, **CSV_OPTIONS, **strict_options)
        .csv(extract_dir)
    )
