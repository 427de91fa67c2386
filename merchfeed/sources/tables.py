"""Read the input tables from a folder of Parquet tables or from the catalog."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from merchfeed.session import run_concurrently
from merchfeed.sources.schemas import INPUT_SCHEMAS, TEXT, require_columns

# A folder with `<table>.parquet` for each table, or a mapping to catalog table or view names.
Source = str | Mapping[str, str]

# Columns used only to filter on constant codes. Empty strings and nulls behave the same in those
# filters, and skipping normalization allows predicate pushdown to the Parquet scan.
SELECTOR_COLUMNS = {
    "article_chars": {"atinn", "klart"},
    "master_records": {"src", "spras", "vkorg", "status", "textcat", "atinn", "atwrt"},
    "code_lists": {"src", "spras"},
    "run_log": {"job"},
}


def table_path(input_dir: str, table: str) -> str:
    """Return the Parquet path of a table in `input_dir`."""
    return f"{input_dir}/{table}.parquet"


def database_source(database: str) -> Source:
    """Map each input table to the catalog table of the same name in `database`."""
    return {table: f"{database}.{table}" for table in INPUT_SCHEMAS}


def with_empty_as_null(df: DataFrame, table: str) -> DataFrame:
    """Convert empty strings to null in a batch or streaming DataFrame, as the source systems do."""
    excluded_columns = SELECTOR_COLUMNS.get(table, ())
    select_exprs = [
        (
            f"if({field.name} = '', null, {field.name}) AS {field.name}"
            if field.dataType == TEXT and field.name not in excluded_columns
            else field.name
        )
        for field in INPUT_SCHEMAS[table]
    ]
    return df.selectExpr(*select_exprs)


def filter_by_source(df: DataFrame, source: str) -> DataFrame:
    """Filter a multi-source table (master records, code lists) to a single source."""
    return df.filter(f"src = '{source}'")


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The table `{name}`.")


class Tables:
    """The tables of a source, loaded lazily with their declared schemas.

    Each table's files are listed once, so all steps of a run see the same files.
    """

    cells = _table_property("mat_cells")
    workbooks = _table_property("workbooks")
    seasons = _table_property("seasons")
    field_map = _table_property("field_map")
    ledger = _table_property("adoption_ledger")
    run_log = _table_property("run_log")
    reporting = _table_property("mat_reporting")
    stylecolors = _table_property("stylecolors")
    articles = _table_property("articles")
    characteristics = _table_property("article_chars")
    master = _table_property("master_records")
    codes = _table_property("code_lists")

    def __init__(self, spark: SparkSession, source: Source, **overrides: DataFrame):
        """`overrides` replaces source tables by name; their empty strings must already be null."""
        if unknown_tables := overrides.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown_tables)}")
        self.spark = spark
        self.source = source
        self._frames = overrides

    def read(self, table: str) -> DataFrame:
        """Return a table by its stored name, loading it on first access."""
        if table not in self._frames:
            raw_df = self._open(table, self.spark.read.schema(INPUT_SCHEMAS[table]))
            self._frames.setdefault(table, with_empty_as_null(raw_df, table))
        return self._frames[table]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.source, **{**self._frames, **overrides})

    def check(self, *tables: str) -> None:
        """Raise `SchemaError` if any of the named source tables does not match its declared schema."""
        run_concurrently(self.spark, *(partial(self._check, table) for table in tables))

    def _check(self, table: str) -> None:
        require_columns(table, self._open(table, self.spark.read).schema)
        self.read(table)

    def _open(self, table: str, reader: DataFrameReader) -> DataFrame:
        if isinstance(self.source, str):
            return reader.parquet(table_path(self.source, table))
        # The session caches a table's file listing, which may be stale from a previous run.
        self.spark.catalog.refreshTable(self.source[table])
        return self.spark.table(self.source[table])
