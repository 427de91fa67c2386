"""Fixtures for building small test corpora."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from merchfeed.llm.corpus import TABLE_SCHEMAS

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float32()),
}


@pytest.fixture
def corpus_of(tmp_path_factory):
    """Return a factory that writes tuples to a corpus directory.

    Omitted tables are empty and omitted columns are null.
    """

    def write_corpus(**rows_by_table: list[tuple]) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for table, columns in TABLE_SCHEMAS.items():
            schema = pa.schema(
                {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
            )
            records = [dict(zip(columns, row)) for row in rows_by_table.get(table, [])]
            pq.write_table(
                pa.Table.from_pylist(records, schema), corpus_dir / f"{table}.parquet"
            )
        return str(corpus_dir)

    return write_corpus
