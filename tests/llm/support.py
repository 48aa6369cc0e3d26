"""Small synthetic corpora and DataFrame helpers for tests."""

import random
import string

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic edge cases for tokenizers, splitters and parsers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "a",
    "I'll  say:\n\n it's 3.50 €\t\r\n",
    "Ünïcödé 漢字 🌱\u00a0\u2003\x00\x1c end",
    "before\n\n<|endoftext|> after <s>",
]
LONG_TEXT = " ".join(f"word{i % 5_000}" for i in range(300_000))


def create_df(spark, schema, rows, **extra_columns):
    """Create a multi-partition DataFrame from tuples, with optional constant columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    for name, value in extra_columns.items():
        table = table.append_column(name, pa.repeat(value, len(table)))
    return spark.createDataFrame(table).repartition(3)


def create_documents_df(spark, texts, **extra_columns):
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts), **extra_columns)


def collect_column_by_id(df, column):
    """Collect a column's values, ordered by doc_id."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]
