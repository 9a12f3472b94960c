"""Corpus table readers and column expressions shared across operators."""

import json
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"

# ASCII whitespace, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``<data_dir>/documents.parquet``."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``<data_dir>/pages.parquet``."""
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from a single SQL literal, for settings such as rules or weights."""
    struct = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records), ArrayType(struct)))
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    return ascii_lower(F.regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 2)


def document_key(*extra_cols: str) -> Column:
    """Build a compact join key, ``document``, that works even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"), *extra_cols).alias(
        "document"
    )


def pack_columns(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid collisions with working columns."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by ``pack_columns``, adding or replacing ``result_cols``."""
    row = F.col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
