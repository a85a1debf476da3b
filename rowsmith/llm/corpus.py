"""What the corpus operators share: reading documents and splitting them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(tables_dir, "documents"))


def id_remainder(doc_id: Column, parts: int) -> Column:
    """A fixed fold of a document: the CRC-32 of its id's text, modulo ``parts``.  A null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(parts)).cast("int")


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))
