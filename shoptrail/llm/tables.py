"""Schemas and reader for the text corpus tables, each stored as a ``<table>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table from the ``source`` folder using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{source.rstrip('/')}/{table}.parquet"
    )
