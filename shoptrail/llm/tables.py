"""Readers for the corpus tables in a data directory. Each table is a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read human annotations for a subset of documents: doc_id and the 0/1 labels quality and toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: page_id, url and html."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")
