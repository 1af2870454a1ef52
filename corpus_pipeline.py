"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last
preserve the input columns, including extra ones. Every stage treats null text as an empty string and other
nulls as ordinary values, processes text without truncation, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import exact_dedup, queries, simhash, tables, toxicity
from shoptrail.workspace import materialize, release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop flagged rows. Keep empty texts and duplicates."""
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_chain(docs, tables.read_labels(spark, sf_dir))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep exactly one row per group, with the largest doc_id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates. Keep exactly one row per SimHash cluster, with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with source weights cycling through 1, 2, 3, up to three copies per row. Drop texts without words."""
    return queries.mix_by_standard_weights(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the doc_id, token ids and digest of the decoded text for every row of the mix, including duplicates."""
    return queries.tokenize(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized in the shared directory and released once the next stage completes.
    """
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
