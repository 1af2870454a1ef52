"""Queries that run each operator on its full input table, given a SparkSession and a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (
    bpe,
    exact_dedup,
    imatch,
    language,
    mixing,
    secret_scan,
    sharding,
    simhash,
    tables,
    toxicity,
)
from shoptrail.llm.main_text import extract_main_text, train_extractor
from shoptrail.llm.page_layouts import generate_labelled_pages
from shoptrail.llm.texts import sha256
from shoptrail.workspace import output_folder

# Weights assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)

SHARDS = tuple(f"shard-{index:02}" for index in range(16))
TOKENIZER_FILE = "word_bpe_49k.json"

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id,
             translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
      FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id in its connected component (Hamming distance <= 4)."""
    clusters = simhash.find_near_duplicates(tables.documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 1, 2, 3 and report the number of words sampled from each document."""
    return mix_by_standard_weights(tables.documents(spark, data_dir)).report()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it is rejected as toxic."""
    docs = tables.documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, train_toxicity_chain(docs, tables.read_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        (F.col("toxicity.toxic") >= toxicity.THRESHOLD).alias("toxic"),
        F.col("toxicity.toxic").alias("p_toxic"),
        F.col("toxicity.junk").alias("p_junk"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = tables.documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum doc_id in each document's group of exact duplicates, ignoring ASCII case."""
    duplicate_groups = exact_dedup.find_exact_duplicates(
        tables.documents(spark, data_dir)
    )
    return duplicate_groups.withColumnRenamed("digest", "text_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of those in known formats."""
    docs = tables.documents(spark, data_dir)
    scanned = secret_scan.scan_secrets(
        docs,
        secret_scan.train_randomness_model(secret_scan.generate_labelled_samples(docs)),
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_FORMATS
        ),
        sha256(format_spans(filter_spans(*secret_scan.SECRET_FORMATS))).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents partitioned into 16 shards and return each document's slot and shard."""
    path = f"{output_folder(spark, output_dir)}/shards"
    return sharding.write_shards(
        tables.documents(spark, data_dir), path, SHARDS
    ).select("doc_id", "slot", "shard")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        tables.read_pages(spark, data_dir),
        train_extractor(generate_labelled_pages(spark)),
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenized = tokenize(tables.documents(spark, data_dir), tokenizer_dir)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id", "n_tokens", sha256(ids).alias("ids_sha256"), "decoded_sha256"
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match signatures using a lexicon built from the whole corpus."""
    docs = tables.documents(spark, data_dir)
    return imatch.add_fingerprints(docs, imatch.build_lexicon(docs)).select(
        "doc_id", "fingerprint"
    )


def train_toxicity_chain(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ClassifierChain:
    """Train a classifier chain on `labels` that predicts `junk` (quality 0) and then `toxic`."""
    targets = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.train_chain(docs, targets, ["junk", "toxic"])


def mix_by_standard_weights(docs: DataFrame) -> mixing.Mix:
    """Mix the sources by `SOURCE_WEIGHTS`, using the total word count of `docs` as the budget."""
    sources = mixing.list_sources(docs)
    return mixing.mix_sources(docs, dict(zip(sources, cycle(SOURCE_WEIGHTS))))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's doc_id, `token_ids`, `n_tokens`, and the digest of its decoded text."""
    tokenizer = bpe.Tokenizer.load(TOKENIZER_FILE, tokenizer_dir)
    tokenized = bpe.round_trip(docs.select("doc_id", "text"), tokenizer)
    n_tokens = F.size("token_ids").cast("bigint")
    digest = sha256(F.col("decoded"))
    return tokenized.select(
        "doc_id",
        "token_ids",
        n_tokens.alias("n_tokens"),
        digest.alias("decoded_sha256"),
    )
