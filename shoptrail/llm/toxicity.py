"""Multi-label toxicity classification with a classifier chain.

Each category has a sparse logistic model over text features and the probabilities of the preceding
categories. Training uses out-of-fold probabilities: each row is held out from both feature selection and
fitting, so later models weight those probabilities by how well they generalize to unseen text.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import fsum
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.logistic import fit_lasso, sigmoid
from shoptrail.llm.texts import map_texts, null_to_empty, tokenize_terms
from shoptrail.workspace import materialize

MAX_EXAMPLES = 20_000
MAX_FEATURES = 1_000
NUM_FOLDS = 3
THRESHOLD = 0.5

# Lengths in bytes of the term prefixes used as stems, so that one feature covers a word's inflections.
_STEM_LENGTHS = (4, 5, 6, 7)

# A stem is frequent if it occurs at least twice and more than once per this many terms. Frequent stems get a
# separate feature, since any long text has some harmless word that shares a prefix with an offensive one.
_TERMS_PER_OCCURRENCE = 200

# Critical value of the likelihood-ratio test (G-test) at p = 0.01.
_MIN_G_STATISTIC = 6.63

_UPPER_CASE = ascii_uppercase.encode()
_PUNCTUATION = punctuation.encode()


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's model, with weights for text features (`cues`) and preceding category probabilities (`earlier`)."""

    category: str
    bias: float
    cues: dict[bytes, float]
    earlier: tuple[float, ...]


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers in prediction order."""

    links: tuple[CategoryClassifier, ...]

    @cached_property
    def _beginnings(self) -> frozenset[bytes]:
        return feature_prefixes(
            feature for model in self.links for feature in model.cues
        )

    def predict(self, text: str) -> dict[str, float]:
        """Predict the probability of each category. A text with no terms scores 0 in every category."""
        features = cues(text, self._beginnings)
        probabilities = {}
        for model in self.links:
            feature_score = fsum(
                model.cues[feature] for feature in model.cues.keys() & features
            )
            chain_score = fsum(
                weight * probability
                for weight, probability in zip(model.earlier, probabilities.values())
            )
            probabilities[model.category] = (
                float(sigmoid(model.bias + feature_score + chain_score))
                if features
                else 0.0
            )
        return probabilities


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    num_folds: int = NUM_FOLDS,
    penalty: float = 1.0,
) -> ClassifierChain:
    """Train a chain over `categories`, in order, from the 0/1 columns of the same names in `labels`.

    At most `max_examples` labelled ids are sampled by hash. Spark counts their features and selects up to
    `max_features` per model; only the selected features' per-example indicators are collected for fitting.
    `penalty` is the L1 penalty for a feature at the selection threshold, and scales inversely with the G-statistic.

    A null label excludes the row from that category, and a null id excludes it from all. Duplicate ids are
    merged into one example using the maximum text and labels. A category with no positive examples, as with
    empty input, is never predicted. Other columns are not read.
    """
    if not categories or num_folds < 2:
        raise ValueError("a chain needs at least one category and two folds")
    examples = _sample_training_examples(
        docs, labels, categories, id_column, text_column, max_examples, num_folds
    )
    # Models are keyed by (category index, held-out fold). Fold `num_folds` is empty, so it holds out no rows.
    model_keys = [
        (category_index, fold)
        for category_index in range(len(categories) - 1)
        for fold in range(num_folds)
    ]
    model_keys += [
        (category_index, num_folds) for category_index in range(len(categories))
    ]
    selected = _select_features(examples, model_keys, max_features)
    fold_ids, targets, feature_rows = _collect_training_data(
        examples, sorted(set().union(*selected.values())), len(categories)
    )

    classifiers = []
    out_of_fold = np.zeros(targets.shape)
    for category_index, fold in sorted(model_keys):
        g_stats, train_mask = selected[category_index, fold], (
            fold_ids != fold
        ) & ~np.isnan(targets[:, category_index])
        columns = [
            (np.arange(len(targets)), probabilities)
            for probabilities in out_of_fold[:, :category_index].T
        ]
        columns += [
            (feature_rows[feature], np.ones(len(feature_rows[feature])))
            for feature in g_stats
        ]
        penalties = [penalty] * category_index + [
            penalty * _MIN_G_STATISTIC / g_stat for g_stat in g_stats.values()
        ]
        bias, weights, margins = fit_lasso(
            columns, targets[:, category_index] == 1, train_mask, penalties
        )
        out_of_fold[fold_ids == fold, category_index] = sigmoid(
            margins[fold_ids == fold]
        )
        if fold == num_folds:
            feature_weights = {
                feature: weight
                for feature, weight in zip(g_stats, weights[category_index:])
                if weight
            }
            classifiers.append(
                CategoryClassifier(
                    categories[category_index],
                    bias,
                    feature_weights,
                    tuple(weights[:category_index]),
                )
            )
    return ClassifierChain(tuple(classifiers))


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    text_column: str = "text",
    output_column: str = "toxicity",
) -> DataFrame:
    """Add or replace `output_column` with a struct of per-category probabilities, without a shuffle.

    Texts are never truncated. Null texts and texts with no terms score 0 in every category.
    All rows, including duplicates, and all other columns are preserved. Empty input returns no rows.
    """
    return docs.withColumn(
        output_column, _predict_probabilities(docs, chain, text_column)
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str = "toxic",
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose `score_toxicity` probability for `category` is below `threshold`, preserving all columns."""
    return docs.filter(
        _predict_probabilities(docs, chain, text_column)[category] < threshold
    )


def cues(text: str, prefixes: frozenset[bytes] | None = None) -> set[bytes]:
    """Extract a text's features: terms, stems, frequent stems and style buckets.

    If `prefixes` is given (see `feature_prefixes`), skip terms that cannot produce a relevant feature.
    """
    terms = tokenize_terms(text)
    if not terms:
        return set()
    features = _style_features(text.encode(), terms)
    count_threshold = max(len(terms) // _TERMS_PER_OCCURRENCE, 1)
    if prefixes is not None:
        prefix_length = min(_STEM_LENGTHS)
        terms = [term for term in terms if term[:prefix_length] in prefixes]
    stem_counts = Counter(
        [
            term[:length]
            for length in _STEM_LENGTHS
            for term in terms
            if len(term) >= length
        ]
    )
    features.update(stem_counts, [term + b"$" for term in set(terms)])
    features.update(
        [stem + b"+" for stem, count in stem_counts.items() if count > count_threshold]
    )
    return features


def feature_prefixes(features: Iterable[bytes]) -> frozenset[bytes]:
    """Return the prefixes of terms that can produce any of `features`."""
    return frozenset(
        feature.rstrip(b"$+")[: min(_STEM_LENGTHS)] for feature in features
    )


def _style_features(content: bytes, terms: list[bytes]) -> set[bytes]:
    """Return bucketed features for length, lexical diversity, uppercase ratio and punctuation ratio."""
    features = {
        b"#length%d" % len(terms).bit_length(),
        b"#variety%d" % (10 * len(set(terms)) // len(terms)),
    }
    for template, chars in (
        (b"#upper%d", _UPPER_CASE),
        (b"#punctuation%d", _PUNCTUATION),
    ):
        features.add(
            template
            % (
                10
                * (len(content) - len(content.translate(None, chars)))
                // len(content)
            )
        )
    return features


def _predict_probabilities(
    docs: DataFrame, chain: ClassifierChain, text_column: str
) -> Column:
    fields = ", ".join(f"`{model.category}`: double" for model in chain.links)
    return map_texts(docs.sparkSession, chain.predict, text_column, f"struct<{fields}>")


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_column: str,
    text: str,
    max_examples: int,
    num_folds: int,
) -> DataFrame:
    """Sample up to `max_examples` ids, each with its `text`, `fold` and `labels` array."""
    label_array = F.array(
        *(F.max(F.col(category).cast("double")) for category in categories)
    )
    labels_by_id = labels.groupBy(F.col(id_column).alias("id")).agg(
        label_array.alias("labels")
    )
    sample = labels_by_id.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(
        F.col(id_column).alias("id"), null_to_empty(text).alias("text")
    ).join(F.broadcast(sample), "id")
    deduplicated = texts.groupBy("id", "labels").agg(F.max("text").alias("text"))
    # Assign identical texts to the same fold to prevent label leakage.
    return materialize(
        deduplicated.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(num_folds)))
    )


def _select_features(
    examples: DataFrame, model_keys: list[tuple[int, int]], max_features: int
) -> dict[tuple[int, int], dict[bytes, float]]:
    """Select each model's top `max_features` features by G-statistic on its training rows, in descending order."""
    count_aggs = [
        F.count_if(
            (F.col("fold") != fold) & (F.col("labels")[category_index] == label)
        ).alias(f"model{model_index}_{label}")
        for model_index, (category_index, fold) in enumerate(model_keys)
        for label in (0, 1)
    ]
    totals = examples.agg(*count_aggs).first()
    feature = F.explode(
        map_texts(examples.sparkSession, _extract_feature_list, "text", "array<binary>")
    )
    counts = (
        examples.select("fold", "labels", feature.alias("cue"))
        .groupBy("cue")
        .agg(*count_aggs)
    )
    count_columns = [
        (f"model{model_index}_1", f"model{model_index}_0")
        for model_index in range(len(model_keys))
    ]
    g_stats = F.array(
        *(
            _g_statistic(F.col(pos), F.col(neg), totals[pos], totals[neg])
            for pos, neg in count_columns
        )
    )
    scored = counts.select("cue", F.posexplode(g_stats).alias("model", "evidence"))
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("evidence"), F.length("cue"), "cue")
    )
    ranked = scored.filter(F.col("evidence") > _MIN_G_STATISTIC).select(
        "model", rank.alias("rank"), "cue", "evidence"
    )
    selected = defaultdict(dict)
    for model_index, _, feature_name, g_stat in sorted(
        ranked.filter(F.col("rank") <= max_features).collect()
    ):
        selected[model_keys[model_index]][bytes(feature_name)] = g_stat
    return selected


def _extract_feature_list(text: str) -> list[bytes]:
    return list(cues(text))


def _g_statistic(pos: Column, neg: Column, total_pos: int, total_neg: int) -> Column:
    """Compute the G-statistic of a feature present in `pos` positive and `neg` negative rows.

    Return 0 unless the feature is associated with the positive class.
    """

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (a + b))).otherwise(0.0)
            for count in (a, b)
        )

    gain = (
        log_likelihood(pos, neg)
        + log_likelihood(total_pos - pos, total_neg - neg)
        - log_likelihood(F.lit(total_pos), F.lit(total_neg))
    )
    return F.when(pos * total_neg > neg * total_pos, 2 * gain).otherwise(0.0)


def _collect_training_data(
    examples: DataFrame, features: list[bytes], num_categories: int
) -> tuple[np.ndarray, np.ndarray, dict[bytes, np.ndarray]]:
    """Collect folds and labels ordered by example id, plus a mapping from each feature to its row indices."""
    vocabulary = {feature: index for index, feature in enumerate(features)}

    def encode_features(text: str) -> list[int]:
        return [vocabulary[feature] for feature in vocabulary.keys() & cues(text)]

    encoded = map_texts(examples.sparkSession, encode_features, "text", "array<int>")
    table: pa.Table = (
        examples.select("id", "fold", "labels", encoded.alias("cues"))
        .toArrow()
        .sort_by("id")
    )
    feature_lists = table["cues"].combine_chunks()
    feature_ids = feature_lists.flatten().to_numpy()
    row_indices = feature_lists.value_parent_indices().to_numpy()[
        np.argsort(feature_ids, kind="stable")
    ]
    feature_rows = dict(
        zip(
            features,
            np.split(
                row_indices, np.bincount(feature_ids, minlength=len(features)).cumsum()
            ),
        )
    )
    targets = (
        table["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, num_categories)
    )
    return table["fold"].to_numpy(), targets, feature_rows
