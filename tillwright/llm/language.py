"""Language identification using a nearest-centroid classifier on TF-IDF vectors of character n-grams.

Each language has several centroids, fitted with spherical k-means, so different writing styles are not averaged
together. A text is assigned the language of the centroid with the highest cosine similarity. It is *rejected* if that
similarity is far below the baseline for its language and length, since short texts score lower than long ones.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import to_code_points
from tillwright.llm.sampling import sample_labelled_texts
from tillwright.llm.tasks import (
    Columns,
    map_batches,
    temp_column_name,
    whole_text,
    with_computed_columns,
)

UNDETERMINED = "und"
MIN_SCORE_RATIO = 0.4

_FEATURE_BITS = 14
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_CHARS_PER_BATCH = 2**18
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Texts are bucketed by log2 of their n-gram count. A bucket needs a minimum number of texts to get a baseline.
_NUM_LENGTH_BUCKETS = 36
_MIN_TEXTS_PER_BASELINE = 3
_COSINE_STEPS = 100
# Matches keys, addresses and paths rather than words: runs of printable ASCII containing a digit or one of @ / _ =.
_IDENTIFIER_PATTERN = re.compile(r"(?<![!-~])(?=[!-~]*?[0-9@/_=])[!-~]+")
_MIN_WORD_FRACTION = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``centroids`` has one unit-norm column per entry of ``languages``.

    ``usual`` holds the baselines: the median cosine similarity of the training texts per language and length bucket.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual: dict[str, np.ndarray]

    def nearest(self, text: str) -> tuple[str, float, float]:
        """Return the nearest language, its cosine similarity, and log2 of the text's n-gram count."""
        features, counts = count_ngrams(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        cosines = _compute_tfidf_vector(
            features, counts, self.idf
        ) @ self.centroids.take(features, axis=0)
        return (
            self.languages[cosines.argmax()],
            min(round(float(cosines.max()), 6), 1.0),
            float(np.log2(counts.sum())),
        )

    def identify(self, text: str, least_share: float) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected.

        A single key or address can dominate a short text, so rejected texts are rescored with identifiers removed,
        unless too little text would remain.
        """
        prediction = self._judge(text, least_share)
        if not prediction[2]:
            return prediction
        cleaned_text = _IDENTIFIER_PATTERN.sub("", text)
        if len("".join(cleaned_text.split())) < _MIN_WORD_FRACTION * len(text):
            return prediction
        cleaned_prediction = self._judge(cleaned_text, least_share)
        return prediction if cleaned_prediction[2] else cleaned_prediction

    def _judge(self, text: str, least_share: float) -> tuple[str, float, bool]:
        language, cosine, log_length = self.nearest(text)
        return (
            language,
            cosine,
            cosine <= least_share * self.usual_cosine(language, log_length),
        )

    def usual_cosine(self, language: str, log_length: float) -> float:
        if language not in self.usual:
            return 0.0
        return float(
            np.interp(
                log_length - 0.5, np.arange(_NUM_LENGTH_BUCKETS), self.usual[language]
            )
        )


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_rows: int = 6000,
    sample_bytes: int = 2**25,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang`` or no letters.

    Document frequencies and baseline similarities are computed over all remaining rows. Centroids are fitted on a
    sample of at most ``sample_rows`` full texts and ``sample_bytes`` bytes, roughly balanced across languages.
    """
    examples = docs.filter("lang IS NOT NULL").select(
        whole_text().alias("text"), F.expr("string(lang) AS label")
    )
    examples = examples.filter(F.col("text").rlike(r"\p{L}"))
    label_counts = dict(examples.groupBy("label").count().collect())
    if not label_counts:
        return LanguageModel(
            np.ones(_NUM_FEATURES, np.float32),
            np.empty((_NUM_FEATURES, 0), np.float32),
            [],
            {},
        )
    idf = (
        1
        + np.log(
            (1 + sum(label_counts.values()))
            / (1 + _compute_document_frequencies(examples))
        )
    ).astype(np.float32)
    label_count_col = F.create_map(
        *(F.lit(value) for entry in label_counts.items() for value in entry)
    )[F.col("label")]
    sample = sample_labelled_texts(examples, sample_rows, sample_bytes, label_count_col)
    centroids = [np.empty((0, _NUM_FEATURES))]
    languages = []
    for language in sorted(set(sample["label"].to_pylist())):
        texts = sample["text"].filter(sample["label"].to_numpy() == language)
        centroids.append(
            _fit_spherical_kmeans(
                [count_ngrams(text.as_py()) for text in texts],
                idf,
                centroids_per_language,
            )
        )
        languages += [language] * len(centroids[-1])
    model = LanguageModel(
        idf, np.ascontiguousarray(np.vstack(centroids).T, np.float32), languages, {}
    )
    return replace(model, usual=_compute_median_cosines(examples, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, least_share: float = MIN_SCORE_RATIO
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns, using only the full ``text``.

    A text is rejected if its score is at most ``least_share`` times the baseline, both with and without identifiers
    such as keys and addresses; its nearest language is still reported. Texts that are null or have no letters are
    labelled ``und``, scored 0 and rejected, as are all texts if the model is empty. Ties go to the language that sorts
    first. This operation is map-only (no shuffle).
    """
    predict = partial(_predict, model=model, least_share=least_share)
    return with_computed_columns(
        docs, predict, "lang_pred string, score double, rejected boolean", whole_text()
    )


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, least_share: float = MIN_SCORE_RATIO
) -> DataFrame:
    """Filter out rows that ``identify_languages`` would reject, preserving the input schema."""
    rejected_col = temp_column_name()
    predict = partial(_predict, model=model, least_share=least_share)
    flagged_df = with_computed_columns(
        docs, lambda texts: predict(texts)[2:], f"{rejected_col} boolean", whole_text()
    )
    return flagged_df.filter(~F.col(rejected_col)).drop(rejected_col)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature indices and counts of a text's character 1- to 3-grams.

    The text is normalized to lowercase letters, with a single separator around each word.
    """
    counts = np.zeros(_NUM_FEATURES, np.int64)
    context = np.zeros(1, np.uint32)
    text += " "
    for start in range(0, len(text), _CHARS_PER_BATCH):
        code_points = to_code_points(text[start : start + _CHARS_PER_BATCH])
        letters = np.concatenate([context, _build_lowercase_table().take(code_points)])
        keep_mask = letters != 0
        keep_mask[1:] |= letters[:-1] != 0
        keep_mask[0] = True
        letters = letters[keep_mask]
        ngram_hashes = letters * _HASH_MULTIPLIER
        new_hashes = []
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            new_hashes.append(ngram_hashes[max(len(context) - length + 1, 0) :])
            ngram_hashes = (
                ngram_hashes[:-1] + letters[length:] + np.uint32(length)
            ) * _HASH_MULTIPLIER
        counts += np.bincount(
            np.concatenate(new_hashes) >> np.uint32(32 - _FEATURE_BITS),
            minlength=_NUM_FEATURES,
        )
        context = letters[1 - _MAX_NGRAM_LENGTH :]
    # The separator unigram hashes to 0 and carries no information.
    counts[0] = 0
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _predict(texts: pa.Array, model: LanguageModel, least_share: float) -> Columns:
    return list(zip(*(model.identify(text, least_share) for text in texts.to_pylist())))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = table.view("U1")
    is_letter = np.strings.isalpha(characters)
    for code_point in np.flatnonzero(is_letter & np.strings.isupper(characters)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table * is_letter


def _compute_tfidf_vector(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return L2-normalized TF-IDF weights. Square-root term frequency keeps repeated words from dominating."""
    weights = np.sqrt(counts.astype(np.float32)) * idf[features]
    return weights / np.linalg.norm(weights)


def _compute_document_frequencies(examples: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                doc_counts[count_ngrams(text)[0]] += 1
        yield [np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]]

    partial_counts = map_batches(
        examples.select("text"), count_documents, "feature int, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["holders"].to_numpy(), _NUM_FEATURES
    )


def _fit_spherical_kmeans(
    ngram_counts: list[tuple[np.ndarray, np.ndarray]],
    idf: np.ndarray,
    num_clusters: int,
) -> np.ndarray:
    """Run spherical k-means until total cosine similarity converges. Return one unit-norm row per non-empty cluster."""
    vectors = [
        (features, _compute_tfidf_vector(features, counts, idf))
        for features, counts in ngram_counts
        if len(features)
    ]
    assignments = np.arange(len(vectors)) % num_clusters
    objective = 0.0
    while True:
        sums = np.zeros((num_clusters, _NUM_FEATURES))
        for (features, weights), cluster_id in zip(vectors, assignments):
            sums[cluster_id, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        cosines = [
            centroids.take(features, axis=1) @ weights for features, weights in vectors
        ]
        previous_objective = objective
        objective = sum(row.max() for row in cosines)
        if objective <= previous_objective * (1 + 1e-4):
            return centroids
        assignments = [row.argmax() for row in cosines]


def _compute_median_cosines(
    examples: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Compute the exact median cosine similarity per language and length bucket, at a resolution of 0.01.

    Values for buckets with too few texts are interpolated.
    """

    def score_texts(texts: pa.Array) -> Columns:
        return list(zip(*map(model.nearest, texts.to_pylist())))

    medians = (
        with_computed_columns(
            examples,
            score_texts,
            "language string, cosine double, log_length double",
            F.col("text"),
        )
        .groupBy("label", F.floor("log_length").alias("length_class"))
        .agg(
            F.count("*").alias("texts"),
            F.median(F.floor(F.col("cosine") * _COSINE_STEPS)).alias("steps"),
        )
        .filter(F.col("texts") >= _MIN_TEXTS_PER_BASELINE)
        .collect()
    )
    points_by_language: dict[str, list[tuple[int, float]]] = {}
    for row in sorted(medians):
        points_by_language.setdefault(row.label, [(0, 0.0)]).append(
            (row.length_class, row.steps / _COSINE_STEPS)
        )
    return {
        language: np.interp(np.arange(_NUM_LENGTH_BUCKETS), *zip(*points))
        for language, points in points_by_language.items()
    }
