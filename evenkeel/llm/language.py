"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword, and a binary classifier over hashed byte n-grams predicts each bit.
A text is assigned the language with the nearest codeword, which tolerates a single bit error.
Distance is the classifiers' loss, weighted by each one's accuracy on that language (Escalera et
al., "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010).
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from evenkeel.llm.arrays import iter_rows
from evenkeel.llm.documents import doc_id, sanitize_text
from evenkeel.llm.sampling import sample_per_label
from evenkeel.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_FEATURE_BITS = 18
_NGRAM_BYTE_LENGTHS = (1, 2, 3, 4, 6)
_POSITIONS_PER_BATCH = 1 << 14
_LETTER_TRANSLATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)
)
_MAX_EXHAUSTIVE_CODE = 6
_MAX_CODE_BITS = 64
_TEXT_BYTES_PER_SHARD = 4 << 20
_EPOCHS = 3
_LEARNING_RATE = 0.5
_VALIDATION_INTERVAL = 10
_EXCERPT_WORDS = (2, 12)


@dataclass(frozen=True)
class LanguageModel:
    """Per-bit classifiers and their codebook. ``code`` and ``trust`` are (languages, bits)."""

    languages: list[str]
    code: np.ndarray
    weights: Broadcast
    trust: np.ndarray
    sharpness: float

    @classmethod
    def fit(cls, documents: DataFrame, max_examples: int = 8000) -> "LanguageModel":
        """Train on at most ``max_examples`` distinct texts, with an equal quota per language.

        Documents with a null ``lang`` or no letters are ignored. Shards of the sample are fitted
        in parallel and their weights averaged. A tenth of the sample is held out to measure each
        classifier's accuracy and to calibrate the score.
        """
        labelled = documents.filter("lang IS NOT NULL").select(
            col("lang").cast("string").alias("label"), doc_id(), sanitize_text()
        )
        label_counts = dict(labelled.groupBy("label").count().take(MAX_LANGUAGES + 1))
        if len(label_counts) > min(MAX_LANGUAGES, max_examples):
            raise ValueError(
                f"at most {min(MAX_LANGUAGES, max_examples)} languages can be learned"
            )
        quota = max_examples // max(len(label_counts), 1)
        examples = sample_per_label(
            labelled.filter(_has_letter()), "text", label_counts, quota
        )
        sample = materialize(examples, "language-examples")
        bytes_by_language = dict(
            sample.groupBy("label").agg(F.sum(octet_length("text"))).collect()
        )
        languages = sorted(bytes_by_language)
        codebook = build_codewords(len(languages))
        is_validation = col("place") % _VALIDATION_INTERVAL == 0
        n_shards = math.ceil(sum(bytes_by_language.values()) / _TEXT_BYTES_PER_SHARD)
        trained_weights = _train(
            sample.filter(~is_validation), languages, codebook, n_shards
        )
        weights = documents.sparkSession.sparkContext.broadcast(trained_weights)
        labels, margins = _score_validation_sample(
            sample.filter(is_validation), languages, weights
        )
        decoding_weights = _compute_decoding_weights(codebook, labels, margins)
        return cls(
            languages,
            codebook,
            weights,
            decoding_weights,
            _fit_inverse_temperature(codebook, decoding_weights, labels, margins),
        )

    def predict(self, min_lead: float = 0.1) -> Column:
        """Classify the full ``text`` column and return the prediction as a struct.

        The fields are ``lang_pred``, ``score``, ``ambiguous`` and ``accepted``. The score is the
        predicted language's probability. A text is ambiguous if its score exceeds the runner-up's
        by less than ``min_lead``, and accepted if it contains a letter and is not ambiguous. Ties
        go to the first language in code point order. Null texts and texts without letters get
        ``und`` with score 0, as does every text if the model has no languages.
        """
        languages = self.languages
        codebook = self.code
        weights = self.weights
        decoding_weights = self.trust
        inverse_temperature = self.sharpness

        @arrow_udf(
            "lang_pred string, score double, ambiguous boolean, accepted boolean"
        )
        def decode(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            is_text = has_letter.to_numpy(zero_copy_only=False)
            # Pad with two "und" columns so that the top two classes always exist.
            probabilities = np.zeros((len(texts), 2 + len(languages)))
            if languages:
                for row in np.flatnonzero(is_text):
                    margins = _compute_margins(
                        _tokenize(texts[row].as_py()), weights.value
                    )
                    distances = loss_weighted_distances(
                        margins, codebook, decoding_weights
                    )
                    probabilities[row, 2:] = _distances_to_probabilities(
                        distances, inverse_temperature
                    )
            second_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T
            predictions = pa.array([UNDETERMINED] * 2 + languages).take(
                probabilities.argmax(axis=1)
            )
            ambiguous = (top_score > 0) & (top_score - second_score < min_lead)
            columns = [predictions, top_score, ambiguous, is_text & ~ambiguous]
            return pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "ambiguous", "accepted"]
            )

        return decode(sanitize_text(), _has_letter())


def build_codewords(n_classes: int) -> np.ndarray:
    """Build a codebook with one row of +1/-1 per class, keeping Hamming distances large.

    Small class counts use an exhaustive code. Larger ones use the best of several random codes.
    """
    if n_classes <= _MAX_EXHAUSTIVE_CODE:
        splits = np.arange(1, 1 << max(n_classes - 1, 1))
        return (splits >> np.arange(n_classes)[:, None] & 1) * 2 - 1
    n_bits = min(_MAX_CODE_BITS, math.ceil(10 * math.log2(n_classes)))
    balanced_splits = np.tile(np.arange(n_classes)[:, None] % 2 * 2.0 - 1, n_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max(),
    )


def loss_weighted_distances(
    margins: np.ndarray, codebook: np.ndarray, decoding_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted logistic loss of the per-bit ``margins`` under each codeword."""
    loss_if_set = np.logaddexp(0, -margins)
    loss_if_clear = np.logaddexp(0, margins)
    return (
        loss_if_set @ (decoding_weights * (codebook > 0)).T
        + loss_if_clear @ (decoding_weights * (codebook < 0)).T
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _tokenize(text: str) -> list[bytes]:
    """Split text into lowercase words, dropping ASCII digits and punctuation."""
    return text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()


def _iter_ngram_hashes(words: list[bytes]) -> Iterator[np.ndarray]:
    """Yield the hashes of all byte n-grams of the words in bounded batches."""
    data = b" %b " % b" ".join(words)
    windows = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))
    # Multiplying by a multiple of 256 ** (8 - n) hashes the first n bytes and discards the rest.
    multipliers = [
        (0x9E3779B97F4A7C15 >> 64 - 8 * n | 1) << 64 - 8 * n
        for n in _NGRAM_BYTE_LENGTHS
    ]
    order_salts = np.arange(len(multipliers), dtype=np.uint64)[:, None]
    for start in range(0, len(windows), _POSITIONS_PER_BATCH):
        hashes = (
            np.array(multipliers, np.uint64)[:, None]
            * windows[start : start + _POSITIONS_PER_BATCH]
        )
        hashes >>= np.uint64(64 - _FEATURE_BITS)
        hashes ^= order_salts
        yield hashes.view(np.int64).ravel()


def _feature_vector(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices and values, scaled as in :func:`_compute_margins`."""
    counts = np.zeros(1 << _FEATURE_BITS, np.float32)
    for hashes in _iter_ngram_hashes(words):
        np.add.at(counts, hashes, np.float32(1))
    features = np.flatnonzero(counts > 0).astype(np.int32)
    return features, counts[features] / math.sqrt(counts[features].sum())


def _compute_margins(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Return per-bit margins, divided by sqrt(n-gram count) so confidence grows with length."""
    total, count = np.zeros(weights.shape[1]), 0
    for features in _iter_ngram_hashes(words):
        total += np.ones(len(features), np.float32) @ weights.take(features, axis=0)
        count += len(features)
    return total / math.sqrt(count)


def _augment_with_excerpts(text: str) -> Iterator[list[bytes]]:
    """Yield the tokenized text, then a few excerpts that simulate short documents."""
    words = _tokenize(text)
    yield words
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    for length in _EXCERPT_WORDS:
        if length < len(words):
            start = rng.integers(len(words) - length + 1)
            yield words[start : start + length]


def _train(
    sample: DataFrame, languages: list[str], codebook: np.ndarray, n_shards: int
) -> np.ndarray:
    """Fit logistic regression for all bits with AdaGrad and return (features, bits) weights."""
    shape = (1 << _FEATURE_BITS, codebook.shape[1])

    def fit_shard(shard: pa.Table) -> pa.Table:
        examples = [
            (*_feature_vector(words), languages.index(row["label"]))
            for row in sorted(
                shard.to_pylist(), key=itemgetter("place", "label", "text")
            )
            for words in _augment_with_excerpts(row["text"])
        ]
        weights = np.zeros(shape, np.float32)
        grad_sq_sums = np.full(shape, 1e-4, np.float32)
        targets = codebook.astype(np.float32)
        rng = np.random.default_rng(0)
        for _ in range(_EPOCHS):
            for index in rng.permutation(len(examples)):
                features, values, language = examples[index]
                active_weights = weights.take(features, axis=0)
                errors = (np.tanh(values @ active_weights / 2) - targets[language]) / 2
                if np.abs(errors).max() > 1e-3:
                    gradient = np.outer(values, errors)
                    grad_sq_sums[features] = updated_sums = (
                        grad_sq_sums.take(features, axis=0) + gradient**2
                    )
                    weights[features] = (
                        active_weights
                        - _LEARNING_RATE * gradient / np.sqrt(updated_sums)
                    )
        bits = np.arange(shape[1], dtype=np.int32)
        return pa.table(
            {"bit": bits, "weights": [column.tobytes() for column in weights.T]}
        )

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(shape[0]), 0
        for row in iter_rows(batches):
            total += np.frombuffer(row["weights"], np.float32)
            count += 1
        mean = np.float32(total / count)
        yield pa.record_batch(
            {"bit": np.int32([row["bit"]]), "weights": [mean.tobytes()]}
        )

    weights = np.zeros(shape, np.float32)
    schema = "bit int, weights binary"
    if len(languages) > 1:
        sharded = sample.selectExpr("*", f"int(pmod(hash(text), {n_shards})) AS shard")
        by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
        shard_weights = by_shard.applyInArrow(fit_shard, schema).repartitionById(
            shape[1], "bit"
        )
        for bit, mean_weights in (
            shard_weights.groupBy("bit").applyInArrow(average_weights, schema).collect()
        ):
            weights[:, bit] = np.frombuffer(mean_weights, np.float32)
    return weights


def _score_validation_sample(
    sample: DataFrame, languages: list[str], weights: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the true label and per-bit margins of each sampled text and its excerpts."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            margins = [
                _compute_margins(words, weights.value)
                for words in _augment_with_excerpts(row["text"])
            ]
            labels = [languages.index(row["label"])] * len(margins)
            yield pa.record_batch({"truth": labels, "margins": margins})

    rows = sorted(
        sample.mapInArrow(
            score_batches, "truth bigint, margins array<double>"
        ).collect()
    )
    margins = np.array([row.margins for row in rows]).reshape(
        len(rows), weights.value.shape[1]
    )
    return np.array([row.truth for row in rows], np.int64), margins


def _compute_decoding_weights(
    codebook: np.ndarray, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return each classifier's accuracy on each language, normalized to sum to 1 per language."""
    correct_counts = np.ones(codebook.shape)
    np.add.at(correct_counts, labels, margins * codebook[labels] > 0)
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _fit_inverse_temperature(
    codebook: np.ndarray,
    decoding_weights: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
) -> float:
    """Grid-search the softmax inverse temperature that maximizes the true labels' likelihood."""
    # The grid starts at the number of bits, the correct value if bit errors were independent.
    candidates = codebook.shape[1] * 2.0 ** -np.arange(0, 4, 0.25)
    if not len(labels):
        return float(np.median(candidates))
    distances = loss_weighted_distances(margins, codebook, decoding_weights)

    def log_likelihood(inverse_temperature: float) -> float:
        return np.log(
            _distances_to_probabilities(distances, inverse_temperature)[
                np.arange(len(labels)), labels
            ]
            + 1e-3
        ).sum()

    return float(max(candidates, key=log_likelihood))


def _distances_to_probabilities(
    distances: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    exp_logits = np.exp(
        inverse_temperature * (distances.min(axis=-1, keepdims=True) - distances)
    )
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
