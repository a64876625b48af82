"""Toxicity scoring with a weighted k-nearest-neighbours (k-NN) vote over labelled examples.

Similarity over the full vocabulary is dominated by language and topic, and a few insults barely
affect it. The TF-IDF vectors therefore use only terms associated with the toxic label, with IDF
computed over the whole corpus. A block-max index finds the exact nearest examples by cosine
similarity, their votes are weighted by similarity, and Platt scaling converts the result into a
probability. Calibration is cross-fitted: an example is excluded from both feature selection and
voting for its own fold.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.functions.columns import sql_double
from evenkeel.llm.arrays import iter_rows
from evenkeel.llm.block_max import BlockMaxIndex, SparseVector
from evenkeel.llm.documents import doc_id, sanitize_text
from evenkeel.llm.sampling import sample_per_label
from evenkeel.llm.terms import document_frequencies, with_term_counts
from evenkeel.workspace import materialize

_FOLDS = 5
_SAMPLE_PARTITIONS = 64
# A term's rate in toxic examples must exceed its rate in clean examples by this factor.
_MIN_RATE_RATIO = 10
# Pseudo-count for the clean class, so that a few distant neighbours cannot produce a high score.
_SMOOTHING = 1.0
_MAX_EVIDENCE_ITEMS = 5
_SCORES_SCHEMA = """doc_id bigint, score double, evidence_terms array<string>,
    neighbours array<struct<example_id: bigint, cosine: double, toxic: boolean>>"""


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 40,
    max_examples: int = 20_000,
    max_postings: int = 2_000_000,
    max_terms: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``evidence_terms`` and ``neighbours`` for each document row.

    The evidence is the five highest-weighted terms and the five nearest of the ``k`` neighbours.
    ``labels`` has columns ``doc_id`` and ``toxic``. Examples are sampled from the labelled texts,
    up to ``max_examples`` texts (half per class) and ``max_postings`` index entries. Together with
    ``max_terms``, these limits bound the size of the index sent to each task. A row's score
    depends only on its text.

    Null labels and labels without a matching document are ignored. Duplicate texts become one
    example, which is toxic if any of its labels is. Texts without toxic terms, including null and
    empty texts, have no neighbours and get the lowest score. If there are no toxic examples, every
    score is 0.
    """
    texts = documents.select(doc_id(), sanitize_text())
    valid_labels = labels.where("toxic IS NOT NULL").select(
        expr("int(int(toxic) != 0) AS label"), doc_id()
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    sample = materialize(
        _sample_labelled_texts(texts, valid_labels, label_counts, max_examples),
        "toxicity-examples",
    )
    fold_counts = np.zeros((_FOLDS, 2), np.int64)
    for fold, toxic, count in sample.groupBy("fold", "toxic").count().collect():
        fold_counts[fold, toxic] = count
    vocabulary, is_selected = _select_toxic_terms(sample, fold_counts, max_terms)

    corpus = materialize(with_term_counts(texts, vocabulary), "term-counts")
    *fold_idfs, full_idf = is_selected * _compute_idf(corpus, len(vocabulary))
    examples = _collect_examples(with_term_counts(sample, vocabulary), max_postings)
    votes = np.zeros(len(examples))
    for fold, idf in enumerate(fold_idfs):
        fold_model = _Voters.of(
            [example for example in examples if example.fold != fold], idf, k
        )
        for i, example in enumerate(examples):
            if example.fold == fold and len(example.terms):
                votes[i] = fold_model.vote(_tf_idf(example.terms, example.counts, idf))[
                    0
                ]
    # Weight each class by its inverse sampling rate to restore the original label distribution.
    class_weights = np.array(
        [label_counts.get(0, 0), label_counts.get(1, 0)]
    ) / np.maximum(fold_counts.sum(0), 1)
    example_labels = np.array([example.toxic for example in examples], np.int64)
    calibration = _fit_platt_scaling(
        votes, example_labels, class_weights[example_labels]
    )
    return _score_corpus(
        corpus, _Voters.of(examples, full_idf, k), calibration, vocabulary
    )


@dataclass(frozen=True)
class _Example:
    doc_id: int
    toxic: int
    fold: int
    terms: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _Voters:
    """A k-NN model over the indexed examples. Unselected terms have an ``idf`` of 0."""

    index: BlockMaxIndex
    ids: np.ndarray
    is_toxic: np.ndarray
    idf: np.ndarray
    k: int

    @classmethod
    def of(cls, examples: Sequence[_Example], idf: np.ndarray, k: int) -> "_Voters":
        """Index the examples that contain a selected term, grouped by highest-weighted term."""
        pairs = [
            (_tf_idf(e.terms, e.counts, idf), e) for e in examples if idf[e.terms].any()
        ]
        pairs.sort(key=lambda pair: pair[0].terms[pair[0].weights.argmax()])
        index = BlockMaxIndex.build([vector for vector, _ in pairs], len(idf))
        ids = np.array([example.doc_id for _, example in pairs], np.int64)
        return cls(
            index, ids, np.array([example.toxic for _, example in pairs], bool), idf, k
        )

    def vote(self, vector: SparseVector) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the weighted toxic vote and the neighbours' indices and cosine similarities.

        Cosine similarity cannot distinguish one isolated toxic term from many, so the vote also
        grows with the vector's norm.
        """
        indices, similarities = self.index.search(vector, self.k)
        weights = similarities**2
        toxic_fraction = weights[self.is_toxic[indices]].sum() / (
            weights.sum() + _SMOOTHING
        )
        return toxic_fraction * math.log1p(vector.norm()), indices, similarities


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, label_counts: dict[int, int], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts, with a hash (``lot``) and ``fold``."""
    sampled_labels = sample_per_label(
        labels, "doc_id", label_counts, max(max_examples // 2, 1)
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
        "lot", xxhash64("text")
    )
    # Keep one text per id so that duplicate ids cannot push the sample over its size limit.
    per_id = labelled.groupBy("doc_id").agg(
        min_by("text", "lot").alias("text"), F.max("label").alias("toxic")
    )
    deduplicated = per_id.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return deduplicated.selectExpr(
        "*", "xxhash64(text) AS lot", f"int(pmod(lot, {_FOLDS})) AS fold"
    )


def _select_toxic_terms(
    sample: DataFrame, fold_counts: np.ndarray, max_terms: int
) -> tuple[list[str], np.ndarray]:
    """Return toxic terms and selection masks: one per held-out fold, then one for all examples."""
    frequencies = document_frequencies(
        sample.selectExpr("2 * fold + toxic AS kind", "text"), "kind"
    )
    term_counts = frequencies.groupBy("term").agg(
        *(
            expr(
                f"sum(if(kind % 2 = {toxic} AND kind DIV 2 != {fold}, n, 0)) AS {name}_{fold}"
            )
            for fold in range(_FOLDS + 1)
            for toxic, name in enumerate(("clean", "toxic"))
        )
    )
    totals = [
        *(fold_counts.sum(axis=0) - fold_counts).tolist(),
        fold_counts.sum(axis=0).tolist(),
    ]
    llr_exprs = ", ".join(
        _adjusted_llr_sql(fold, *total) for fold, total in enumerate(totals)
    )
    scored_terms = term_counts.selectExpr("term", f"array({llr_exprs}) AS surplus")
    max_llr = array_max("surplus")
    top_terms = (
        scored_terms.where(max_llr > 0).orderBy(max_llr.desc(), "term").take(max_terms)
    )
    is_selected = (
        np.array([row.surplus for row in top_terms])
        .reshape(len(top_terms), _FOLDS + 1)
        .T
        > 0
    )
    return [row.term for row in top_terms], is_selected


def _adjusted_llr_sql(fold: int, n_clean: int, n_toxic: int) -> str:
    """Return SQL for a term's log-likelihood ratio minus a multiple-testing penalty."""
    clean = f"clean_{fold}"
    toxic = f"toxic_{fold}"
    n = n_clean + n_toxic

    def entropy_sql(count: str, total: int) -> str:
        count_exprs = (f"({count})", f"({total} - ({count}))")
        return " + ".join(
            f"if({x} > 0, -{x} * ln({x} / {total}), 0)" for x in count_exprs
        )

    partial_llr = (
        f"{entropy_sql(f'{clean} + {toxic}', n)} - ({entropy_sql(clean, n_clean)})"
    )
    adjusted_llr = f"{partial_llr} - ({entropy_sql(toxic, n_toxic)}) - {sql_double(math.log(n + 1) + 2)}"
    return f"if({toxic} * {n_clean} > {_MIN_RATE_RATIO} * {clean} * {n_toxic}, {adjusted_llr}, 0)"


def _compute_idf(corpus: DataFrame, n_terms: int) -> np.ndarray:
    frequencies = np.zeros(n_terms)
    for term, count in corpus.select(explode("terms")).groupBy("col").count().collect():
        frequencies[term] = count
    return np.log((1 + corpus.count()) / (1 + frequencies)) + 1


def _collect_examples(sample: DataFrame, max_postings: int) -> list[_Example]:
    """Collect examples in hash order, capping each partition at its share of ``max_postings``."""
    window = Window.partitionBy(pmod("lot", lit(_SAMPLE_PARTITIONS))).orderBy("lot")
    with_running_total = sample.withColumn(
        "postings", F.sum(size("terms")).over(window)
    )
    within_budget = with_running_total.where(
        col("postings") * _SAMPLE_PARTITIONS <= max_postings
    )
    return [
        _Example(
            r["doc_id"],
            r["toxic"],
            r["fold"],
            np.int64(r["terms"]),
            np.int64(r["counts"]),
        )
        for r in iter_rows(within_budget.toArrow().sort_by("lot").to_batches())
    ]


def _tf_idf(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> SparseVector:
    weights = (1 + np.log(counts)) * idf[terms]
    return SparseVector(terms[weights > 0], weights[weights > 0])


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling and return the intercept and slope. Soft targets keep the fit finite."""
    n_clean, n_toxic = np.bincount(labels, minlength=2)
    if not n_toxic:
        return -math.inf, 0.0
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([np.ones(len(votes)), votes])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        coefs += np.clip(
            np.linalg.solve(hessian, features.T @ (weights * (targets - probs))), -1, 1
        )
    return float(coefs[0]), float(coefs[1])


def _sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(logits / 2)) / 2


def _score_corpus(
    corpus: DataFrame,
    model: _Voters,
    calibration: tuple[float, float],
    vocabulary: Sequence[str],
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_SCORES_SCHEMA))
    intercept, slope = calibration

    def score_row(row: dict) -> dict:
        vote, terms, neighbours = 0.0, [], []
        if row["terms"]:
            vector = _tf_idf(np.array(row["terms"]), np.array(row["counts"]), model.idf)
            vote, indices, similarities = model.vote(vector)
            terms = vector.terms[np.argsort(-vector.weights, kind="stable")]
            neighbours = list(
                zip(model.ids[indices], similarities, model.is_toxic[indices])
            )
        return {
            "doc_id": row["doc_id"],
            "score": _sigmoid(intercept + slope * vote),
            "evidence_terms": [
                vocabulary[term] for term in terms[:_MAX_EVIDENCE_ITEMS]
            ],
            "neighbours": neighbours[:_MAX_EVIDENCE_ITEMS],
        }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [score_row(row) for row in iter_rows([batch])], schema
            )

    return corpus.mapInArrow(score_batches, _SCORES_SCHEMA)
