"""Corpus jobs that read Parquet inputs and write to output paths.

Reruns overwrite existing tables. Archives, shards and index copies require an empty directory.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at

from evenkeel.functions.columns import nested_literal
from evenkeel.llm.curriculum import plan_curriculum
from evenkeel.llm.digest_index import DigestIndex
from evenkeel.llm.documents import doc_id, filter_by_decisions
from evenkeel.llm.exact_search import top_k_inner_products
from evenkeel.llm.extraction.main_text import extract_main_text
from evenkeel.llm.jaccard import JaccardJoin
from evenkeel.llm.language import LanguageModel
from evenkeel.llm.packing import assemble_sequences, pack
from evenkeel.llm.token_shards import TokenShards
from evenkeel.llm.tokens import tokenize_into_pieces
from evenkeel.llm.toxicity import score_toxicity
from evenkeel.llm.warc import Archive
from evenkeel.plans.report import Report
from evenkeel.sources.tables import write_table


def archive_pages(spark: SparkSession, pages: str, output: str) -> Report:
    """Write pages as indexed WARC files, storing duplicates as revisits of the first occurrence."""
    index = Archive.write(spark.read.parquet(pages), output).index()
    return _build_report(
        index, records="count(*)", revisits="count_if(record_type = 'revisit')"
    )


def restore_pages(
    spark: SparkSession, archive: str, output: str, where: str = "true"
) -> Report:
    """Restore the archived pages whose index entries match a SQL predicate."""
    return _build_report(
        write_table(Archive(spark, archive).pages(where), output), pages="count(*)"
    )


def extract_text(spark: SparkSession, pages: str, output: str) -> Report:
    """Extract and write the main text of every page."""
    texts = write_table(extract_main_text(spark.read.parquet(pages)), output)
    return _build_report(texts, pages="count(*)", empty="count_if(n_chars = 0)")


def identify_languages(
    spark: SparkSession, documents: str, labelled: str, output: str
) -> Report:
    """Train on the labelled documents and write each document's predicted language."""
    prediction = (
        LanguageModel.fit(spark.read.parquet(labelled)).predict().alias("found")
    )
    languages = (
        spark.read.parquet(documents)
        .select(doc_id(), prediction)
        .select("doc_id", "found.*")
    )
    output_df = write_table(languages, output)
    return _build_report(
        output_df, documents="count(*)", rejected="count_if(NOT accepted)"
    )


def rate_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> Report:
    """Train on the labelled subset and write each document's toxicity score and evidence."""
    scores = score_toxicity(spark.read.parquet(documents), spark.read.parquet(labels))
    return _build_report(
        write_table(scores, output), documents="count(*)", mean_score="avg(score)"
    )


def drop_known_copies(
    spark: SparkSession, delivery: str, index: str, output: str
) -> Report:
    """Deduplicate a batch against a digest index, then write and index the new documents."""
    batch_df = spark.read.parquet(delivery)
    new_documents = filter_by_decisions(
        batch_df, DigestIndex.open(spark, index).deduplicate(batch_df)
    )
    return _write_kept_documents(batch_df, new_documents, output)


def compact_index(
    spark: SparkSession, index: str, output: str, buckets: int = 0
) -> Report:
    """Copy a digest index into one file per bucket, optionally changing the bucket count."""
    compacted = DigestIndex.open(spark, index).compacted(output, buckets)
    return _build_report(compacted.entries(), digests="count(*)")


def drop_near_copies(
    spark: SparkSession, documents: str, output: str, width: int = 5, percent: int = 75
) -> Report:
    """Write one document per near-duplicate cluster, based on word-shingle Jaccard similarity."""
    documents_df = spark.read.parquet(documents)
    deduplicated = filter_by_decisions(
        documents_df, JaccardJoin(width, percent).components(documents_df)
    )
    return _write_kept_documents(documents_df, deduplicated, output)


def search_vectors(
    spark: SparkSession, vectors: str, where: str, output: str, k: int = 5
) -> Report:
    """Write the top-k neighbours by inner product for each vector matching a SQL predicate."""
    neighbours = top_k_inner_products(spark.read.parquet(vectors), expr(where), k)
    return _build_report(write_table(neighbours, output), queries="count_if(rank = 1)")


def mix_sources(
    spark: SparkSession,
    documents: str,
    output: str,
    schedules: str = "{}",
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> Report:
    """Write the documents in training order, once for each time the data mix samples them.

    The schedules are a JSON object, such as {"books": [1, 1, 6]}, giving each source's weights at
    evenly spaced points in training. Unlisted sources have a constant weight of 1.
    """
    documents_df = spark.read.parquet(documents)
    plan = plan_curriculum(
        documents_df, _parse_source_schedules(schedules), budget, max_epochs, seed
    )
    return _build_report(
        write_table(plan.ordered_documents(), output), draws="count(*)"
    )


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    length: int = 2048,
) -> Report:
    """Write packed token id sequences, splitting only documents that exceed the sequence length."""
    pieces = tokenize_into_pieces(
        spark.read.parquet(documents), tokenizer, end_id, length
    )
    sequences = write_table(assemble_sequences(pack(pieces, length)), output)
    fill_ratio_sql = (
        f"avg(aggregate(lengths, 0L, (total, n) -> total + n)) / {length:d}"
    )
    return _build_report(sequences, sequences="count(*)", share_filled=fill_ratio_sql)


def write_shards(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    length: int = 2048,
    key: int = 0,
) -> Report:
    """Write the documents' token ids as fixed-stride shards, shuffled using the key as the seed."""
    documents_df = spark.read.parquet(documents)
    shards = TokenShards.write(documents_df, output, tokenizer, end_id, key, length)
    layout = shards.layout
    return Report(
        shards.sequences(), {"tokens": layout.n_tokens, "shards": layout.n_shards}
    )


def _parse_source_schedules(schedules_json: str) -> Column:
    try:
        schedules = {
            source: [1.0 * w for w in weights]
            for source, weights in json.loads(schedules_json).items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise ValueError(
            "the schedules must be a JSON object of lists of numbers"
        ) from error
    source_schedule = try_element_at(
        nested_literal(schedules, "map<string, array<double>>"), col("source")
    )
    return coalesce(source_schedule, lit([1.0, 1.0]))


def _write_kept_documents(
    documents: DataFrame, deduplicated: DataFrame, output: str
) -> Report:
    output_df = write_table(deduplicated, output)
    return Report(
        output_df, {"documents": documents.count(), "kept": output_df.count()}
    )


def _build_report(df: DataFrame, **aggregates: str) -> Report:
    metric_names = (name.replace("_", " ") for name in aggregates)
    return Report(
        df, dict(zip(metric_names, df.selectExpr(*aggregates.values()).first()))
    )
