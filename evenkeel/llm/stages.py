"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the tables directory.
All stages except the last return documents with their columns unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from evenkeel.llm.curriculum import (
    Curriculum,
    plan_curriculum,
    assign_schedules_round_robin,
)
from evenkeel.llm.digest_index import DigestIndex
from evenkeel.llm.documents import filter_by_decisions
from evenkeel.llm.jaccard import JaccardJoin
from evenkeel.llm.language import LanguageModel
from evenkeel.llm.packing import pack
from evenkeel.llm.tables import read_corpus_table
from evenkeel.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from evenkeel.workspace import materialize, new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SEQUENCE_LENGTH = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
# Source weights start equal and shift towards the preferred sources. Mean weights are 5, 2 and 1.
SOURCE_SCHEDULES = ((1, 9), (1, 3), (1, 1))


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], tables: str
) -> DataFrame:
    """Run the named stages in order on the ``documents`` table, materializing each result."""
    df = read_corpus_table(spark, tables, "documents")
    for name, stage in stages:
        df = materialize(stage(spark, df, tables), name)
    return df


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or score about equally for two languages.

    The model is trained on the documents' own ``lang`` labels. If no document is labeled, no text
    is treated as ambiguous.
    """
    return docs.filter(LanguageModel.fit(docs).predict()["accepted"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return filter_by_decisions(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per connected component.

    Texts with no words never match and are retained, but duplicate rows are still removed.
    """
    return filter_by_decisions(docs, JaccardJoin().components(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Return the documents in training order, once per time sampled, with their original ids.

    Documents with no words are never sampled.
    """
    return plan_source_mix(docs).ordered_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's checksum, sequence and offset.

    Null text is treated as empty. A document repeated by the mix is packed once per occurrence.
    """
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_LENGTH
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Add all documents to a new digest index, older half first, and return the dedup decisions."""
    spark = docs.sparkSession
    return DigestIndex.open(spark, new_scratch_path(spark, "digest-index")).deduplicate(
        docs, steps=2
    )


def plan_source_mix(docs: DataFrame) -> Curriculum:
    """Plan a curriculum with a budget of 1.5x the word count and at most 2 epochs per document."""
    return plan_curriculum(
        docs, assign_schedules_round_robin(SOURCE_SCHEDULES), budget=1.5, max_epochs=2
    )
