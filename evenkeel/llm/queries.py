"""Queries that apply each corpus operator to a full table in the ``tables`` directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from evenkeel.llm import stages
from evenkeel.llm.documents import doc_id
from evenkeel.llm.exact_search import top_k_inner_products
from evenkeel.llm.extraction.main_text import extract_main_text
from evenkeel.llm.jaccard import JaccardJoin
from evenkeel.llm.language import LanguageModel
from evenkeel.llm.tables import read_corpus_table
from evenkeel.llm.token_shards import TokenShards
from evenkeel.llm.tokens import resolve_tokenizer_path
from evenkeel.llm.toxicity import score_toxicity
from evenkeel.llm.warc import Archive, resolve_revisits
from evenkeel.workspace import materialize, new_scratch_path

TOXIC_FROM_SCORE = 0.7
SHARD_TOKENIZER = "byte_bpe_50k.json"
SHARD_END_ID = 50256


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a third of the labels."""
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, tables, "labels").filter(~held_out)
    scored = score_toxicity(read_corpus_table(spark, tables, "documents"), labels)
    predicted = (col("score") >= TOXIC_FROM_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out, "score", predicted, "evidence_terms", "neighbours"
    )


def training_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as shuffled token shards, and read back each sequence's checksum."""
    shards = TokenShards.write(
        read_corpus_table(spark, tables, "documents"),
        new_scratch_path(spark, "token-shards"),
        resolve_tokenizer_path(SHARD_TOKENIZER),
        SHARD_END_ID,
        sequence_length=stages.SEQUENCE_LENGTH,
    )
    return shards.sequences().withColumn("ids_crc32", crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity on five-word shingles."""
    return (
        JaccardJoin()
        .components(read_corpus_table(spark, tables, "documents"))
        .drop("row_key")
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return every fiftieth vector's top five neighbours by inner product among all the others."""
    vectors = read_corpus_table(spark, tables, "embeddings")
    return top_k_inner_products(vectors, col("vec_id") % 50 == 0, k=5)


def source_mix_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training mix."""
    return stages.plan_source_mix(read_corpus_table(spark, tables, "documents")).usage()


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document piece's position in packed sequences of at most 2,048 tokens."""
    return stages.pack_sequences(
        spark, read_corpus_table(spark, tables, "documents"), tables
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each payload's size and digest."""
    pages = read_corpus_table(spark, tables, "pages")
    records = Archive.write(pages, new_scratch_path(spark, "web-archive")).records()
    payload_stats = records.selectExpr(
        "* EXCEPT (payload)",
        "length(payload) AS bytes_read",
        "sha2(payload, 256) AS digest_read",
    )
    metadata = materialize(payload_stats, "archived-records")
    return resolve_revisits(
        metadata, metadata, ["bytes_read", "digest_read"]
    ).selectExpr(
        "page_id",
        "bigint(bytes_read) AS payload_bytes",
        "digest_read AS payload_digest",
        "record_type",
        "refers_to",
    )


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to its canonical copy, ignoring whitespace differences."""
    return stages.find_exact_duplicates(
        read_corpus_table(spark, tables, "documents")
    ).drop("row_key")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    documents = read_corpus_table(spark, tables, "documents")
    held_out = _in_fold(2, of=4)
    model = LanguageModel.fit(documents.filter(~held_out))
    predictions = documents.select(doc_id(), held_out, model.predict().alias("found"))
    return predictions.select("doc_id", "held_out", "found.*")


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, tables, "pages"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the document id hashes to ``fold``. Null ids belong to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")
