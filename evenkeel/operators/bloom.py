"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

Each id sets a few bits within a single 64-bit word, and each word is a row. Building the filter is
therefore an aggregation and probing it is a join. It uses under 4 bytes per id, has no false
negatives, and has a false positive rate of about 1%.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, broadcast, col, expr, xxhash64

from evenkeel.operators.joins import lookup_join
from evenkeel.sources.tables import write_table

_KEYS_PER_WORD = 5
_BITS_PER_KEY = 6
_MIN_WORDS = 1024
_WORDS_PER_FILE = 8_000_000
# Maximum words in a filter that is always broadcast: a 2 MB bitset, regardless of input size.
_BROADCAST_WORDS = 1 << 18
_SCHEMA = "word_no bigint, bits bigint, n_words bigint"


@dataclass(frozen=True)
class BloomTable:
    """A persisted Bloom filter: its non-zero words and the number of words it was sized for."""

    words: DataFrame
    n_words: int

    @classmethod
    def build(cls, df: DataFrame, key: str, path: str) -> "BloomTable":
        """Build a filter over the integer column ``key`` and write it to ``path``."""
        n_ids = df.agg(approx_count_distinct(key)).first()[0]
        n_words = max(_MIN_WORDS, n_ids // _KEYS_PER_WORD)
        masks = df.selectExpr(
            f"{_word_no(key, n_words)} AS word_no", f"{_bit_mask_sql(key)} AS mask"
        )
        words = masks.groupBy("word_no").agg(expr("bit_or(mask) AS bits"))
        partitioned = words.repartition(n_words // _WORDS_PER_FILE + 1, "word_no")
        output = partitioned.sortWithinPartitions("word_no").selectExpr(
            "*", f"{n_words}L AS n_words"
        )
        return cls(write_table(output, path), n_words)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomTable":
        """Load a filter written by :meth:`build`."""
        words = spark.read.schema(_SCHEMA).parquet(path)
        first_row = words.first()
        return cls(words, _MIN_WORDS if first_row is None else first_row.n_words)

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` may be in the filter."""
        probes = df.selectExpr("*", f"{_word_no(key, self.n_words)} AS _word_no")
        words = self.words.selectExpr("word_no AS _word_no", "bits AS _bits")
        matched = lookup_join(probes, words, ["_word_no"])
        return matched.filter(f"({_bit_mask_sql(key)}) & ~_bits = 0").select(
            *df.columns
        )


def bloom_filter_by_keys(
    df: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` may occur in ``build_side``, without shuffling ``df``.

    The filter has a fixed size. Beyond a million build-side keys the false positive rate keeps
    rising, but there are never false negatives.
    """
    # Cast to common types, because equal numbers of different types hash differently.
    common_schema = df.select(*keys).union(build_side.select(*keys)).schema
    key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in common_schema))
    word_no = _word_no("_hash", _BROADCAST_WORDS)
    mask = _bit_mask_sql("_hash")
    hashes = build_side.select(key_hash.alias("_hash")).selectExpr(
        f"{word_no} AS _word_no", "_hash"
    )
    words = hashes.groupBy("_word_no").agg(expr(f"bit_or({mask}) AS _bits"))
    might_contain = expr(f"{word_no} = _word_no AND ({mask}) & ~_bits = 0")
    probes = df.withColumn("_hash", key_hash)
    return probes.join(broadcast(words), might_contain, "left_semi").drop("_hash")


def _word_no(key: str, n_words: int) -> str:
    return f"pmod(xxhash64(bigint(`{key}`)), {n_words}L)"


def _bit_mask_sql(key: str) -> str:
    """Build SQL for an id's bit mask, taking each bit position from six bits of a second hash."""
    return " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64(1, bigint(`{key}`)), {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
