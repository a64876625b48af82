"""Sharded on-disk storage of token ids in training order.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot in the training order, and each slot range is written as a
shard: a file of raw ids with no header or separators. A trainer reads the files sequentially and
can resume from any slot with one multiplication and one seek.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, spark_partition_id, xxhash64

from evenkeel.functions.columns import nested_literal
from evenkeel.llm.arrays import to_binary_array, iter_rows
from evenkeel.llm.documents import doc_id
from evenkeel.llm.feistel import Permutation
from evenkeel.llm.files import Folder, resolve_folder, create_output_folder
from evenkeel.llm.tokens import id_bytes, tokenize
from evenkeel.operators.slices import Slices
from evenkeel.sizing import input_bytes, shuffle_partitions, task_count
from evenkeel.workspace import materialize

_LAYOUT_FILE = "layout.json"
_BYTES_PER_READ = 4 << 20
# Larger tokenization tasks get a higher word cache hit rate.
_INPUT_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any sequence. Token ids are unsigned and little-endian."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    end_id: int
    key: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences. The last sequence in the stream is padded with ``end_id``."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.id_bytes

    @property
    def permutation(self) -> Permutation:
        """The mapping from a sequence's index in the stream to its slot."""
        return Permutation(self.n_sequences, self.key)

    def slots_of(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        start = shard * self.sequences_per_shard
        return range(start, min(start + self.sequences_per_shard, self.n_sequences))

    @staticmethod
    def file_of(shard: int) -> str:
        """Return the file name of a shard."""
        return f"shard-{shard:08d}.bin"


@dataclass(frozen=True)
class TokenShards:
    """A directory containing shards, ``layout.json`` and a table of document offsets."""

    spark: SparkSession
    path: str
    layout: ShardLayout

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        key: int = 0,
        sequence_length: int = 2048,
        sequences_per_shard: int = 8192,
        waves: int = 2,
    ) -> "TokenShards":
        """Tokenize ``documents`` and write sequences shuffled by ``key`` to an empty directory.

        The stream is ordered by ascending id, nulls first, with ``end_id`` after every document.
        Null or empty text produces only ``end_id``, and duplicate rows are preserved. Special
        token strings are encoded as ordinary text. Empty input produces no shards.

        Output is independent of partitioning, so a retried task writes identical bytes. Shards are
        written in ``waves``, and only one wave holds shuffle files at a time. The layout file is
        written last and serves as the completion marker.
        """
        if min(sequence_length, sequences_per_shard, waves) < 1:
            raise ValueError(
                "sequence_length, sequences_per_shard and waves must be positive"
            )
        spark = documents.sparkSession
        id_width = id_bytes(tokenizer_path, end_id)
        folder = create_output_folder(spark, path)
        stream, n_tokens = _build_token_stream(
            documents, tokenizer_path, end_id, id_width
        )
        layout = ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, id_width, end_id, key
        )
        stream.select("doc_id", "start", "n_tokens").write.parquet(f"{path}/documents")

        wave_size = max(
            spark.sparkContext.defaultParallelism, math.ceil(layout.n_shards / waves)
        )
        for first_shard in range(0, layout.n_shards, wave_size):
            shards = range(first_shard, min(first_shard + wave_size, layout.n_shards))
            materialize(_write_shards(stream, shards, folder, layout), "written-shards")
        with folder.create(_LAYOUT_FILE) as file:
            file.write(json.dumps(asdict(layout), indent=2).encode())
        return cls(spark, path, layout)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenShards":
        """Open the shards at ``path`` produced by a completed :meth:`write`."""
        with resolve_folder(spark, path).open(_LAYOUT_FILE) as file:
            return cls(spark, path, ShardLayout(**json.loads(file.read())))

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` offset in the stream and its ``n_tokens``."""
        schema = "doc_id bigint, start bigint, n_tokens bigint"
        return self.spark.read.schema(schema).parquet(f"{self.path}/documents")

    def sequences(self, from_slot: int = 0) -> DataFrame:
        """Read the sequences in training order, starting at ``from_slot``.

        The columns are ``slot``, ``sequence_id`` (index in the stream), ``shard``, ``byte_offset``,
        ``n_tokens`` (excluding padding) and the binary ``ids``.
        """
        folder = resolve_folder(self.spark, self.path)
        layout = self.layout

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                yield from _read_shard(folder, layout, row["id"], from_slot)

        shards = range(from_slot // layout.sequences_per_shard, layout.n_shards)
        n_partitions = max(1, min(len(shards), shuffle_partitions(self.spark)))
        shard_ids = self.spark.range(
            shards.start, shards.stop, numPartitions=n_partitions
        )
        seq_len = layout.sequence_length
        seqs_per_shard = layout.sequences_per_shard
        return shard_ids.mapInArrow(
            read, "slot bigint, sequence_id bigint, ids binary"
        ).selectExpr(
            "slot",
            "sequence_id",
            f"slot DIV {seqs_per_shard} AS shard",
            f"slot % {seqs_per_shard} * {layout.stride} AS byte_offset",
            f"least({layout.n_tokens}L - sequence_id * {seq_len}, {seq_len}) AS n_tokens",
            "ids",
        )


def _build_token_stream(
    documents: DataFrame, tokenizer_path: str, end_id: int, id_width: int
) -> tuple[DataFrame, int]:
    """Return the tokenized documents with their ``start`` offsets, and the total token count."""
    # Including the source partition spreads out duplicate rows, whose order does not affect output.
    sort_keys = ["doc_id", "text_hash", "source_partition"]
    texts = documents.select(
        doc_id(),
        "text",
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("source_partition"),
    )
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * (1 + input_bytes(texts) // (n_cores * _INPUT_BYTES_PER_TASK))
    slices = Slices.fit(texts, [], sort_keys, min(n_tasks, task_count(texts)))
    partitioned = slices.assign(texts).repartitionById(slices.count, "_slice")
    ordered = partitioned.sortWithinPartitions(*sort_keys).select(
        "_slice", "doc_id", "text"
    )
    encoded = tokenize(
        ordered, tokenizer_path, end_id, id_width, parse_special_tokens=False
    )
    stream = materialize(encoded, "token-stream", compression="zstd")
    # Safe to collect: there is one row per slice, and the slice count is bounded.
    slice_totals = dict(stream.groupBy("_slice").sum("n_tokens").collect())
    offsets = [
        0,
        *accumulate(slice_totals.get(slice_id, 0) for slice_id in range(slices.count)),
    ]
    start = get(nested_literal(offsets, "array<bigint>"), "_slice") + col(
        "tokens_before"
    )
    return stream.withColumn("start", start), offsets[-1]


def _split_into_fragments(
    stream: DataFrame, shards: range, layout: ShardLayout
) -> DataFrame:
    """Split documents at sequence boundaries, assign slots, and keep fragments in ``shards``."""

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = layout.permutation.forward(batch["sequence_id"].to_numpy())
            shard_ids = slots // layout.sequences_per_shard
            assigned = batch.append_column("slot", slots).append_column(
                "shard", shard_ids
            )
            yield assigned.filter(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )

    seq_len = layout.sequence_length
    id_width = layout.id_bytes
    sequence_ids = (
        f"sequence(start DIV {seq_len}, (start + n_tokens - 1) DIV {seq_len})"
    )
    fragments = stream.selectExpr(
        "*", f"explode({sequence_ids}) AS sequence_id"
    ).selectExpr(
        "sequence_id",
        f"greatest(start, sequence_id * {seq_len}) AS position",
        f"""substring(ids, int((position - start) * {id_width} + 1),
            int(((sequence_id + 1) * {seq_len} - position) * {id_width})) AS ids""",
    )
    return fragments.mapInArrow(
        assign_slots, f"{fragments.schema.toDDL()}, slot bigint, shard bigint"
    )


def _write_shards(
    stream: DataFrame, shards: range, folder: Folder, layout: ShardLayout
) -> DataFrame:
    """Return a lazy DataFrame of shard ids that writes those shards when evaluated."""
    n_padding = -layout.n_tokens % layout.sequence_length
    padding = layout.end_id.to_bytes(layout.id_bytes, "little") * n_padding

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, fragments in groupby(iter_rows(batches), itemgetter("shard")):
            with folder.create(layout.file_of(shard)) as file:
                for row in fragments:
                    file.write(row["ids"])
                    if (
                        row["position"] + len(row["ids"]) // layout.id_bytes
                        == layout.n_tokens
                    ):
                        file.write(padding)
                if file.tell() != len(layout.slots_of(shard)) * layout.stride:
                    raise RuntimeError(
                        f"shard {shard} did not receive exactly its sequences"
                    )
            yield pa.record_batch({"shard": [shard]})

    n_partitions = min(len(shards), shuffle_partitions(stream.sparkSession))
    partition_id = expr(
        f"int((shard - {shards.start}) * {n_partitions} DIV {len(shards)})"
    )
    partitioned = _split_into_fragments(stream, shards, layout).repartitionById(
        n_partitions, partition_id
    )
    ordered = partitioned.sortWithinPartitions("slot", "position")
    return ordered.select("shard", "position", "ids").mapInArrow(write, "shard bigint")


def _read_shard(
    folder: Folder, layout: ShardLayout, shard: int, from_slot: int
) -> Iterator[pa.RecordBatch]:
    shard_slots = layout.slots_of(shard)
    batch_size = max(1, _BYTES_PER_READ // layout.stride)
    with folder.open(layout.file_of(shard)) as file:
        if file.size() != len(shard_slots) * layout.stride:
            raise ValueError(
                f"shard {shard} does not have the size that the layout gives it"
            )
        for start in range(
            max(shard_slots.start, from_slot), shard_slots.stop, batch_size
        ):
            slots = np.arange(start, min(start + batch_size, shard_slots.stop))
            data = file.read_at(
                len(slots) * layout.stride, (start - shard_slots.start) * layout.stride
            )
            offsets = np.arange(len(slots) + 1) * layout.stride
            ids = to_binary_array(np.frombuffer(data, np.uint8), offsets)
            sequence_ids = layout.permutation.backward(slots)
            yield pa.record_batch(
                {"slot": slots, "sequence_id": sequence_ids, "ids": ids}
            )
