"""Small corpora for the tests. Every text here is made up for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that operators use for their own columns, and two that need quoting.
CLASHING_NAMES = [
    *"row row_key size place label node digest document identity content origin position".split(),
    *"ids piece start length offset sequence_id score kept may_match _slice _key".split(),
    "a.b",
    "c d",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two  WORDS",
    "two words",
    " two words ",
    "two words",
    "123 456 !!!",
    "nul\x00 inside\x00\x00 it",
    "ÉTÉ été été ΟΔΟΣ İstanbul ß 中文 😀   \u0085 end",
    "<|endoftext|> it's <|startoftext|>x",
    "x" * 5000,
    "again " * 3000,
]


def create_df(session, rows, schema, partitions=3):
    """The rows as a frame of several partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return session.createDataFrame(table, schema).repartition(partitions)


def documents(session, rows, partitions=3):
    """Documents from rows of id, text and optionally language and source, with clashing columns."""
    return with_clashing_columns(create_df(session, rows, DOCUMENT_SCHEMA, partitions))


def with_clashing_columns(rows):
    return rows.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def prose(seed, n_words, syllables="ka lo mi ne su ta ri po ve du"):
    """Random words of the given syllables."""
    dice = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(dice.choices(parts, k=dice.randint(1, 5))) for _ in range(n_words)
    )


def edge_case_rows():
    """Odd texts, a very long one, repeated rows, an id with two texts, and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(0, 60_000)]))
    twice = (100, prose(1, 40))
    return [
        *rows,
        twice,
        twice,
        (100, prose(2, 40)),
        (None, twice[1]),
        (None, prose(3, 40)),
    ]


def read_parquet_rows(folder, name):
    """The rows of a Parquet table as dictionaries."""
    return pq.read_table(table_path(folder, name)).to_pylist()
