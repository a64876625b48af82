import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from evenkeel.llm.tokens import tokenize, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df

TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0  　  ́aZéΣİ1.'<中", "  ", "'s", "the"]
TEXT_FRAGMENTS += [*",;:!?×ßǅʼªЯ", "\n", " ", "<|endoftext|>"]


def tokenize_with_spark(spark, texts, tokenizer_path):
    texts_df = create_df(spark, enumerate(texts), "n bigint, text string")
    encoded = tokenize(texts_df, tokenizer_path, end_id=7).orderBy("n").collect()
    return [np.frombuffer(row.ids, "<u4").tolist() for row in encoded]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(5000)),
    ]
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert tokenize_with_spark(spark, texts, resolve_tokenizer_path(name)) == expected


def test_encodes_full_text_when_tokens_span_words(spark, tmp_path):
    vocabulary = {"n": 0, " ": 1, "t": 2, "n ": 3, "n t": 4}
    Tokenizer(models.BPE(vocabulary, [("n", " "), ("n ", "t")])).save(
        f"{tmp_path}/spanning.json"
    )
    assert tokenize_with_spark(spark, ["tn tn"], f"{tmp_path}/spanning.json") == [
        [2, 4, 0, 7]
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The first string is deliberately invalid UTF-8.
    texts_df = spark.sql("SELECT explode(array(string(x'61ff62'), 'a�b')) AS text")
    invalid_row, replacement_row = tokenize(
        texts_df, resolve_tokenizer_path("byte_bpe_50k.json"), 0
    ).collect()
    assert invalid_row.ids == replacement_row.ids
