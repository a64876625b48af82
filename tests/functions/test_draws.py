from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from evenkeel.functions.draws import ALPHANUMERIC, SeededRandom
from evenkeel.sources.records import number_range

NUM_ROWS = 20_000


def drawn(spark, column, first=1):
    df = number_range(spark, first, first + NUM_ROWS - 1, "row_no")
    return df.select(column.alias("x")).toArrow()["x"].to_pylist()


def test_integer_is_uniform_over_half_open_range(spark):
    counts = Counter(drawn(spark, SeededRandom(1).integer("n", -3, 7)))
    assert sorted(counts) == list(range(-3, 7))
    assert all(
        abs(count - NUM_ROWS / 10) < 2 * NUM_ROWS**0.5 for count in counts.values()
    )


def test_uniform_is_uncorrelated_across_purposes_seeds_positions_and_adjacent_rows(
    spark,
):
    columns = [
        SeededRandom(1).uniform("a", 1),
        SeededRandom(1).uniform("b", 1),
        SeededRandom(2).uniform("a", 1),
    ]
    samples = [
        drawn(spark, column)
        for column in [*columns, SeededRandom(1).uniform("a", 1, lit(1))]
    ]
    samples.append(drawn(spark, columns[0], first=2))
    assert 0 <= np.min(samples) and np.max(samples) < 1
    assert np.abs(np.corrcoef(samples) - np.eye(5)).max() < 0.03


def test_chance_is_constant_for_probability_one_and_zero(spark):
    assert all(drawn(spark, SeededRandom(-5).chance("c", 1.0)))
    assert not any(drawn(spark, SeededRandom(-5).chance("c", 0.0)))


def test_text_has_exact_length_and_uses_full_alphabet(spark):
    texts = drawn(spark, SeededRandom(1).text("t", 7, ALPHANUMERIC))
    assert {len(text) for text in texts} == {7}
    assert all({text[i] for text in texts} == set(ALPHANUMERIC) for i in range(7))


def test_unique_id_has_no_collisions_across_31_bit_boundary(spark):
    ids = drawn(spark, SeededRandom(1).unique_id("id")) + drawn(
        spark, SeededRandom(1).unique_id("id"), 2**31 - 9
    )
    assert len(set(ids)) == 2 * NUM_ROWS
    assert 0 <= min(ids) and 2**61 < max(ids) < 2**62


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.integer("x", 3, 3),
        lambda rng: rng.uniform("x", 0),
        lambda rng: rng.chance("x", 1.5),
        lambda rng: rng.text("x", 0),
        lambda rng: rng.text("x", 3, "a'"),
    ],
)
def test_invalid_arguments_raise_value_error(draw):
    with pytest.raises(ValueError):
        draw(SeededRandom(1))
