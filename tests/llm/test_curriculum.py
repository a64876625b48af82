import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from evenkeel.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from evenkeel.llm.stages import plan_source_mix
from tests.compare import assert_same_rows, collect_rows
from tests.inspection import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["B", "a", "", "é", "😀", "￿", None]
    regular_rows = [
        (n, prose(n, rng.randint(1, 80)), None, rng.choice(sources)) for n in range(600)
    ]
    edge_cases = [(None, text, None, "odd") for text in EDGE_CASE_TEXTS]
    return [
        *regular_rows,
        *regular_rows[:20],
        *edge_cases,
        (900, None, None, "wordless"),
    ]


@pytest.fixture(scope="module")
def mix(splitting, rows):
    return plan_source_mix(documents(splitting, rows))


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_capped_targets(sizes):
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = weights.keys() - capped.keys()
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not over_cap:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= over_cap


def test_sources_meet_targets_with_whole_documents(mix, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    targets = compute_capped_targets(sizes)
    usage = mix.usage().toArrow()
    expected = [
        (n, count_words(text), sizes[name], float(targets[name]))
        for n, text, _, name in rows
    ]
    assert_same_rows(
        usage.select(["doc_id", "size", "source_size", "target"]), expected
    )
    for name, target in targets.items():
        source_rows = [row for row in usage.to_pylist() if row["source"] == name]
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )


def test_documents_are_ordered_by_contiguous_positions(mix):
    draws = mix.draws.orderBy("position").collect()
    assert [draw.position for draw in draws] == [
        0,
        *accumulate(draw.size for draw in draws[:-1]),
    ]
    assert [draw.progress for draw in draws] == sorted(draw.progress for draw in draws)
    ordered_df = mix.ordered_documents()
    assert ordered_df.dtypes == mix.documents.dtypes
    actual = [(row.doc_id, count_words(row.text)) for row in ordered_df.collect()]
    assert actual == [(draw.doc_id, draw.size) for draw in draws]
    assert not re.search("Python|Arrow|Pandas", physical_plan(ordered_df))


def test_plan_is_independent_of_row_order_partitioning_and_config(spark, mix, rows):
    reordered_mix = plan_source_mix(documents(spark, rows[::-1], partitions=7))
    assert_same_rows(reordered_mix.usage(), collect_rows(mix.usage()))


def test_cumulative_draws_follow_schedule_integral(spark):
    schedules = [(4, 0, 0, 2), (0, 3), (1, 1), (0, 0)]
    rows = [(n, "five words in each text", None, str(n % 4)) for n in range(2000)]
    plan = plan_curriculum(
        documents(spark, rows), assign_schedules_round_robin(schedules), budget=0.7
    )
    progress_by_source = defaultdict(list)
    for draw in plan.draws.collect():
        progress_by_source[int(draw.origin.source)].append(draw.progress)
    assert sorted(progress_by_source) == [0, 1, 2]
    grid = np.linspace(0, 1, 20_001)
    for source, progress in progress_by_source.items():
        weights = schedules[source]
        integral = np.interp(grid, np.linspace(0, 1, len(weights)), weights).cumsum()
        empirical_cdf = np.searchsorted(sorted(progress), grid) / len(progress)
        assert np.abs(empirical_cdf - integral / integral[-1]).max() < 2 / len(progress)


def test_budget_exceeding_available_data_uses_max_epochs(spark):
    docs = documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    plan = plan_curriculum(
        docs, assign_schedules_round_robin([(1, 2)]), budget=9, max_epochs=3
    )
    assert_same_rows(plan.usage().select("target", "taken"), [(6.0, 6), (3.0, 3)])


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="a schedule needs"):
        plan_curriculum(documents(spark, [(1, "a")]), array(lit(1), lit(-1)))


def test_empty_input_returns_empty_plan(spark):
    assert plan_source_mix(documents(spark, [])).usage().isEmpty()
