import csv
import re
from collections import Counter

import pytest

from evenkeel import catalog
from evenkeel.plans.exams import jobs as exam_jobs
from evenkeel.plans.exams.files import FILE_NAMES
from evenkeel.plans.laptops.jobs import price_laptops
from evenkeel.plans.synthetic import jobs, queries
from evenkeel.plans.synthetic import tables as synthetic
from evenkeel.plans.synthetic.choices import Choices
from evenkeel.plans.synthetic.filler_text import generate_filler_lines
from evenkeel.sources.records import from_records
from evenkeel.sources.tables import read_table, table_path
from tests.compare import assert_same_table, collect_rows
from tests.inspection import count_shuffles
from tests.tables import read_part_lines, write_text

NUM_ROWS = 20_000
GENERATORS = [name for name in catalog.queries() if name.startswith("generate_")]


@pytest.fixture
def models(spark):
    rows = [("b", "1"), ("B", "2"), ("B", "10"), ("c", "1"), (None, "0")]
    return from_records(spark, rows, "make string, model string")


@pytest.fixture
def words(spark):
    return from_records(spark, zip(["ab", "c", "def", "été"]), "word string")


def assert_distribution(values, expected):
    counts = Counter(values)
    n = counts.total()
    assert counts.keys() == expected.keys()
    assert all(
        abs(counts[value] - n * prob) < 2 * n**0.5 for value, prob in expected.items()
    )


def uniform_distribution(values):
    return dict.fromkeys(values, 1 / len(values))


@pytest.mark.parametrize("name", GENERATORS)
def test_synthetic_table_scales_with_source_table(
    spark, name, awkward_tables, empty_tables
):
    generate = getattr(queries, name)
    df = generate(spark, awkward_tables)
    row_numbers = set(df.toArrow()["row_no"].to_pylist())
    assert len(row_numbers) > 50 and row_numbers == set(range(1, len(row_numbers) + 1))
    assert count_shuffles(df) == 0
    assert generate(spark, empty_tables).isEmpty()


def test_synthetic_tables_match_source_row_counts(spark, small_tables):
    offers = read_table(spark, small_tables, "laptop_offers")
    encounters = read_table(spark, small_tables, "encounters")
    assert queries.generate_laptop_offers(spark, small_tables).count() == offers.count()
    n_readings = queries.generate_encounters_csv(spark, small_tables).count()
    assert n_readings % 40 == 0 and 0 <= n_readings - encounters.count() < 40


def test_synthetic_tables_match_source_distributions(spark, medium_tables):
    encounters = queries.generate_encounters_csv(spark, medium_tables).collect()
    assert_distribution(
        (row.person_id == "person_0" for row in encounters), {True: 0.1, False: 0.9}
    )

    lines = queries.generate_tagged_text(spark, medium_tables).collect()
    senders, bodies = zip(*(row.line.split(" // ") for row in lines))
    assert set(map(int, senders)) == set(range(1, 201))
    assert len(" ".join(bodies).split(" ")) == 20 * len(lines)


@pytest.mark.parametrize(
    ("generate", "key", "hot_share"),
    [
        (queries.generate_laptops, ["make", "model"], 0.5),
        (queries.generate_laptop_offers, ["make", "model"], 0.5),
        (queries.generate_skewed_models, ["make", "model"], 0.5),
        (queries.generate_uniform_laptops, ["make", "model"], 0),
        (queries.generate_uniform_laptop_offers, ["make", "model"], 0),
        (queries.generate_uniform_encounters, ["person_id"], 0),
    ],
)
def test_only_skewed_generators_produce_hot_key(
    spark, medium_tables, generate, key, hot_share
):
    counts = Counter(collect_rows(generate(spark, medium_tables).select(*key)))
    assert max(counts.values()) / counts.total() == pytest.approx(hot_share, abs=0.04)


def test_basic_generators_produce_values_in_expected_domains(spark, small_tables):
    metrics = queries.generate_unit_metrics(spark, small_tables)
    values = [row.metric_value for row in metrics.collect()]
    assert 0 <= min(values) < 0.02 and 0.98 < max(values) < 1
    attempts = queries.generate_exam_attempts(spark, small_tables).collect()
    assert {row.score for row in attempts} == {tenths / 10 for tenths in range(100)}
    assert len({(row.candidate_id, row.score) for row in attempts}) == len(attempts)
    text = " ".join(
        row.line for row in queries.generate_plain_text(spark, small_tables).collect()
    )
    vocabulary = {
        word for (word,) in collect_rows(read_table(spark, small_tables, "word_list"))
    }
    assert {word.strip(",.").lower() for word in text.split(" ")} <= vocabulary


def test_random_columns_cover_their_ranges(spark):
    rows = synthetic.generate_random_table(spark, NUM_ROWS).collect()
    assert_distribution(
        (int(row.fraction * 10) for row in rows), uniform_distribution(range(10))
    )
    assert_distribution(
        (row.big_number >> 60 for row in rows), uniform_distribution(range(8))
    )
    assert {row.percent for row in rows} == set(range(100))
    assert {row.offset for row in rows} == set(range(-50, 50))
    assert all(re.fullmatch("[a-z]{16}", row.label) for row in rows)


def test_output_depends_on_seed_but_not_partitioning(spark, models, words, monkeypatch):
    def generate(seed):
        dfs = [
            synthetic.generate_random_table(spark, 50, seed),
            synthetic.metrics(spark, 50, seed=seed),
            synthetic.generate_exam_candidates(spark, 50, 3, seed),
            synthetic.laptops(models, 50, seed=seed),
            synthetic.laptop_offers(models, 50, seed=seed),
            synthetic.encounters(spark, 5, 10, 0.3, seed),
            generate_filler_lines(words, 999, 50, 9, seed),
        ]
        return [sorted(collect_rows(df)) for df in dfs]

    baseline, reseeded = generate(1), generate(2)
    monkeypatch.setattr("evenkeel.sources.records._ROWS_PER_PARTITION", 3)
    assert generate(1) == baseline
    assert all(a != b for a, b in zip(baseline, reseeded))


@pytest.mark.parametrize("uniform", [False, True])
def test_laptops_and_offers_follow_expected_distributions(models, uniform):
    model_probs = uniform_distribution(
        [("B", "10"), ("B", "2"), ("b", "1"), ("c", "1")]
    )
    if not uniform:
        model_probs = {model: 0.125 for model in model_probs} | {("B", "10"): 0.625}
    laptops = synthetic.laptops(models, NUM_ROWS, uniform).collect()
    offers = synthetic.laptop_offers(models, NUM_ROWS, uniform).collect()
    for rows in (laptops, offers):
        assert_distribution(((row.make, row.model) for row in rows), model_probs)
        assert_distribution(
            (row.proc_speed for row in rows),
            uniform_distribution([n / 10 for n in range(30, 39)]),
        )
    assert all(re.fullmatch("[A-Za-z0-9]{7}", row.registration) for row in laptops)
    assert {row.sale_price for row in offers} == set(range(500, 2000))


def test_choices_join_fallback_matches_inline_lookup(session):
    lookup_df = session.range(30).selectExpr(
        "string(id % 20) AS a", "string(id % 10) AS b"
    )
    df = session.range(200)
    indices = {"first": df.id % 30, "second": df.id * 0}
    inline = Choices.of(lookup_df)
    joined = Choices.of(lookup_df, max_inline_rows=29)
    assert joined.inline_rows is None and joined.size == inline.size == 30
    select_exprs = ["id", "first.a", "first.b", "second.a AS c"]
    assert_same_table(
        joined.pick(df, indices).selectExpr(*select_exprs).toArrow(),
        inline.pick(df, indices).selectExpr(*select_exprs).toArrow(),
    )


def test_exam_files_are_consistent_and_readable_by_exam_jobs(spark, tmp_path):
    rows = jobs.generate_exam_files(spark, str(tmp_path), 3000, 3).rows.collect()
    assert len({row.candidate_id for row in rows if row.candidate_id >= 0}) == 3000
    assert all(re.fullmatch("[a-z]{16}", row.candidate_name) for row in rows)
    assert all(
        row.scores == sorted(set(row.scores)) and 1 <= len(row.scores) <= 3
        for row in rows
    )
    assert_distribution(
        (s for row in rows for s in row.scores),
        uniform_distribution([n / 10 for n in range(100)]),
    )

    expected = {
        "ids": [f"{row.candidate_id} {row.candidate_name}" for row in rows],
        "emails": [
            f"{row.candidate_id} {row.candidate_name}@example.com" for row in rows
        ],
        "scores": [
            f"{row.candidate_id} {score:.1f}" for row in rows for score in row.scores
        ],
    }
    assert {
        kind: read_part_lines(tmp_path / name) for kind, name in FILE_NAMES.items()
    } == expected
    report = exam_jobs.exam_pass_count(spark, str(tmp_path), strict=True)
    assert report.figures["passed"] == sum(row.scores[-1] > 9 for row in rows)


def test_metric_files_round_trip_generated_values(spark, tmp_path):
    rows = collect_rows(
        jobs.generate_metrics(spark, str(tmp_path), NUM_ROWS, limit=50.0).rows.drop(
            "row_no"
        )
    )
    assert [
        (name, float(value))
        for name, value in map(str.split, read_part_lines(tmp_path))
    ] == rows
    assert len({name for name, _ in rows}) == NUM_ROWS
    assert_distribution(
        (value // 5 for _, value in rows), uniform_distribution(range(10))
    )


def test_encounter_files_round_trip_generated_values(spark, tmp_path):
    report = jobs.generate_encounters(spark, str(tmp_path), 4, NUM_ROWS // 4, skew=0.2)
    rows = collect_rows(report.rows.drop("row_no"))
    written = [
        r
        for r in csv.reader(read_part_lines(tmp_path))
        if r != ["personId", "approachValue"]
    ]
    assert read_part_lines(tmp_path)[0] == "personId,approachValue"
    assert [(person, float(value)) for person, value in written] == rows
    assert_distribution(
        (person for person, _ in rows),
        uniform_distribution([f"person_{n}" for n in range(5)]),
    )
    assert_distribution(
        (value // 1000 for _, value in rows), uniform_distribution(range(10))
    )


def test_generated_laptops_can_be_priced_from_generated_offers(
    spark, awkward_tables, tmp_path
):
    models_path = table_path(awkward_tables, "laptop_models")
    jobs.generate_laptops(spark, models_path, f"{tmp_path}/laptops", 400)
    jobs.generate_offers(spark, models_path, f"{tmp_path}/offers", 5000)
    report = price_laptops(
        spark, f"{tmp_path}/laptops", f"{tmp_path}/offers", f"{tmp_path}/out"
    )
    assert report.figures == {"priced registrations": 400}


def test_filler_text_consists_of_tagged_sentences(spark, tmp_path):
    word_file = write_text(tmp_path / "words.txt", ["ab", "c", "", "def", "été"])
    jobs.generate_text(spark, word_file, str(tmp_path / "out"), 40_020, 2001, senders=3)
    senders, bodies = zip(
        *(line.split(" // ") for line in read_part_lines(tmp_path / "out"))
    )
    assert_distribution(senders, uniform_distribution("123"))

    word_counts = [len(body.split(" ")) for body in bodies]
    assert (len(word_counts), sum(word_counts)) == (2001, 40_020)
    assert 10 <= min(word_counts) < 15 and 25 < max(word_counts) <= 29

    first_word = "(Ab|C|Def|Été)"
    next_word = ",? (ab|c|def|été)"
    body_pattern = (
        rf"({first_word}({next_word}){{1,12}}\. )*{first_word}({next_word}){{0,12}}\."
    )
    assert all(re.fullmatch(body_pattern, body) for body in bodies)
    tokens = " ".join(bodies).split(" ")
    assert_distribution(
        (t.lower().rstrip(",.") for t in tokens),
        uniform_distribution(["ab", "c", "def", "été"]),
    )
    assert_distribution(
        (t[-1] == "," for t in tokens if t[-1] != "."), {True: 0.2, False: 0.8}
    )


@pytest.mark.parametrize(("n_words", "n_lines"), [(2, 1), (7, 7), (100, 7), (5003, 2)])
def test_untagged_text_has_requested_word_and_line_counts(words, n_words, n_lines):
    lines = [
        row.line for row in generate_filler_lines(words, n_words, n_lines).collect()
    ]
    assert (len(lines), len(" ".join(lines).split(" "))) == (n_lines, n_words)
    assert not any("//" in line for line in lines)


def test_invalid_arguments_raise_value_error(spark, models, words):
    for invalid_call in [
        lambda: synthetic.metrics(spark, 0),
        lambda: synthetic.generate_exam_candidates(spark, 5, 0),
        lambda: synthetic.laptops(models, -1),
        lambda: synthetic.laptop_offers(models.limit(0), 5),
        lambda: synthetic.encounters(spark, 0, 5),
        lambda: synthetic.encounters(spark, 5, 5, skew=1.1),
        lambda: generate_filler_lines(words, 1, 1),
        lambda: generate_filler_lines(words, 9, 0),
        lambda: generate_filler_lines(words, 3, 4),
        lambda: generate_filler_lines(words, 9, 1, n_senders=-1),
    ]:
        with pytest.raises(ValueError):
            invalid_call()
