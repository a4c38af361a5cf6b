"""Tests for detecting verbatim and re-parameterised benchmark items, using synthetic questions."""

import re

import pytest

from rosterflow.llm import contamination, jobs
from rosterflow.llm.contamination import drop_contaminated, find_contamination
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text, uses_python_udf
from tests.support import assert_same_rows, collect_rows

QUESTION_TEMPLATE = (
    "{0} rides {1} {2} to the market and {3} rides only {4} {2} to the same place."
    " How much farther than {3} does {5} have to ride in {6} days?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Maria", 7, "Tom", "three"
)
SHORT_BENCHMARK_ITEM = "Which river flows through the old town?"
NUMERIC_TEXT = " ".join(map(str, range(20)))


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, SHORT_BENCHMARK_ITEM),
        (3, "a text"),
        (4, None),
        (None, NUMERIC_TEXT),
    ]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_detects_verbatim_reformatted_and_reparameterised_items(
    spark, items, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", broadcast_windows)
    texts = {
        10: f"{generate_text(1, 100_000)} {BENCHMARK_ITEM} {generate_text(2, 30)}",
        11: BENCHMARK_ITEM.upper().replace(" ", " -\n"),
        12: BENCHMARK_ITEM.title(),
        13: QUESTION_TEMPLATE.format("Ayşe", "1,250.5", "km", "Li", "nine", "Ayşe", 30),
        14: QUESTION_TEMPLATE.format("Ann", 5, "km", "Bob", 4, "Cleo", 2),
        15: QUESTION_TEMPLATE.format("Ann", 5, "km", "Ann", 4, "Ann", 2),
        16: SHORT_BENCHMARK_ITEM,
        17: " ".join(BENCHMARK_ITEM.split()[:9]),
        18: NUMERIC_TEXT,
        19: " ".join(map(str, range(100, 140))),
        20: generate_text(3, 500),
    }
    rows = [*texts.items(), (13, texts[13]), *EDGE_CASE_DOCS]
    leaks_df = find_contamination(documents(spark, rows, clashing=True), items)
    actual_df = leaks_df.select(
        "doc_id", "item_id", "matched_tokens", "changed_slots", "contaminated"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (10, 1, 30, 0, True),
        (11, 1, 30, 0, True),
        (12, 1, 30, 0, True),
        (13, 1, 30, 9, True),
        (14, 1, 8, 0, False),
        (15, 1, 8, 0, False),
        (16, 2, 7, 0, True),
        (17, 1, 9, 0, False),
        (18, None, 20, 0, True),
    ]
    assert not uses_python_udf(leaks_df)


def test_matches_slot_values_with_different_word_counts(spark):
    fruit_template = "{0} has {1} apples and buys {2} of pears for {3}. How many apples does {4} have now?"
    train_template = "A train leaves {} at {} and arrives in {} after {}. How far did the train travel?"
    shop_template = "{} bought {} pens and {} books near {} school. What did {} pay for the {} pens in all?"
    race_template = "Who was behind {} in the {} race of the season?"
    questions = [
        fruit_template.format("Tom", 5, "3 kg", "12 dollars", "Tom"),
        train_template.format("Boston", "60 mph", "Salt Lake City", "3 hours"),
        shop_template.format("Sara", 3, 3, "her", "she", 3),
        race_template.format("Anna Maria Lopez Diaz", "3rd"),
    ]
    leaked = [
        (0, fruit_template.format("Mary Jane", 7, "2 lb", "9 euros", "Mary Jane")),
        (
            0,
            fruit_template.format(
                "Ann", "twenty-five", "two hundred grams", "$9.50", "Ann"
            ),
        ),
        (
            0,
            "Exercise Sheet\nQuestion: "
            + fruit_template.format("Ann", 1, "1 ton", "€ 2", "Ann"),
        ),
        (1, train_template.format("New York", "90 km/h", "New Haven", "12 minutes")),
        (1, train_template.format("Paris", "80 miles per hour", "Rome", "1/2 day")),
        (2, shop_template.format("Bob", 4, 9, "his", "he", 4)),
        (3, race_template.format("Li", "11th")),
    ]
    hard_negatives = [
        fruit_template.format("Mary Jane", 7, "2 lb", "9 euros", "Mary Ann"),
        train_template.format("New York", "90 km/h", "New York", "12 minutes"),
        shop_template.format("Bob", 4, 9, "his", "he", 5),
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(questions)), "item_id long, text string"
    )
    docs_df = documents(
        spark, list(enumerate([text for _, text in leaked] + hard_negatives))
    )
    matches = (
        find_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .orderBy("doc_id")
        .collect()
    )

    assert [(row.doc_id, row.item_id) for row in matches] == [
        *enumerate(item_id for item_id, _ in leaked)
    ]
    assert all(
        row.matched_tokens == row.item_tokens and row.changed_slots for row in matches
    )


def test_detects_slot_heavy_items_but_ignores_plain_tables(spark):
    race_template = (
        "{} runs {} in {} minutes and {} runs {} in {} minutes. Who is faster?"
    )
    table_text = "Al 1 mile, Bo 2 miles, Cy 6 miles, Di 7 miles, Ed 9 miles."
    questions = [
        race_template.format("Tom", "5 km", 30, "Maria", "8 km", 50),
        "Tom 5 km, Maria 8 km, Bob 3 km, Ann 4 km, Li 2 km. Who won?",
    ]
    texts = [
        race_template.format("Ann", "7 miles", 40, "Bob", "9 miles", 55),
        race_template.format("Tom", "5 km", 30, "Maria", "9 km", 50),
        f"{table_text} Who won?",
        table_text,
        race_template.format("Ann", "7 miles", 40, "Ann", "9 miles", 55),
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(questions)), "item_id long, text string"
    )
    docs_df = documents(spark, list(enumerate(texts)))
    leaks_df = find_contamination(docs_df, benchmark_df).filter("contaminated")

    matches = leaks_df.select("doc_id", "item_id", "matched_tokens").collect()
    assert sorted(matches) == [(0, 0, 18), (1, 0, 18), (2, 1, 17)]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == [3, 4]


def test_treats_singular_and_plural_units_as_equal(spark, items):
    text = QUESTION_TEMPLATE.format("Al", 2, "yards", "Bo", 1, "Al", 3).replace(
        "1 yards", "1 yard"
    )
    assert find_contamination(documents(spark, [(1, text)]), items).first().contaminated


def test_matches_full_item_at_any_token_offset(spark, items):
    rows = [(n, "filler " * n + BENCHMARK_ITEM) for n in range(470, 520)]
    matches_df = find_contamination(documents(spark, rows), items).select(
        "doc_id", "matched_tokens"
    )
    assert sorted(matches_df.collect()) == [(n, 30) for n, _ in rows]


def test_evaluates_variants_in_same_document_independently(spark, items):
    variants = [
        QUESTION_TEMPLATE.format(a, 1, "km", b, 2, a, 3)
        for a, b in [("Al", "Bo"), ("Cy", "Di")]
    ]
    assert (
        find_contamination(documents(spark, [(1, " ".join(variants))]), items)
        .first()
        .contaminated
    )


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark, items):
    clean_rows = [*EDGE_CASE_DOCS, *EDGE_CASE_DOCS, (7, generate_text(1, 50))]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (7, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (8, BENCHMARK_ITEM),
            (8, BENCHMARK_ITEM),
        ],
        clashing=True,
    )
    expected = collect_rows(documents(spark, clean_rows, clashing=True))
    assert_same_rows(collect_rows(drop_contaminated(docs_df, items)), expected)
    assert drop_contaminated(docs_df, items.limit(0)).count() == docs_df.count()


def test_job_finds_all_verbatim_items_and_only_long_overlaps(spark, sample_data):
    def normalize_and_pad(text: str | None) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    texts = {
        doc["doc_id"]: normalize_and_pad(doc["text"])
        for doc in sample_data["documents"]
    }
    questions = {
        item["item_id"]: normalize_and_pad(item["text"])
        for item in sample_data["benchmark"]
    }
    leaks = jobs.benchmark_leaks(spark, sample_data.path).collect()
    matched_pairs = {(leak.doc_id, leak.item_id) for leak in leaks}

    assert matched_pairs >= {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in questions
        if questions[item_id] in texts[doc_id]
    }
    for doc_id, item_id in matched_pairs:
        words = questions[item_id].split()
        assert any(
            " ".join(words[i : i + 8]) in texts[doc_id] for i in range(len(words) - 7)
        )
