"""Tests for detecting verbatim and reparameterised benchmark leaks. The questions are synthetic."""

import random
import re

from civiclake.llm.contamination import find_contamination, find_uncheckable_items
from civiclake.llm.jobs import benchmark_leaks
from tests.llm.support import collect_by_doc_id, documents, generate_text
from tests.support import create_df, read_source_rows, collect_tuples

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} with {1} and then rests. {6} gives {7} {3} apples because {5} is hungry. "
    "How many {8} has {9} walked?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ann", "5", "three", "miles", "he", "Ann", "Tom", "miles", "Tom"
)
SHORT_QUESTION = "Which planet has the longest winter?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "Yes, of course."),
    (4, "1; 2; 3; 4; 5; 6; 7; 8; 9; 10; 11; 12; 13; 14"),
]


def test_flags_copies_and_consistent_variants_but_not_near_misses(spark, spread):
    variant = QUESTION_TEMPLATE.format(
        "Mary Lou",
        "Émile",
        "1,200.5",
        "7",
        "km",
        "she",
        "Émile",
        "Mary Lou",
        "km",
        "Mary Lou",
    )
    second_variant = QUESTION_TEMPLATE.format(
        "Bo", "Li", "two", "9", "metres", "he", "Li", "Bo", "metres", "Bo"
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Bo", "Li", "two", "9", "metres", "he", "Al", "Jo", "hours", "Ed"
    )
    cases = {
        ORIGINAL_QUESTION: [(1, 1, False)],
        ORIGINAL_QUESTION.upper()
        .replace(" ", "\n")
        .replace(".", " —"): [(1, 1, False)],
        variant: [(1, 1, True)],
        f"{variant} {second_variant} {SHORT_QUESTION}": [(1, 1, True), (2, 1, False)],
        " ".join(ORIGINAL_QUESTION.split()[:13]): [(1, 13 / 24, False)],
        " ".join(ORIGINAL_QUESTION.split()[:12]): [],
        inconsistent_variant: [],
        "Which planet has the longest day? Yes, of course.": [],
        "; ".join(map(str, range(30, 60))): [],
    }
    docs_df = documents(
        spark,
        [f"{generate_text(1, 50)}. {text} {generate_text(2, 50)}" for text in cases],
    )
    rows = collect_by_doc_id(
        find_contamination(
            docs_df,
            create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS * 2),
        )
    )
    leaks = [
        [
            (leak["item_id"], leak["coverage"], leak["reparameterised"])
            for leak in row["leaks"]
        ]
        for row in rows
    ]
    assert leaks == list(cases.values())
    assert [row["contaminated"] for row in rows] == list(map(bool, cases.values()))


def test_slot_heavy_questions_require_full_match(spark):
    def format_number_range(start: int, count: int) -> str:
        return ", ".join(map(str, range(start, start + count)))

    items = [
        (
            1,
            "Tom walks 5 miles in 2 hours and Ann walks 3 miles in 1 hour. Who is faster?",
        ),
        (2, "Tom drove 120 miles in 3 hours. What is his speed?"),
        (3, "Tom ran 5 miles, Ann 3 miles, Ed 2 miles. Who won?"),
        (None, f"Find the mean of {format_number_range(1, 30)} and 31"),
    ]
    cases = {
        "Bo walks 7 km in 6 hours and Li walks 4 km in 1 hour. Who is faster?": [
            (1, 18, 1, True)
        ],
        "Li drove 90 km in 2 hours. What is her speed?": [(2, 11, 1, True)],
        "Bo ran 9 km, Li 8 km, Al 4 km. Who won?": [(3, 12, 1, True)],
        f"Find the mean of {format_number_range(50, 30)} and 99": [(None, 36, 1, True)],
        "Bo walks 7 km in 7 km and Bo walks 7 km in 7 km. Who is faster?": [],
        "Li drove 90 km in 2 hours. What is her name?": [],
        f"{format_number_range(50, 30)} and 99": [],
    }
    docs_df = documents(
        spark,
        [f"{generate_text(1, 50)}. {text} {generate_text(2, 50)}" for text in cases],
    )
    leaks_per_doc = collect_by_doc_id(
        find_contamination(
            docs_df, create_df(spark, "item_id bigint, text string", items)
        ),
        "leaks",
    )
    assert [
        [tuple(leak.values()) for leak in leaks] for leaks in leaks_per_doc
    ] == list(cases.values())


def find_leaked_item_ids(
    spark, items: list[str | None], texts: list[str]
) -> list[list[int]]:
    flagged_df = find_contamination(
        documents(spark, texts),
        create_df(spark, "item_id bigint, text string", enumerate(items)),
    )
    return [
        [leak["item_id"] for leak in leaks]
        for leaks in collect_by_doc_id(flagged_df, "leaks")
    ]


def test_operators_must_match_but_units_and_numbers_may_vary(spark):
    format_question = (
        "A rectangle is {} wide and {} long. What is the area of the rectangle?".format
    )
    cases = {
        "She asked what is 2019, 2020, 2021 revenue like.": [],
        "What is 4*9 + 12?": [0],
        "What is 17 - 23 - 5?": [],
        format_question("4 m", "4 m"): [1],
        format_question("4 cm", "9 cm"): [1],
        format_question("1 yard", "3 yards"): [1],
        format_question("**5** cm", "**5** cm"): [1],
        format_question("4 apples", "9 volts"): [],
    }
    assert find_leaked_item_ids(
        spark, ["What is 17 * 23 + 5?", format_question("5 cm", "5 cm")], list(cases)
    ) == list(cases.values())


def test_short_items_match_full_lines_and_items_without_words_are_uncheckable(spark):
    items = ["Who wrote Hamlet?", "Photosynthesis", "?!", "", None]
    cases = {
        "Who wrote Hamlet?": [0],
        "Quiz\r\n - who wrote HAMLET\r\nphotosynthesis.": [0, 1],
        "We all know who wrote Hamlet.\nPhotosynthesis needs light.": [],
        "Who wrote Hamlet and why?\nWho wrote Macbeth?": [],
    }
    assert find_leaked_item_ids(spark, items, list(cases)) == list(cases.values())
    uncheckable_df = find_uncheckable_items(
        create_df(spark, "item_id bigint, text string", enumerate(items))
    )
    assert collect_tuples(uncheckable_df) == [(2, "?!"), (3, ""), (4, None)]


def test_leaks_match_brute_force_template_comparison(spark):
    rng = random.Random(3)
    words = "the of and in to for on at".split()

    def is_leaked(item: list[str], text: list[str]) -> bool:
        starts = [
            i
            for i in range(len(item) - 7)
            for j in range(len(text) - 7)
            if item[i : i + 8] == text[j : j + 8]
        ]
        return len({start + offset for start in starts for offset in range(8)}) >= 13

    def fill_template(template: list[str]) -> str:
        return " ".join(
            f"{rng.randrange(9)}," if token == "#" else token for token in template
        )

    items, texts = [rng.choices([*words, "#"], k=24) for _ in range(6)], []
    for item in items * 15:
        mutated_tokens = [
            rng.choice(words) if rng.random() < 0.1 else token
            for token in item[rng.randrange(8) :]
        ]
        texts.append(rng.choices(words, k=rng.randrange(9)) + mutated_tokens)
    expected = [
        [item_id for item_id, item in enumerate(items) if is_leaked(item, text)]
        for text in texts
    ]
    assert 20 < expected.count([]) < 70
    assert (
        find_leaked_item_ids(
            spark, list(map(fill_template, items)), list(map(fill_template, texts))
        )
        == expected
    )


def test_no_leaks_across_document_boundaries_or_with_empty_benchmark(spark):
    words = SHORT_QUESTION.split()
    items_df = create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    split_question_df = create_df(
        spark,
        "doc_id bigint, text string",
        enumerate([" ".join(words[:3]), " ".join(words[3:])]),
    )
    assert collect_by_doc_id(
        find_contamination(split_question_df.coalesce(1), items_df), "contaminated"
    ) == [False, False]
    assert collect_by_doc_id(
        find_contamination(documents(spark, [SHORT_QUESTION]), items_df.limit(0)),
        "contaminated",
    ) == [False]


def test_job_flags_documents_sharing_a_13_gram_with_the_benchmark(spark, data_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_source_rows(data_dir, "benchmark")
        )
    )
    expected = {
        row["doc_id"]
        for row in read_source_rows(data_dir, "documents")
        if extract_ngrams(row["text"]) & benchmark_ngrams
    }
    assert expected
    assert {
        row["doc_id"]
        for row in collect_by_doc_id(benchmark_leaks(spark, data_dir))
        if row["contaminated"]
    } == expected
