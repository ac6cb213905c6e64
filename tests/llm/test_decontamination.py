"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, generate_text
from tests.parallel import side_by_side
from tillstream.llm import templates
from tillstream.llm.decontamination import find_leaks, flag_documents

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the old mill and {b} rides {y} {unit} to the river. Later {a} walks "
    "the same {x} {unit} back with {pronoun} dog. How much farther than {b} did {a} travel in all?"
)
ORIGINAL_VALUES = {
    "a": "Mia",
    "b": "Omar",
    "x": "3",
    "y": "4.5",
    "unit": "km",
    "pronoun": "her",
}
CHANGED_VALUES = {
    "a": "Tom Lee",
    "b": "Zoë",
    "x": "twelve",
    "y": "1,250",
    "unit": "miles",
    "pronoun": "his",
}
SHORT_QUESTION = "Which gas makes bread dough rise?"
QUESTION_STEM = "which of the following statements is the most likely answer"
CHINESE_QUESTION = "一个水池有两个进水管和一个出水管同时打开几小时注满"

# Case name -> (passage, expected leak), where a leak is (item_id, reparameterised) or None.
CASES = {
    "verbatim": (QUESTION_TEMPLATE.format(**ORIGINAL_VALUES), (1, False)),
    "upper case": (QUESTION_TEMPLATE.format(**ORIGINAL_VALUES).upper(), (1, False)),
    "respaced": (
        QUESTION_TEMPLATE.format(**ORIGINAL_VALUES).lower().replace(" ", " —\n"),
        (1, False),
    ),
    "other values": (QUESTION_TEMPLATE.format(**CHANGED_VALUES), (1, True)),
    "other numbers": (
        QUESTION_TEMPLATE.format(**ORIGINAL_VALUES | {"x": "8", "y": "8"}),
        (1, True),
    ),
    "first sentence": (
        QUESTION_TEMPLATE.format(**ORIGINAL_VALUES).partition(" Later")[0],
        (1, False),
    ),
    "short item": (SHORT_QUESTION, (2, False)),
    "ideographs": (CHINESE_QUESTION, (3, False)),
    "two names become one": (
        QUESTION_TEMPLATE.format(**CHANGED_VALUES | {"b": "Tom Lee"}),
        None,
    ),
    "one number becomes two": (
        QUESTION_TEMPLATE.format(**CHANGED_VALUES).replace("twelve", "7", 1),
        None,
    ),
    "a phrase": ("walks 3 km to the old mill and Omar", None),
    "the same words": (
        " ".join(sorted(QUESTION_TEMPLATE.format(**ORIGINAL_VALUES).split())),
        None,
    ),
    "too short to tell": ("Yes or no?", None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        QUESTION_TEMPLATE.format(**ORIGINAL_VALUES),
        SHORT_QUESTION,
        CHINESE_QUESTION,
        "Yes or no?",
        None,
        "",
    ]
    return create_df(
        spark,
        [*enumerate(items, 1), (2, SHORT_QUESTION)],
        BENCHMARK_SCHEMA,
        "doc_id",
        "hash",
    )


@pytest.fixture(scope="module")
def flags(spark, benchmark):
    rng = random.Random(9)
    texts = [
        f"{generate_text(rng, 50)}. {passage} {generate_text(rng, 50)}"
        for passage, _ in CASES.values()
    ]
    corpus = documents(spark, enumerate(texts), "item_id", "contaminated", "slots")
    return dict(
        zip(CASES, sorted(flag_documents(corpus, benchmark).collect()), strict=True)
    )


@pytest.mark.parametrize("case", CASES)
def test_flags_leaks_without_false_positives(flags, case):
    row, expected_leak = flags[case], CASES[case][1]
    assert (row.contaminated, row.n_items) == (bool(expected_leak), bool(expected_leak))
    assert (row.item_id, row.reparameterised) == (expected_leak or (None, None))


@side_by_side
def test_locates_leak_at_end_of_long_document(spark, benchmark):
    text = (
        "😀 "
        + "filler words only " * 200_000
        + ". "
        + QUESTION_TEMPLATE.format(**CHANGED_VALUES)
    )
    (leak,) = find_leaks(documents(spark, [(1, text), (1, text)]), benchmark).collect()
    assert text[leak.start_char : leak.end_char] + "?" == QUESTION_TEMPLATE.format(
        **CHANGED_VALUES
    )
    assert leak.coverage == 1


@side_by_side
def test_ngrams_do_not_cross_document_boundaries(spark, benchmark):
    corpus = documents(spark, [(1, "Which gas makes"), (2, "bread dough rise?")])
    assert find_leaks(
        corpus.coalesce(1).sortWithinPartitions("doc_id"), benchmark
    ).isEmpty()


@side_by_side
def test_finds_all_injected_items_and_breaks_ties_by_lowest_id(spread_spark):
    rng = random.Random(10)
    items = [generate_text(rng, rng.randint(10, 50)) for _ in range(40)]
    injected_item_ids = {
        doc_id: max(rng.randrange(-20, 40), 0) for doc_id in range(0, 400, 2)
    }
    texts = [
        f"{generate_text(rng, 80)} {items[injected_item_ids[doc_id]] if doc_id in injected_item_ids else ''}"
        for doc_id in range(400)
    ]
    benchmark = create_df(spread_spark, enumerate(2 * items), BENCHMARK_SCHEMA)
    result = flag_documents(
        documents(spread_spark, enumerate(texts)), benchmark
    ).collect()
    assert {
        row.doc_id: row.item_id for row in result if row.contaminated
    } == injected_item_ids
    assert {row.n_items for row in result} == {0, 2}


@side_by_side
def test_boilerplate_counts_towards_matched_words(spread_spark):
    rng = random.Random(11)
    long_stem = f"{QUESTION_STEM} if nothing else is known"
    stems = [f"{QUESTION_STEM} to{letter}" for letter in "abcde"] + [long_stem] * 2
    items = [f"{stem} {generate_text(rng, 9)}" for stem in stems]
    split_item = items[2].replace(
        QUESTION_STEM, f"{QUESTION_STEM} {generate_text(rng, 30)}"
    )
    prefixes = (" ".join(items[1].split()[:num_words]) for num_words in (10, 12, 13))
    passages = [*prefixes, items[0], long_stem, split_item]
    corpus = documents(spread_spark, [*enumerate(passages), (None, items[3])])
    benchmark = create_df(
        spread_spark,
        [(i or None, item) for i, item in enumerate(items)],
        BENCHMARK_SCHEMA,
    )
    leaks = {
        row[:2]: row.matched_words for row in find_leaks(corpus, benchmark).collect()
    }
    assert leaks == {
        (2, 1): 13,
        (3, None): 20,
        (4, 5): 15,
        (4, 6): 15,
        (5, 2): 20,
        (None, 3): 20,
    }


@side_by_side
def test_boilerplate_does_not_cause_join_explosion(spark):
    # A naive join on these inputs would produce 300 million rows.
    rng = random.Random(12)
    items = [f"{QUESTION_STEM} here {generate_text(rng, 12)}" for _ in range(10_000)]
    texts = [
        items[7],
        *(f"{QUESTION_STEM} {generate_text(rng, 12)}" for _ in range(10_000)),
    ]
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        create_df(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    coverages = {row[:2]: row.coverage for row in leaks.collect()}
    assert {doc_id for doc_id, _ in coverages} == {0} and coverages[0, 7] == 1


@side_by_side
def test_edge_case_texts_and_empty_tables_are_not_flagged(spark, benchmark):
    edge_case_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")])
    for items in (benchmark, benchmark.limit(0)):
        flagged = [
            row.contaminated for row in flag_documents(edge_case_df, items).collect()
        ]
        assert flagged == [False] * (len(EDGE_CASE_TEXTS) + 1)
    assert flag_documents(documents(spark, []), benchmark).collect() == []


def test_numbers_names_and_units_become_typed_placeholders():
    text = "The second time, Ann Marie paid $2.50 for twenty-one kg"
    kinds = templates.template_tokens(templates.literal_tokens([text])).kinds
    assert "".join("w#NU"[kind] for kind in kinds) == "wwwNwU#w#U"
