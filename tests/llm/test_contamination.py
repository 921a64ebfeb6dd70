"""Tests for benchmark decontamination. The benchmark items are synthetic."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from motorlake.llm import contamination, queries
from motorlake.llm.contamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    SCHEMAS,
    collect_multiset,
    documents,
    generate_edge_case_texts,
    read_rows,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)

# A tiny vocabulary makes windows overlap and repeat. The automaton maps the last two words to the same symbol.
WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"kh"]), max_size=20)


def test_benchmark_overlap_matches_brute_force(spark, tables):
    rows = read_rows(tables, "documents", "doc_id", "text")
    items = read_rows(tables, "benchmark", "item_id", "text")
    expected = brute_force.find_benchmark_overlap(rows, items)
    assert collect_multiset(queries.benchmark_overlap(spark, tables)) == Counter(
        expected
    )
    assert {contaminated for *_, contaminated in expected} == {True, False}


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(WORD_LISTS, max_size=4), WORD_LISTS, st.slices(20), st.integers(1, 13))
def test_matcher_finds_all_windows_without_false_positives(
    items, filler_words, quote_slice, window_size
):
    words = [
        *filler_words[:3],
        *(word for item in items[:2] for word in item[quote_slice]),
        *filler_words[3:],
    ]
    windows = [
        (item_id, item[start : start + window_size])
        for item_id, item in enumerate(items)
        for start in range(max(len(item) - window_size, 0) + 1)
    ]
    expected_matches = [
        (item_id, (start, start + len(window)))
        for item_id, window in windows
        for start in range(len(words))
        if window and words[start : start + len(window)] == window
    ]
    matcher = contamination._Matcher(
        [(item_id, b" ".join(item).decode()) for item_id, item in enumerate(items)],
        window_size,
    )
    ranges, item_ids = matcher.find(words)
    assert (set(ranges), item_ids) == (
        {span for _, span in expected_matches},
        {item_id for item_id, _ in expected_matches},
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = create_df(
        spark,
        "item_id string, question string, answer string",
        [
            ("q1", "What is the café's name?", "Blue Moon"),
            ("q2", "Unused question", None),
            (None, "the end", ""),
        ],
    )
    text = "😀 WHAT  is—no: what IS\nthe café-s name... blue_moon, not blue moons; The End."
    [result] = collect_dicts(
        find_contamination(
            documents(spark, [(1, text)]), benchmark_df, fields=["question", "answer"]
        )
    )
    matched_texts = [text[span["start"] : span["end"]] for span in result["spans"]]
    assert matched_texts == ["what IS\nthe café-s name... blue_moon", "The End"]
    assert (result["n_hit"], result["item_ids"]) == (10, ["q1"])


def test_drops_documents_at_five_percent_overlap_and_preserves_other_rows(spark):
    docs = documents(
        spark,
        [
            (1, "secret" + " x" * 19),
            (2, "secret" + " x" * 20),
            (3, None),
            (None, "x"),
            (None, "x"),
        ],
    )
    clean_df = drop_contaminated(
        docs, create_df(spark, SCHEMAS["benchmark"], [(1, "Secret")])
    )
    assert_same_rows(clean_df, docs.filter("NOT doc_id <=> 1"))
    assert get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        drop_contaminated(docs, create_df(spark, SCHEMAS["benchmark"], [])), docs
    )


def test_splitting_benchmark_across_automata_gives_same_results(spark, odd_tables):
    docs = documents(spark, generate_edge_case_texts())
    benchmark_df = queries.read_table(spark, odd_tables, "benchmark")
    unsplit_df = find_contamination(docs, benchmark_df)
    split_df = find_contamination(docs, benchmark_df, automaton_text_bytes=150)
    assert collect_sorted_tuples(
        split_df.selectExpr("to_json(struct(*)) AS found")
    ) == collect_sorted_tuples(unsplit_df.selectExpr("to_json(struct(*))"))
