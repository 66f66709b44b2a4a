import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellweave.llm.decontamination import BLOCK_BYTES, decontaminate
from cellweave.llm.phrases import Phrases
from cellweave.llm.words import ALPHANUMERIC, split_words
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    create_documents_df,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"

text_lists_strategy = st.lists(
    st.lists(st.sampled_from("ab"), max_size=14).map(" ".join), max_size=4
)


def get_search_phrases(items, texts, window):
    """Return (item index, phrase) for each candidate phrase searched for in a shard of these texts."""
    phrases = Phrases(pa.array(range(len(items))), pa.array(items, pa.string()), window)
    candidates = phrases.sought_in(
        split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    )
    words = [word.decode() for word in candidates.words.to_pylist()]
    spans = zip(candidates.items, candidates.starts, candidates.lengths)
    return sorted(
        (item, " ".join(words[start : start + length])) for item, start, length in spans
    )


@settings(deadline=None, max_examples=200, database=None)
@given(items=text_lists_strategy, texts=text_lists_strategy, window=st.integers(1, 8))
def test_candidates_include_every_matching_phrase(items, texts, window):
    phrases = {
        (item_idx, " ".join(words[start : start + window]))
        for item_idx, words in enumerate(map(str.split, items))
        for start in range(max(len(words) - window + 1, bool(words)))
    }
    matching_phrases = {
        phrase for phrase in phrases for text in texts if phrase[1] in text
    }
    assert matching_phrases <= set(get_search_phrases(items, texts, window)) <= phrases


def test_unrelated_items_add_no_candidate_phrases():
    question = random_text(0, 25)
    unrelated_items = [random_text(seed, 40) for seed in range(2, 2000)]
    texts = [f"{random_text(1, 20_000)} {question}"]
    baseline = get_search_phrases([question], texts, 10)
    assert (
        len(baseline) == 16
        and get_search_phrases([question, *unrelated_items], texts, 10) == baseline
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 200])
def test_contamination_matches_brute_force(spark, block_bytes):
    question = random_text(0, 25)
    items = [
        (2, question),
        (10, random_text(0, 11)),
        (3, "One!"),
        (3, "ha " * 10),
        (None, "no id"),
    ]
    items += [(2, question), (4, None), (5, "?!")]
    rows = [
        (1, f"{random_text(1, 50_000)} {question.replace(' ', ', ')} end"),
        (2, random_text(0, 9)),
        (3, " ".join(question.split()[9:])),
        (4, f"{random_text(0, 10)} one {random_text(0, 10)} two ONE"),
        (5, "ha " * 5000),
        *EDGE_CASE_ROWS,
    ]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA).coalesce(1)
    result_df = decontaminate(
        create_documents_df(spark, rows), benchmark_df, block_bytes=block_bytes
    )
    assert_rows_equal(result_df.drop("text"), plain.contamination(rows, items))


def test_removes_contaminated_spans_without_shuffle(spark):
    rows = [
        (1, "Été: red, green-BLUE! Then red."),
        (2, "red green"),
        (3, "green blue x"),
    ]
    rows.append((4, None))
    benchmark_df = spark.sql("SELECT 1 AS item_id, 'red green blue' AS text")
    result_df = decontaminate(
        create_documents_df(spark, rows), benchmark_df, window=2
    ).select("doc_id", "text")
    assert_rows_equal(result_df, [(1, "Été: ! Then red."), (2, ""), (3, " x"), (4, "")])
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    benchmark_df = spark.sql("SELECT 1 AS item_id, 'one' AS text")
    assert_rows_equal(decontaminate(create_documents_df(spark, []), benchmark_df), [])
    assert_rows_equal(
        decontaminate(create_documents_df(spark, [(1, None)]), benchmark_df),
        [(1, "", 0, 0, [], [])],
    )
    result_df = decontaminate(
        create_documents_df(spark, EDGE_CASE_ROWS), benchmark_df.limit(0)
    )
    assert_rows_equal(result_df.drop("text"), plain.contamination(EDGE_CASE_ROWS, []))
