"""Tests for quality signals, the label model and quality verdicts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.llm import queries
from farelens.llm.label_model import fit_label_model
from farelens.llm.quality import RULES, assess_quality, filter_quality_documents
from farelens.llm.queries_sql import QUALITY_SIGNALS
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    get_physical_plan,
    collect_rows,
)


def reference_signals(text):
    text_bytes = (text or "").encode()
    words = [word.decode() for word in text_bytes.split()]
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text_bytes.count, b"#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def verdicts(spark, data_dir):
    return queries.quality_verdicts(spark, data_dir).toArrow()


def test_signals_match_reference_sql(verdicts, data_dir):
    signals = verdicts.drop_columns(["kept", "probability"])
    assert_matches_sql(signals, QUALITY_SIGNALS, data_dir)


def test_verdicts_agree_with_held_out_labels(verdicts, data_dir):
    rows_by_id = {row["doc_id"]: row for row in verdicts.to_pylist()}
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
    labels = read_sample_rows(data_dir, "labels", "doc_id", "quality")
    outcomes = [
        (rows_by_id[doc_id]["kept"], is_good)
        for doc_id, is_good in labels
        if not rows_by_id[doc_id]["base_failed"]
    ]
    assert np.mean([is_kept for is_kept, is_good in outcomes if is_good]) > 0.98
    assert np.mean([is_kept for is_kept, is_good in outcomes if not is_good]) < 0.1


def test_edge_case_signals_match_reference(spark):
    texts = [
        "a a a a",
        "a b c a b c",
        "a b a b",
        "ab c d a bc d",
        "x\n\n \nx\nx \n \nx",
        "<a>|b",
    ]
    rows = [
        *make_edge_case_rows(150_000),
        *enumerate(texts),
        (9, generate_text(20_000, 1) * 2),
    ]
    verdicts_df = assess_quality(add_colliding_columns(documents(spark, rows))).verdicts
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    assert_rows(verdicts_df.select("row_key.doc_id", *signal_columns), expected)


def test_filter_keeps_clean_rows_including_duplicates(spark):
    filtered_df = filter_quality_documents(
        add_colliding_columns(documents(spark, make_edge_case_rows()))
    )
    expected = [
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    ]
    assert_rows(check_and_drop_colliding_columns(filtered_df), expected)


def test_filter_does_not_shuffle_text(spark):
    filtered_df = filter_quality_documents(
        documents(spark, [(1, generate_text(99, 1)), (2, "short")])
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_rows(filtered_df, [(1, generate_text(99, 1))])


def test_tolerates_one_negative_vote_but_not_several(spark):
    # Synthetic low-quality text: all caps, and symbols after every word.
    low_quality_texts = [
        generate_text(99, seed).upper().replace(" ", "!! ") for seed in range(10)
    ]
    low_quality_texts += [
        generate_text(99, seed).replace(" ", "$$$ ") for seed in range(10)
    ]
    repeated_passage = generate_text(20, 1) + "\n"
    repetitive_text = repeated_passage + generate_text(60, 2) + "\n" + repeated_passage
    rows = enumerate(
        [
            repetitive_text,
            *low_quality_texts,
            *(generate_text(99, seed) for seed in range(100, 200)),
        ]
    )
    assessment = assess_quality(documents(spark, rows))

    n_negative_votes = sum((rule.vote() < 0).cast("int") for rule in RULES)
    actual = sorted(
        collect_rows(
            assessment.verdicts.select("row_key.doc_id", n_negative_votes, "kept")
        )
    )
    assert actual[0] == (0, 1, True)
    assert [is_kept for _, _, is_kept in actual[1:]] == [False] * 20 + [True] * 100
    assert (
        assessment.accuracies["punctuation"] > assessment.accuracies["repeated_phrases"]
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 6)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    votes_df = frame(spark, ", ".join(f"v{n} int" for n in range(6)), votes.tolist())
    columns = list(map(F.col, votes_df.columns))

    model = fit_label_model(votes_df, columns)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies.tolist(), abs=0.02)
    for *pattern, probability in votes_df.select("*", model.probability(columns)).take(
        20
    ):
        assert [probability] == pytest.approx(
            [*model.probabilities([tuple(pattern)]).values()]
        )
