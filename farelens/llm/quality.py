"""Score and filter documents by quality using weak supervision.

Each rule is a labeling function that approves, objects or abstains. Rule accuracies are learned
from their agreement on the corpus, and documents are filtered by their probability of being good.
Unlike a filter where every rule must pass, one negative vote need not drop a good document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.documents import let, lines, row_key, sanitize_text, words
from farelens.llm.label_model import ABSTAIN, APPROVE, OBJECT, fit_label_model
from farelens.sources.workspace import materialize_to_parquet

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_exclamations": "!",
    "n_marks": r"\p{Punct}",
    "n_mark_runs": r"\p{Punct}{2,}+",
    "n_lone_marks": r"\p{Punct}(?<!\S.)\p{Punct}*+(?!\S)",
}


@dataclass(frozen=True)
class Rule:
    """A threshold rule on ``measure``, a SQL expression over the signals where higher is worse.

    The rule abstains when the measure is null or between the two thresholds.
    """

    name: str
    measure: str
    objects_above: float
    approves_below: float = -math.inf

    def vote(self) -> Column:
        """Return the rule's vote for each row of signals."""
        measure = F.expr(self.measure)
        negative_vote = F.when(measure > self.objects_above, OBJECT)
        return negative_vote.when(measure < self.approves_below, APPROVE).otherwise(
            ABSTAIN
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.1, 0.03),
    Rule("punctuation", "try_divide(n_marks, word_chars)", 0.12, 0.08),
    Rule("punctuation_runs", "try_divide(n_mark_runs, n_words)", 0.2, 0.1),
    Rule("separators", "try_divide(n_lone_marks, n_words)", 0.15, 0.05),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.35, 0.15),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", 0.2),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.3, 0.2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    Rule("small_vocabulary", "try_divide(sqrt(n_words), n_distinct_words)", 0.3),
    Rule("odd_word_length", "abs(try_divide(word_chars, n_words) - 6.5)", 3.5),
)


@dataclass(frozen=True)
class Assessment:
    """Per-document signals and verdicts, and the estimated accuracy of each rule."""

    verdicts: DataFrame
    accuracies: dict[str, float]


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> Assessment:
    """Compute quality signals in one scan, estimate rule accuracies and score each document.

    The verdicts have one row per input row, including duplicates, with ``row_key``, the signals
    and:

    - ``base_failed``: the document has under 50 words, or over half are in repeated phrases;
    - ``probability``: the posterior probability that the document is good;
    - ``kept``: ``base_failed`` is false and ``probability`` is at least ``min_probability``.

    Null or empty text has no words, so all rules abstain and it fails. IDs don't affect scoring.
    """
    return _score_signals(_compute_signals(docs, row_key()), rules, min_probability)


def filter_quality_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, unchanged and including duplicates.

    Each row is materialized with its signals before the model is fitted, so no text is shuffled.
    """
    signals = _compute_signals(docs, F.struct("*").alias("doc"))
    return (
        _score_signals(signals, rules, min_probability)
        .verdicts.filter("kept")
        .select("doc.*")
    )


def _score_signals(
    signals: DataFrame, rules: Sequence[Rule], min_probability: float
) -> Assessment:
    signals = materialize_to_parquet(signals, "quality-signals")
    votes = [rule.vote() for rule in rules]
    model = fit_label_model(signals, votes)

    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    scored = signals.withColumns(
        {"base_failed": failed, "probability": model.probability(votes)}
    )
    should_keep = ~F.col("base_failed") & (F.col("probability") >= min_probability)
    accuracies = dict(
        zip((rule.name for rule in rules), model.accuracies(), strict=True)
    )
    return Assessment(scored.withColumn("kept", should_keep), accuracies)


def _compute_signals(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col`` and the counts used by the rules."""
    text = F.col("text")
    tokenized = docs.select(passthrough_col, sanitize_text().alias("text")).withColumns(
        {
            "words": words(text),
            "lines": F.filter(lines(text), lambda line: line.rlike(r"\S")),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "word_chars": F.length(F.array_join("words", "")),
        "n_repeat_words": _count_words_in_repeated_ngrams(F.col("words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    counts |= {
        name: F.regexp_count(text, F.lit(p)) for name, p in _COUNTED_PATTERNS.items()
    }
    signal_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select(tokenized.columns[0], *signal_cols)


def _count_words_in_repeated_ngrams(all_words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Sorting makes equal n-grams adjacent. Integers sort much faster than strings, so each n-gram is
    first packed into a long, with its hash in the high bits and its position in the low bits. Only
    n-grams with a duplicate hash are then sorted as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(ngram_size)]

    packed_hashes = F.transform(
        F.slice(all_words, ngram_size, F.size(all_words)),
        lambda _, start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start,
    )
    candidate_starts = F.transform(
        _find_duplicate_entries(packed_hashes, lambda entry: F.shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(2**32 - 1).cast("int"),
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("phrase"), i.alias("start")
        ),
    )
    covered_positions = F.transform(
        _find_duplicate_entries(candidate_ngrams, lambda entry: entry.phrase),
        lambda entry: F.sequence(entry.start, entry.start + (ngram_size - 1)),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Entries must sort by their key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), filter_adjacent_duplicates)
