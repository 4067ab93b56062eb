"""Distinguish random strings from ordinary identifiers with two character-level Markov models."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.documents import sanitize_text

# Characters used by common key and token encodings.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
CHARACTER = f"[{re.escape(ALPHABET)}]"

# Words that are common in identifiers but may be missing from a prose corpus.
PROGRAMMING_WORDS = (
    """abstract access account adapter add address application array async
    attribute authentication background base binary block body buffer build button byte cache
    callback cancel change check child class click client close column command commit component
    config connection container content context controller convert copy count create current data
    database debug default delete description dialog directory display document download element
    enable engine error event exception execute export factory field file filter find format frame
    function get global group handler hash header height helper http image import index input
    instance interface item java job json key layout length library link list load local lock log
    manager map max memory message method model module name network next node null number object
    offset open option output package page parse password path player plugin project property proxy
    public query queue read record remove render request resource response result row save search
    security server service session set size source start state stream string style switch system
    table task test text thread time token type update url user util valid value version view
    widget width window with work write xml zone""".split()
)

_WORDS_PER_IDENTIFIER = 4
_IDENTIFIERS_PER_DOCUMENT = 8
_SMOOTHING = 0.5
_CODES = np.zeros(128, np.intp)
_CODES[list(ALPHABET.encode())] = range(len(ALPHABET))


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random vs. ordinary) for each character transition."""

    ratios: np.ndarray

    def bits(self, candidate: str) -> float:
        """Return the log-likelihood ratio of a string over ``ALPHABET``; above 0 favours random."""
        codes = _CODES[np.frombuffer(candidate.encode(), np.uint8)]
        return float(self.ratios[codes[:-1], codes[1:]].sum())


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on rows with a ``sample`` string and an ``is_random`` label.

    The input can be any size: Spark aggregates the transitions, and the alphabet limits the result
    to under 9,000 rows. Characters outside the alphabet and rows with nulls are ignored. If there
    are no samples, every ratio is zero.
    """
    bigrams = F.regexp_extract_all("sample", F.lit(f"(?=({CHARACTER}{{2}}))"), 1)
    label = F.col("is_random").cast("int").alias("label")
    transitions = samples.select(label, F.explode(bigrams).alias("pair")).dropna()

    counts = np.full((2, len(ALPHABET), len(ALPHABET)), _SMOOTHING)
    for is_random, (prev, curr), n in (
        transitions.groupBy("label", "pair").count().collect()
    ):
        counts[is_random, ALPHABET.index(prev), ALPHABET.index(curr)] += n
    ordinary_log_probs, random_log_probs = np.log2(
        counts / counts.sum(axis=2, keepdims=True)
    )
    ratios = random_log_probs - ordinary_log_probs
    # Repeated characters are common in dividers and placeholders, so they must not raise the score.
    np.fill_diagonal(ratios, np.minimum(ratios.diagonal(), 0))
    return RandomnessModel(ratios)


def generate_labelled_samples(
    docs: DataFrame, sample_size: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus.

    Random samples are hash digests in common encodings. Ordinary samples are identifiers in common
    naming styles, built from programming words and from about ``sample_size`` documents sampled by
    hash, so that long words in the corpus's own languages are classified as ordinary.
    """
    sample_ids = docs.sparkSession.range(sample_size, numPartitions=4)
    hashes = [
        F.xxhash64(F.lit(seed), "id", F.lit(n)) for n in range(_WORDS_PER_IDENTIFIER)
    ]
    vocabulary = F.split(F.lit(" ".join(PROGRAMMING_WORDS)), " ")
    sampled_words = [
        vocabulary[F.pmod(h, len(PROGRAMMING_WORDS)).cast("int")] for h in hashes
    ]
    phrases = sample_ids.select(F.concat_ws(" ", *sampled_words).alias("phrase"))
    phrases = phrases.union(_sample_phrases(docs, sample_size, seed))

    ordinary_samples = phrases.select(
        F.explode(_identifier_styles(F.col("phrase"))), F.lit(False)
    )
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 384)
    random_samples = sample_ids.select(F.explode(_encodings(digest)), F.lit(True))
    return ordinary_samples.union(random_samples).toDF("sample", "is_random")


def _sample_phrases(docs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), max(1, docs.count()))
    letter_runs = F.regexp_extract_all(
        F.lower(sanitize_text()), F.lit("[a-z]{2,30}"), 0
    )
    sampled_docs = docs.filter(hash_bucket < sample_size).select(
        letter_runs.alias("words")
    )
    step = F.greatest(
        F.lit(1), F.expr(f"size(words) DIV {_IDENTIFIERS_PER_DOCUMENT}").cast("int")
    )
    phrases = [
        F.array_join(F.slice("words", 1 + n * step, _WORDS_PER_IDENTIFIER), " ")
        for n in range(_IDENTIFIERS_PER_DOCUMENT)
    ]
    return sampled_docs.select(F.explode(F.array(*phrases)).alias("phrase"))


def _identifier_styles(phrase: Column) -> Column:
    number = F.pmod(F.xxhash64(phrase), 2100).cast("string")
    joined = [F.translate(phrase, " ", separator) for separator in ("", "_", "-", "/")]
    camel = F.translate(F.initcap(phrase), " ", "")
    numbered = [
        F.concat(camel, F.right(number, F.lit(2))),
        F.concat_ws("_", joined[1], number),
    ]
    dated = F.concat_ws(
        "/", number, F.right(number, F.lit(2)), F.concat_ws("-", joined[2], number)
    )
    title_case = F.translate(F.initcap(phrase), " ", "_")
    return F.array(
        *joined, *map(F.upper, joined[:2]), camel, title_case, *numbered, dated
    )


def _encodings(hex_digest: Column) -> Column:
    base64 = F.base64(F.unhex(hex_digest))
    base62 = F.translate(base64, "+/", "")
    short_hex = F.left(hex_digest, F.lit(32))
    single_case = [
        case(text) for text in (short_hex, base62) for case in (F.lower, F.upper)
    ]
    return F.array(base64, F.translate(base64, "+/", "-_"), base62, *single_case)
