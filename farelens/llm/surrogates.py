"""Generate keyed, format-preserving surrogates for PII."""

from __future__ import annotations

import hmac
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.documents import let
from farelens.llm.pii_detection import GIVEN_NAMES, GROUPED_KINDS
from farelens.operators.lookup import Lookup
from farelens.operators.reshape import union_by_name
from farelens.sources.workspace import materialize_to_parquet

# Replacement alphabet for each character class. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדזחטלסעקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周明华文平安",
    r"\p{L}": "bcdfghklmnprstvz",
}
# Family name suffixes that indicate gender.
_GENDERED_ENDINGS = (
    "ова ева ина ская ов ев ин ский ος ης ας ου ová ska ski dóttir".split()
)

ATTEMPTS_PER_LENGTH = 4
MAX_ATTEMPTS = 64


def add_surrogates(mentions: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    """Add a ``surrogate`` column that is unique per entity (``kind`` and ``value``).

    ``entities`` holds the distinct entities. Given names are permuted within their script and
    gender. Other surrogates are derived from the key and the value, and regenerated on collision
    with a real value or another surrogate. If collisions persist, as with short names, retries
    produce longer surrogates. Raises ``RuntimeError`` rather than merging entities if a format's
    value space is exhausted.

    First attempts rarely collide, so each row computes its own. Only retries are looked up.
    """
    is_given_name = F.col("kind") == "given_name"
    initial = F.when(is_given_name, _permute_given_name(key)).otherwise(
        _generate_surrogate(key, 0)
    )
    overrides = Lookup(
        _resolve_collisions(entities.filter(~is_given_name), key), ["kind", "value"]
    )
    return overrides.attach(mentions).withColumn(
        "surrogate", F.coalesce("surrogate", initial)
    )


def format_like_mention(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Format a surrogate with the case, separators and country code of the original mention."""

    def replace_char(char: Column, i: Column) -> Column:
        position = F.length(value) - F.regexp_count(
            F.substr(mention, i + 2), F.lit(r"\w")
        )
        should_replace = char.rlike(r"\w") & (position >= 1)
        return F.when(should_replace, F.substring(surrogate, position, 1)).otherwise(
            char
        )

    with_separators = F.concat_ws(
        "",
        F.transform(F.split(mention, ""), replace_char),
        F.substr(surrogate, F.length(value) + 1),
    )
    formatted = (
        F.when(kind.isin(*GROUPED_KINDS), with_separators)
        .when(kind == "ipv6", _format_ipv6_like_mention(mention, surrogate))
        .otherwise(surrogate)
    )
    cased_chars = F.zip_with(
        F.split(mention, ""),
        F.split(formatted, ""),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return F.array_join(cased_chars, "")


def _format_ipv6_like_mention(mention: Column, address: Column) -> Column:
    """Format an IPv6 address with the mention's case, leading zeros and ``::`` compression."""
    old_groups = F.split(mention, ":")
    groups = F.split(
        F.when(mention == F.lower(mention), address).otherwise(F.upper(address)), ":"
    )

    def format_group(old: Column, i: Column) -> Column:
        offset = F.when(
            i >= F.array_position(old_groups, ""), F.size(groups) - F.size(old_groups)
        )
        return F.lpad(groups[i + offset.otherwise(0)], F.length(old), "0")

    return F.array_join(F.transform(old_groups, format_group), ":")


def _resolve_collisions(entities: DataFrame, key: str) -> DataFrame:
    """Return the entities whose first surrogate collides, each with a unique replacement."""
    real_values = entities.select("kind", F.col("value").alias("surrogate"))
    pending, assigned = entities, []
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.select(
            "kind", "value", _generate_surrogate(key, attempt).alias("surrogate")
        )
        reserved = union_by_name([real_values, *assigned]).select("kind", "surrogate")
        results = materialize_to_parquet(
            _assign_available_surrogates(
                materialize_to_parquet(candidates, "draws"), reserved
            ),
            "claims",
        )
        assigned.append(results.filter("granted").drop("granted"))
        pending = results.filter("NOT granted").drop("granted")
        if pending.isEmpty():
            return union_by_name([pending, *assigned[1:]])
    raise RuntimeError(
        f"No free surrogate is left for entities of kind {pending.first().kind}."
    )


def _assign_available_surrogates(
    candidates: DataFrame, reserved: DataFrame
) -> DataFrame:
    """Assign each unreserved surrogate to the smallest value that generated it."""
    join_keys = ["kind", "surrogate"]
    conflicts = reserved.join(candidates, join_keys, "left_semi")
    rank = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(F.asc_nulls_first("value"))
    )
    combined = candidates.unionByName(conflicts, allowMissingColumns=True)
    return combined.withColumn("granted", rank == 1).filter("value IS NOT NULL")


def _permute_given_name(key: str) -> Column:
    """Map each given name to the next in a keyed cyclic permutation of its script and gender."""
    originals, replacements = [], []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        originals += cycle
        replacements += cycle[1:] + cycle[:1]
    return F.map_from_arrays(F.lit(originals), F.lit(replacements))[F.col("value")]


def _generate_surrogate(key: str, attempt: int) -> Column:
    kind, value = F.col("kind"), F.col("value")
    pad_count = attempt // ATTEMPTS_PER_LENGTH
    suffix = (
        F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0))
        .when(kind == "family_name", _gendered_ending(value))
        .otherwise("")
    )
    pad = F.when(kind.isin("card", "iban"), "").when(kind.isin("ssn", "phone"), "0")
    stem = F.concat(
        F.left(value, F.length(value) - F.length(suffix)),
        F.repeat(pad.otherwise("at"), pad_count),
    )

    def apply_format(scrambled: Column) -> Column:
        return (
            F.when(
                kind == "card",
                _build_card_number(
                    F.left(value, F.lit(1)), F.substr(scrambled, F.lit(3))
                ),
            )
            .when(
                kind == "iban",
                _build_iban(F.left(value, F.lit(2)), F.substr(scrambled, F.lit(5))),
            )
            .when(kind == "street", F.regexp_replace(scrambled, "^0", "1"))
            .otherwise(F.concat(scrambled, suffix))
        )

    def generate_from_seed(seed: Column) -> Column:
        return (
            F.when(
                kind == "ip",
                _generate_ipv4_address(value, seed, keep_widths=pad_count == 0),
            )
            .when(kind == "ipv6", _generate_ipv6_address(value, seed))
            .otherwise(let(_scramble(stem, seed), apply_format))
        )

    seed = F.sha2(F.concat_ws("\n", F.lit(key), kind, F.lit(str(attempt)), value), 256)
    return let(seed, generate_from_seed)


def _gendered_ending(name: Column) -> Column:
    return F.regexp_extract(name, f"(?<=..)(?:{'|'.join(_GENDERED_ENDINGS)})$", 0)


def _seeded_random_int(limit: Column, seed: Column, position: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), limit).cast("int")


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each digit, vowel or consonant with a pseudorandom one of its character class."""

    def replace_char(char: Column, i: Column) -> Column:
        alphabets = [
            F.when(char.rlike(p), letters) for p, letters in _ALPHABETS.items()
        ]
        return let(
            F.coalesce(*alphabets, char),
            lambda letters: F.substring(
                letters, _seeded_random_int(F.length(letters), seed, i) + 1, 1
            ),
        )

    return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _generate_ipv4_address(address: Column, seed: Column, keep_widths: bool) -> Column:
    range_starts, range_sizes = (
        ([1, 10, 100], [9, 90, 155]) if keep_widths else ([0] * 3, [256] * 3)
    )

    def generate_octet(old: Column, i: Column) -> Column:
        width = F.length(old) - 1
        return (
            F.lit(range_starts)[width]
            + _seeded_random_int(F.lit(range_sizes)[width], seed, i)
        ).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_ipv6_address(address: Column, seed: Column) -> Column:
    """Generate a public IPv6 address, preserving widths and zero groups to fit any notation."""

    def generate_group(old: Column, i: Column) -> Column:
        range_start = F.lit([0x1, 0x10, 0x100, 0x1000])[F.length(old) - 1]
        number = (
            F.when(i == 0, 0x2000 + _seeded_random_int(F.lit(0x2000), seed, i))
            .when(old == "0", 0)
            .otherwise(range_start + _seeded_random_int(15 * range_start, seed, i))
        )
        return F.lower(F.hex(number))

    return F.array_join(F.transform(F.split(address, ":"), generate_group), ":")


def _build_card_number(network: Column, account: Column) -> Column:
    """Concatenate the network prefix and account number, and append the Luhn check digit."""
    number = F.concat(network, account)
    doubled = F.lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    terms = F.transform(
        F.split(F.reverse(number), "").cast("array<int>"),
        lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    check_digit = F.pmod(
        -F.aggregate(terms, F.lit(0), lambda acc, term: acc + term), 10
    )
    return F.concat(number, check_digit.cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with two check digits that make its numeric value 1 modulo 97."""
    chars = F.split(F.concat(account, country, F.lit("00")), "")
    remainder = F.aggregate(
        F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int")),
        F.lit(0),
        lambda acc, number: (acc * F.when(number > 9, 100).otherwise(10) + number) % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
