"""Detect PII in text and normalize mentions so that they can be matched to the same entity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.llm.documents import let

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Chloé Claudia Elena Elizabeth Emily
        Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret
        Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie
        Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego
        François George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel
        Matthew Michael Miguel Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert Stefan
        Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
HONORIFICS = (
    "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()
)
STREET_TYPES = r"Street Avenue Road Lane Boulevard St\. Ave Rd Blvd".split()

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NUMBER_START = r"(?<![A-Za-z\d])(?<!\d\.)"
_NUMBER_END = r"(?![A-Za-z\d]|\.\d)"

_NAME_WORD = r"(?:O')?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+){0,3}"
_PERSON = (
    rf"(?=\p{{Lu}}){_START}"
    rf"(?:(?:{'|'.join(HONORIFICS)})\.? |(?=(?:{'|'.join(_ALL_GIVEN_NAMES)}) \p{{Lu}}))"
    rf"({_NAME_WORD}(?: (?:\p{{Lu}}\. )?{_NAME_WORD}){{0,2}}){_END}"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_HEXTETS = rf"{_HEXTET}(?::{_HEXTET}){{0,5}}"
_NUMBERS = {
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    # Match only public addresses (2000::/3) to avoid matching times and scoped names in code.
    "ipv6": r"(?=[23]\p{XDigit}{3}:\p{XDigit})"
    rf"(?:{_HEXTET}(?::{_HEXTET}){{7}}|{_HEXTETS}::{_HEXTETS})",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:\)?[ .-]?\(?\d){7,14}"
    # Match a local number unless both parts end in zero, which suggests a numeric range.
    r"|(?!\d\d0-\d{3}0)[2-9]\d\d-\d{4}",
}
_EMAIL = (
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,16}\p{L}{2,}"
)
_CREDENTIAL = (
    r"(?<![\w+/-])(?=[\w+/-]{12})(?=[\w+/-]*\d)"
    r"""(?<=(?i:password|passwd|secret|token|api_?key)["']? {0,3}[:=] {0,3}["']?)[\w+/-]++"""
)
# A house number (excluding recent years) and a street name. The street type is not captured.
_HOUSE = rf"(?!(?:19|20)\d\d )[1-9]\d{{0,4}}[A-Z]?(?: {_NAME_WORD}){{1,3}}"
_STREET = rf"{_HOUSE}(?= (?:{'|'.join(STREET_TYPES)}){_END})"
_STRUCTURED = (
    rf"{_EMAIL}|{_CREDENTIAL}"
    rf"|(?=[\d+(A-Z]){_NUMBER_START}(?:{'|'.join(_NUMBERS.values())}|{_STREET}){_NUMBER_END}"
)
_COUNTRY_CODE = r"^\+(?:1|\d{1,3}(?=\D)|\d\d)"

# PII kinds whose mentions may use spaces, dots, dashes or brackets as separators.
GROUPED_KINDS = ("iban", "card", "ssn", "phone")


def extract_name_words(text: Column) -> Column:
    """Return the distinct words of names that start with a known given name or follow a title."""
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 1), " ")
    return F.array_distinct(F.regexp_extract_all(full_names, F.lit(r"\p{L}{2,}"), 0))


def build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches structured PII and the words in ``names``.

    Once a name is detected in a text, each of its words also counts as a mention on its own.
    """
    name_pattern = F.concat(
        F.lit(f"|{_START}(?:"), F.array_join(names, "|"), F.lit(f"){_END}")
    )
    return F.concat_ws("", F.lit(_STRUCTURED), F.when(F.size(names) > 0, name_pattern))


def mentions(text: Column, names: Column) -> Column:
    """Return all PII mentions in order. Every non-name mention contains a digit or an ``@``."""
    may_contain_pii = (F.size(names) > 0) | text.rlike(r"[\d@]")
    matches = F.regexp_extract_all(text, build_mention_pattern(names), 0)
    return F.when(may_contain_pii, matches).otherwise(F.array())


def normalize_mention(mention: Column) -> Column:
    """Return a mention's ``kind`` and ``value``, with case and separators normalized."""
    kind_expr = F.when(mention.contains("@"), "email")
    for kind, pattern in (_NUMBERS | {"street": _HOUSE}).items():
        kind_expr = kind_expr.when(mention.rlike(f"^(?:{pattern})$"), kind)
    kind_expr = kind_expr.when(mention.rlike(r"\d"), "credential")
    kind_expr = kind_expr.when(mention.isin(_ALL_GIVEN_NAMES), "given_name").otherwise(
        "family_name"
    )

    def build_entity(kind: Column) -> Column:
        stripped = F.regexp_replace(mention, rf"{_COUNTRY_CODE}|\W", "")
        value = (
            F.when(kind.isin(*GROUPED_KINDS), stripped)
            .when(kind == "ipv6", _expand_ipv6(mention))
            .otherwise(mention)
        )
        return F.struct(kind.alias("kind"), F.lower(value).alias("value"))

    return let(kind_expr, build_entity)


def _expand_ipv6(address: Column) -> Column:
    """Expand ``::`` in an IPv6 address and strip leading zeros from each group."""
    zero_groups = F.repeat(F.lit(":0"), 9 - F.size(F.split(address, ":")))
    expanded = F.replace(address, F.lit("::"), F.concat(zero_groups, F.lit(":")))
    return F.regexp_replace(expanded, r"\b0+(?=\w)", "")
