"""Tests for PII pseudonymization. All names, numbers and passwords are fictitious."""

import ipaddress
import re

import pytest

from farelens.llm import queries, surrogates
from farelens.llm.pii import KEY_SETTING, replace_personal_data
from farelens.llm.pii_detection import GIVEN_NAMES
from farelens.session import session_setting
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)
from tests.support import assert_rows, frame, collect_rows

TEXTS = {
    "email": "Jo.Doe7@mail.example.org|jo.doe7@mail.example.org|jodoe7@mail.example.org",
    "phone": "+1 (415) 555-0134|415.555.0134|+14155550134|+49 30 1234567|555-0199",
    "card": "4111 1111 1111 1111|4111111111111111|3782-822463-10005",
    "iban": "DE89 3704 0044 0532 0130 00|DE89370400440532013000|GB82WEST12345698765432",
    "ip": "192.0.2.14|192.0.2.15",
    "ipv6": "2001:db8::a:1|2001:0DB8:0000:0:0:0:000A:0001|2001:db8:0::0a:1|2001:db8:a::1|2001:0::0",
    "overlong": "2001:1:2:3:4:5::6:7:8:9",
    "street": "48B Fennimore Street|48B Fennimore St.|7 Upper Quenby Road",
    "ssn": "078-05-1120",
    "credential": "Password: 'Xk29-mmQ7_zz81'",
    "latin": "Mary Quenneville|John F. Quenneville|Dr. McAdoo-Fenn|Quenneville|Mary",
    "elsewhere": "Mrs. Quenneville|jo.doe7@mail.example.org",
    "cyrillic": "Ольга Петрова|Иван Сидоров|иван@пример.рф",
    "greek": "Ελένη Παπαδάκου",
    "clean": "1.2.3.4.5 of May 2019-03-10, 3.1415926535897932, 800-1200, 300.1.1.1; Mary had Fenn.",
    "harmless": "At 12:30:45, face::add(a[2000::2]) ran; in 2008 Wall Street had 3 Red Roadsters.",
}


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def digits(text):
    return re.sub(r"\D", "", text)


def pseudonymize_texts(spark, texts, key="made-up key"):
    result_df = replace_personal_data(documents(spark, enumerate(texts)), key)
    return [text for _, text in sorted(collect_rows(result_df))]


@pytest.fixture(scope="module")
def new(spark):
    pseudonymized = pseudonymize_texts(spark, TEXTS.values())
    return {
        name: text.split("|") for name, text in zip(TEXTS, pseudonymized, strict=True)
    }


@pytest.mark.parametrize(
    "kind", "email phone card iban ip street ssn credential".split()
)
def test_surrogate_preserves_format_and_changes_value(new, kind):
    for original, surrogate in zip(TEXTS[kind].split("|"), new[kind], strict=True):
        assert surrogate != original and shape(surrogate) == shape(original)


def test_surrogates_are_consistent_across_formats_and_documents(new):
    assert new["email"][0].lower() == new["email"][1] == new["elsewhere"][1]
    assert len({digits(phone)[-10:] for phone in new["phone"][:3]}) == 1
    assert new["phone"][0].startswith("+1 (") and new["phone"][3].startswith("+49 ")
    for kind in ("card", "iban"):
        assert new[kind][0].replace(" ", "") == new[kind][1]
    mary, john, _, family_name, given_name = new["latin"]
    assert mary == f"{given_name} {family_name}" and john.endswith(f" F. {family_name}")
    assert new["elsewhere"][0] == f"Mrs. {family_name}"


def test_surrogates_are_valid_for_their_type(new):
    for card in map(digits, new["card"]):
        luhn_terms = [
            int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(card))
        ]
        assert (
            card[0] in "34"
            and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        )
    for iban in new["iban"][1:]:
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert len(set(map(ipaddress.IPv4Address, new["ip"]))) == 2
    assert new["email"][0].endswith(".org") and new["credential"][0].startswith(
        "Password: '"
    )


def test_equivalent_ipv6_addresses_share_surrogate_and_preserve_notation(new):
    originals, replacements = (
        [*map(ipaddress.IPv6Address, s)]
        for s in (TEXTS["ipv6"].split("|"), new["ipv6"])
    )
    assert (
        replacements[0] == replacements[1] == replacements[2]
        and len({*replacements, *originals}) == 6
    )
    assert all(address in ipaddress.IPv6Network("2000::/3") for address in replacements)
    assert new["ipv6"][1] == new["ipv6"][1].upper()
    for kind in ("ipv6", "overlong"):
        assert re.sub(r"\w", "x", "|".join(new[kind])) == re.sub(
            r"\w", "x", TEXTS[kind]
        )


def test_street_surrogates_preserve_suffix_and_match_when_abbreviated(new):
    full, abbreviated, other = new["street"]
    assert full.removesuffix(" Street") == abbreviated.removesuffix(" St.")
    assert re.fullmatch(r"[1-9] \w+ \w+ Road", other) and "Quenby" not in other


def test_name_surrogates_preserve_gender_and_script(new):
    full_names = [*new["latin"][:2], *new["cyrillic"][:2], *new["greek"]]
    for full_name, given_names in zip(full_names, GIVEN_NAMES.values(), strict=False):
        assert full_name.split()[0] in given_names
    assert shape(new["latin"][2]) == "Aa. AaAaaa-Aaaa"
    cyrillic_pattern = (
        r"\w+ [А-Я][а-я]{3}ова\|\w+ [А-Я][а-я]{4}ов\|[а-я]{4}@[а-я]{6}\.рф"
    )
    assert re.fullmatch(cyrillic_pattern, "|".join(new["cyrillic"]))
    assert re.fullmatch(r"\w+ [Α-Ω][α-ω]{6}ου", new["greek"][0])
    for kind in ("latin", "cyrillic", "greek"):
        originals, replacements = (
            re.findall(r"\w{4,}", text) for text in (TEXTS[kind], "|".join(new[kind]))
        )
        assert all(a != b for a, b in zip(originals, replacements, strict=True))


def test_pii_lookalikes_are_unchanged(new):
    assert new["clean"] == [TEXTS["clean"]]
    assert new["harmless"] == [TEXTS["harmless"]]


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_spaces(
    spark, as_if_large
):
    originals = [
        f"{a}.{b}.{c}.{d}"
        for a in "123"
        for b in range(9)
        for c in range(9)
        for d in range(9)
    ]
    originals += [
        f"Mr. {consonant}{vowel}"
        for consonant in "BCDFGHKLMNPRSTVZ"
        for vowel in "aeiou"
    ]
    replacements = pseudonymize_texts(spark, originals + originals[:1] * 1000)
    assert len(set(replacements)) == len(originals) and not set(replacements) & set(
        originals
    )


def test_exhausted_value_space_raises_instead_of_merging_entities(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "MAX_ATTEMPTS", 2)
    entities_df = frame(
        spark, "kind string, value string", [("ssn", str(n)) for n in range(10)]
    )
    with pytest.raises(RuntimeError, match="ssn"):
        surrogates.add_surrogates(entities_df, entities_df, "made-up key")


def test_key_determines_surrogates(spark, new):
    with session_setting(spark, KEY_SETTING, "made-up key"):
        assert pseudonymize_texts(spark, [TEXTS["ssn"]], key=None) == new["ssn"]
        assert pseudonymize_texts(spark, [TEXTS["ssn"]], key="another") != new["ssn"]


def test_preserves_edge_case_rows_and_scans_long_texts_fully(spark, new):
    long_text = (
        generate_text(60_000, 1) + " " + "a." * 20_000 + "@" + "1" * 20_000 + " "
    )
    rows = [(7, long_text), (7, long_text), (None, "🙂 ")]
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *((doc_id, text + TEXTS["ssn"]) for doc_id, text in rows),
        ],
    )
    result_df = replace_personal_data(add_colliding_columns(docs_df), "made-up key")
    expected = [
        *make_edge_case_rows(),
        *((doc_id, text + new["ssn"][0]) for doc_id, text in rows),
    ]
    assert_rows(check_and_drop_colliding_columns(result_df), expected)


def test_replaces_only_pii_in_sample_documents(spark, data_dir):
    pii_pattern = (
        r'[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|token = "\w+"|\d{16}'
    )
    pseudonymized = dict(collect_rows(queries.pseudonymous_documents(spark, data_dir)))
    docs = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    originals, replacements = (
        set(re.findall(pii_pattern, " ".join(corpus.values())))
        for corpus in (docs, pseudonymized)
    )
    assert len(originals) == len(replacements) > 50 and not originals & replacements
    for doc_id, text in docs.items():
        assert re.sub(pii_pattern, "", pseudonymized[doc_id]) == re.sub(
            pii_pattern, "", text
        )
