"""All names, addresses, numbers and tokens here are made up for the tests."""

import re

import pytest

from barlake.llm.names import GIVEN_NAMES
from barlake.llm.surrogates import replace_personal_data
from tests.llm.support import documents, random_text, uses_python_udf
from tests.support import collect_sorted_rows

TOKEN = "0123456789abcdef0123456789abcdef01234567"
TEXTS_WITHOUT_PII = [
    None,
    "",
    "Version 1.2.3.4.5 of 2024-01-02 costs 12.50. Mary had a lamb.",
    "Titles without a name: Prof. Dr.",
    "Part DE12 3456 lies 20 miles down the Road, by 3 Main Streets.",
    "a." * 100_000,
    random_text(1, 100_000),
]
TEXTS = [
    "Mail jo.12@mail.example.com or JO.12@MAIL.EXAMPLE.COM!! Again: jo.12@mail.example.com.",
    "Call +1 (212) 555-0100, 212.555.0100 or +44 20 7946 0000",
    "4111 1111 1111 1111 is 4111111111111111 from 10.200.3.44 for 078-05-1120",
    f'token = "{TOKEN}" and TOKEN = "{TOKEN.upper()}"',
    "Then Mary Quorn met Dr. Vantry. Later Mary told John Quorn that Vantry left.",
    "Анна Петрова и Иван Петров, иван@пример.рф; Νίκος Παππάς",
    f"{random_text(2, 50_000)} jo.12@mail.example.com",
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def luhn_checksum(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
    )


@pytest.fixture(scope="module")
def result(spark):
    rows = [*enumerate(TEXTS + TEXTS_WITHOUT_PII), *[(None, TEXTS[0])] * 2]
    masked_docs = replace_personal_data(
        documents(spark, rows, ["kind", "row", "surrogates"]), "secret"
    )
    assert masked_docs.columns == ["doc_id", "text", "kind", "row", "surrogates"]
    assert not uses_python_udf(masked_docs)
    return sorted(
        masked_docs.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
    )


def surrogates(row):
    return [surrogate.text for surrogate in row.surrogates]


def test_replaces_pii_preserving_format_and_case(result):
    for row, text in zip(result[:4], TEXTS):
        assert shape(row.text) == shape(text)
    for row, text in zip(result, TEXTS):
        assert all(
            row.text[surrogate.start - 1 :].startswith(surrogate.text)
            for surrogate in row.surrogates
        )
        assert not any(
            surrogate.text in text
            for surrogate in row.surrogates
            if surrogate.kind != "given_name"
        )
    assert [surrogate.kind for surrogate in result[2].surrogates] == [
        "card",
        "card",
        "ip_address",
        "national_id",
    ]


def test_entity_gets_same_surrogate_across_formats_and_documents(result):
    lower_email, upper_email, repeated_email = surrogates(result[0])
    assert (
        lower_email == upper_email.lower() == repeated_email == surrogates(result[6])[0]
    )
    assert lower_email.endswith(".com")
    assert result[-1].text == result[-2].text == result[0].text
    us_intl_phone, us_national_phone, uk_phone = (
        re.sub(r"\D", "", phone) for phone in surrogates(result[1])
    )
    assert us_intl_phone == f"1{us_national_phone}"
    assert uk_phone.startswith("44")
    spaced_card, compact_card, ip_address, _ = surrogates(result[2])
    assert (
        spaced_card.replace(" ", ""),
        compact_card[0],
        luhn_checksum(compact_card),
    ) == (compact_card, "4", 0)
    assert all(int(octet) < 256 for octet in ip_address.split("."))
    assert len({int(token, 16) for token in surrogates(result[3])}) == 1


def test_names_preserve_gender_script_and_coreference(result):
    mary, quorn, vantry, mary_again, john, quorn_again, vantry_again = surrogates(
        result[4]
    )
    assert (mary, quorn, vantry) == (mary_again, quorn_again, vantry_again)
    assert mary in set(GIVEN_NAMES["Latin", "female"]) - {"Mary"}
    assert john in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
    anna, anna_surname, ivan, ivan_surname, email, nikos, nikos_surname = surrogates(
        result[5]
    )
    assert anna in GIVEN_NAMES["Cyrillic", "female"] and re.fullmatch(
        "[А-Я][а-я]+[ая]", anna_surname
    )
    assert ivan in GIVEN_NAMES["Cyrillic", "male"] and re.fullmatch(
        "[А-Я][а-я]+[внй]", ivan_surname
    )
    assert nikos in GIVEN_NAMES["Greek", "male"] and nikos_surname.endswith("ς")
    assert re.fullmatch(r"[а-я]{4}@[а-я]{6}\.рф", email)


def test_ibans_have_valid_checksums_and_addresses_preserve_street_suffix(spark):
    iban_text = "Pay DE89 3704 0044 0532 0130 00 NOW, as DE89370400440532013000, not GB82 WEST 1234 5698 7654 32."
    address_text = (
        "From 7 Old Quorn Road to 4410 Vantry Avenue and back to 7 Old Quorn Road."
    )
    iban_row, address_row = sorted(
        replace_personal_data(
            documents(spark, enumerate([iban_text, address_text])), "secret"
        ).collect()
    )
    spaced_iban, compact_iban, uk_iban = (
        iban.replace(" ", "") for iban in surrogates(iban_row)
    )
    assert shape(iban_row.text) == shape(iban_text)
    assert (spaced_iban, compact_iban[:2], uk_iban[:2]) == (compact_iban, "DE", "GB")
    for iban in (compact_iban, uk_iban):
        assert iban not in iban_text.replace(" ", "")
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert re.fullmatch(
        r"From ([1-9] [A-Z][a-z]+ Road) to [1-9]\d{3} [A-Z][a-z]+ Avenue and back to \1\.",
        address_row.text,
    )
    assert not re.search("Quorn|Vantry", address_row.text)


def test_texts_without_pii_are_unchanged(result):
    assert [(row.text, row.surrogates) for row in result[len(TEXTS) : -2]] == [
        (text, []) for text in TEXTS_WITHOUT_PII
    ]


def test_surrogates_do_not_collide_in_small_value_space(spark):
    emails = [f"{a}@{b}.org" for a in "abcdefghijkl" for b in "abcdefghijkl"]
    masked_emails = {
        text
        for (text,) in collect_sorted_rows(
            replace_personal_data(documents(spark, enumerate(emails)), "secret"), "text"
        )
    }
    assert len(masked_emails) == len(emails)
    assert masked_emails.isdisjoint(emails)


def test_surrogates_are_deterministic_per_secret(spark, result):
    docs = documents(spark, [(0, TEXTS[0])])
    same_secret_text, other_secret_text = (
        replace_personal_data(docs, secret).first().text
        for secret in ("secret", "another")
    )
    assert same_secret_text == result[0].text != other_secret_text


def test_empty_input(spark):
    assert replace_personal_data(documents(spark, []), "secret").collect() == []
