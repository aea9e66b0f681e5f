"""All names, addresses and numbers in this module are synthetic test data."""

import re
from ipaddress import ip_address

import pytest

from spokeline.llm import queries
from spokeline.llm.entities import GIVEN_NAMES
from spokeline.llm.pii import replace_personal_data
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_column_by_key,
)

TEXTS = {
    "formats": (
        "Mail ann.lee7@mail.example.com, $1 from 10.0.254.3; 123-45-6789. Call +1 (184) 555-7766!"
    ),
    "spellings": "ANN.LEE7@MAIL.EXAMPLE.COM 184.555.7766 4111 1111 1111 1111 4111111111111111",
    "people": (
        "Anna Schmidt met Dr. Peter Müller-Lang. Later Schmidt's cat bit Peter. Lang laughed."
    ),
    "other people": "Mrs. Schmidt, Иван Петров and Ольга Петрова, пётр@почта.рф",
    "harmless": "Version 2.0. of 1.2.3.4.5 cost 999.1.1.1 on 2020-03-08. Mark my words, Schmidt.",
}


@pytest.fixture(scope="module")
def replaced(spark):
    rows = collect_by_id(
        replace_personal_data(
            documents(spark, [*TEXTS.values(), *EDGE_CASE_TEXTS]), "test key"
        )
    )
    return dict(
        zip([*TEXTS, *range(len(EDGE_CASE_TEXTS))], map(rows.get, sorted(rows)))
    )


def get_surrogates(row):
    return [entity["surrogate"] for entity in row["entities"]]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def test_surrogates_preserve_format_and_surrounding_text(replaced):
    row = replaced["formats"]
    assert [entity["kind"] for entity in row["entities"]] == [
        "email",
        "ip",
        "ssn",
        "phone",
    ]
    assert row["clean_text"] == "Mail {}, $1 from {}; {}. Call {}!".format(
        *get_surrogates(row)
    )
    assert shape(row["clean_text"]) == shape(row["text"])
    assert not any(surrogate in row["text"] for surrogate in get_surrogates(row))
    email, ip, _, phone = get_surrogates(row)
    assert email.endswith(".com") and ip_address(ip) and phone.startswith("+1 (")


def test_format_variants_of_entity_map_to_same_surrogate(replaced):
    email, _, _, phone = get_surrogates(replaced["formats"])
    uppercase_email, dotted_phone, spaced_card, card = get_surrogates(
        replaced["spellings"]
    )
    assert uppercase_email == email.upper()
    assert dotted_phone == ".".join(re.findall(r"\d+", phone)[1:])
    assert spaced_card.replace(" ", "") == card != "4111111111111111"
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + pos % 2), 10))
        for pos, digit in enumerate(card[::-1])
    )
    assert card[0] == "4" and luhn_sum % 10 == 0


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    anna, schmidt, peter, mueller, lang, *later_mentions = get_surrogates(
        replaced["people"]
    )
    assert later_mentions == [schmidt, peter, lang]
    assert (
        anna in GIVEN_NAMES["Latin", "female"] and peter in GIVEN_NAMES["Latin", "male"]
    )
    assert not {anna, schmidt, peter, mueller, lang} & {
        "Anna",
        "Schmidt",
        "Peter",
        "Müller",
        "Lang",
    }

    other_doc_schmidt, ivan, petrov, olga, petrova, email = get_surrogates(
        replaced["other people"]
    )
    assert other_doc_schmidt == schmidt
    assert (
        ivan in GIVEN_NAMES["Cyrillic", "male"]
        and olga in GIVEN_NAMES["Cyrillic", "female"]
    )
    assert re.fullmatch("[А-Я][а-я]{3}ов", petrov) and petrova == f"{petrov}а"
    assert re.fullmatch("[а-я]{4}@[а-я]{5}.рф", email)


def test_texts_without_pii_are_unchanged(replaced):
    for name in ["harmless", *range(len(EDGE_CASE_TEXTS))]:
        assert replaced[name]["clean_text"] == replaced[name]["text"]
        assert replaced[name]["entities"] == []


def test_surrogates_are_deterministic_per_key(spark, replaced):
    docs_df = documents(spark, [TEXTS["formats"]])
    same_key_text, new_key_text = (
        replace_personal_data(docs_df, key).first().clean_text
        for key in ("test key", "new")
    )
    assert same_key_text == replaced["formats"]["clean_text"] != new_key_text


def test_surrogates_remain_unique_when_format_space_is_exhausted(spark):
    # Every consonant-vowel name occurs in the input, so none is available as a surrogate.
    names = [consonant + vowel for consonant in "BCDFGHKLMNPRSTVZ" for vowel in "aeiou"]
    rows = collect_by_id(
        replace_personal_data(
            documents(spark, [f"Mr. {name}" for name in names * 2]), "key"
        )
    )
    surrogates = [get_surrogates(rows[doc_id])[0] for doc_id in sorted(rows)]
    assert surrogates[: len(names)] == surrogates[len(names) :]
    assert len(set(surrogates) - set(names)) == len(names)


def test_query_replaces_all_structured_pii(spark, small_tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b"
    )
    result_df = queries.pseudonymised_texts(spark, small_tables)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
    rows = collect_by_id(result_df)
    for doc_id, text in read_column_by_key(small_tables, "documents", "text").items():
        pii_values = pii_pattern.findall(text)
        assert rows[doc_id]["n_entities"] == len(pii_values)
        assert not any(value in rows[doc_id]["text"] for value in pii_values)
        assert pii_pattern.split(rows[doc_id]["text"]) == pii_pattern.split(text)
