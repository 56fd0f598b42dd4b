"""Tests that pseudonymization is format-preserving, consistent and reversible only with its secret.

Every address, number and credential here is either synthetic or a published test value.
"""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, floor, lit

from starclean.llm.feistel import Cipher
from starclean.llm.pii import pseudonymize
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, documents
from tests.support import get_explain_output

SECRET = "made up for the tests"
VALID_PII = {
    "jo.Doe42@mail7.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (212) 555-0142": "phone",
    "212-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "123-45-6789": "social_security",
    "192.0.2.17": "ip_address",
    "192.000.002.017": "ip_address",
    "1987-06-25": "date",
    "1987-06-25T10:30:00Z": "date",
    "25/06/1987": "date",
    "June 25, 1987": "date",
}
INVALID_PII = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-45-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "1987-02-30",
    "1887-06-25",
    "version 2.0 costs 1,250.00 in 2024",
    "commit 0123456789abcdef0123456789abcdef01234567",
]
TOKEN = 'token = "0123456789abcdef0123456789abcdef01234567"'
MIXED_TEXT = f"nul\x00 {TOKEN}!! 4111111111111111 4111111111111112 192.0.2.17, (jo.doe42@mail7.example.com)."
TEXTS = [*VALID_PII, *INVALID_PII, TOKEN, MIXED_TEXT]


@pytest.fixture(scope="module")
def replaced(spark):
    docs = documents(spark, [*enumerate(TEXTS), *EDGE_CASE_ROWS]).withColumn(
        "original", col("text")
    )
    return pseudonymize(docs, SECRET).checkpoint()


@pytest.fixture(scope="module")
def new(replaced):
    return {row.original: row.text for row in replaced.collect()}


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def luhn_remainder(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def test_replaces_valid_pii_and_preserves_format(replaced, new):
    kinds = {row.original: row.pii_kinds for row in replaced.collect()}
    for value, kind in {**VALID_PII, TOKEN: "secret"}.items():
        assert new[value] != value and kinds[value] == [kind]
        assert shape(new[value]) == shape(value) or value.startswith("June")
    assert kinds[MIXED_TEXT] == ["secret", "card", "ip_address", "email"]


def test_rows_without_valid_pii_are_unchanged(replaced):
    unchanged_df = replaced.where(
        "text <=> original AND size(pii_kinds) = 0 AND row = 'extra'"
    )
    expected = [(TEXTS.index(text), text) for text in INVALID_PII] + [
        row[:2] for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(unchanged_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_pseudonyms_pass_checksum_and_range_validation(new):
    assert luhn_remainder(new["4111111111111111"]) == 0
    iban = new["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert max(map(int, new["192.0.2.17"].split("."))) <= 255


def test_pseudonyms_are_consistent_across_documents_and_formats(new):
    assert extract_digits(new["4111 1111 1111 1111"]) == new["4111111111111111"]
    assert extract_digits(new["+1 (212) 555-0142"]) == "1" + extract_digits(
        new["212-555-0142"]
    )
    date_formats = {
        "1987-06-25": "%Y-%m-%d",
        "25/06/1987": "%d/%m/%Y",
        "June 25, 1987": "%B %d, %Y",
    }
    assert (
        len({datetime.strptime(new[value], fmt) for value, fmt in date_formats.items()})
        == 1
    )
    card = new["4111111111111111"]
    email = new["jo.Doe42@mail7.example.com"].lower()
    assert new[MIXED_TEXT] == (
        f"nul\x00 {new[TOKEN]}!! {card} 4111111111111112 {new['192.0.2.17']}, ({email})."
    )


def test_restore_requires_same_secret(replaced):
    restored_df = pseudonymize(replaced, SECRET, restore=True)
    assert all(row.text == row.original for row in restored_df.collect())
    wrong_secret_rows = pseudonymize(
        replaced, "another", ["card"], restore=True
    ).collect()
    assert [row.text == row.original for row in wrong_secret_rows if row.pii_kinds] == [
        False
    ] * 4


def test_non_ascii_email_pseudonyms_preserve_alphabet(spark):
    patterns = {
        "Иван.Петров@example.com": "[А-ЯЁ][а-яё]{3}[.][А-ЯЁ][а-яё]{5}",
        "αλεξανδρα@example.com": "[α-ω]{9}",
        "éèüñçö@example.com": "[à-þ]{6}",
    }
    docs = documents(spark, list(enumerate(patterns))).withColumn(
        "original", col("text")
    )
    pseudonymized_df = pseudonymize(docs, SECRET, ["email"]).checkpoint()
    for row in pseudonymized_df.collect():
        local_part = row.text.partition("@")[0]
        assert (
            re.fullmatch(patterns[row.original], local_part)
            and local_part not in row.original
        )
    restored_df = pseudonymize(pseudonymized_df, SECRET, ["email"], restore=True)
    assert {row.text for row in restored_df.collect()} == set(patterns)


def test_mistyped_cards_option_preserves_luhn_remainder(spark, new):
    cards = [f"411111111111111{check_digit}" for check_digit in range(10)]
    texts = [*cards, "1700000000001"]
    options = {"kinds": ["card"], "mistyped_cards": True}
    pseudonymized_df = pseudonymize(
        documents(spark, list(enumerate(texts))), SECRET, **options
    )
    *pseudonyms, short_number = (
        row.text for row in pseudonymized_df.orderBy("doc_id").collect()
    )
    assert list(map(luhn_remainder, pseudonyms)) == list(map(luhn_remainder, cards))
    assert not set(pseudonyms) & set(cards) and pseudonyms[1] == new[cards[1]]
    assert short_number == texts[-1]
    restored_df = pseudonymize(
        pseudonymized_df.checkpoint(), SECRET, restore=True, **options
    )
    assert [row.text for row in restored_df.orderBy("doc_id").collect()] == texts


def test_cipher_permutes_entire_domain(spark):
    cipher = Cipher.derived(SECRET, "test")
    number = col("id")
    digits = array(number % 3, floor(number / 3) % 7, floor(number / 21))
    permuted_cols = cipher.permute(digits, lit([3, 7, 5])), cipher.permute_below(
        number, 105
    )
    mixed_radix, cycle_walked = zip(*spark.range(105).select(*permuted_cols).collect())
    assert (
        sorted(a + 3 * b + 21 * c for a, b, c in mixed_radix)
        == sorted(cycle_walked)
        == list(range(105))
    )
    assert sum(i == value for i, value in enumerate(cycle_walked)) < 8


def test_empty_input_plan_has_no_python_udf_or_shuffle(spark):
    empty_df = pseudonymize(spark.range(0).selectExpr("string(id) AS text"), SECRET)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_explain_output(empty_df, "extended")
    )
    assert empty_df.collect() == []


@pytest.mark.parametrize(
    "secret, kinds", [("", ["card"]), (SECRET, []), (SECRET, ["shoe_size"])]
)
def test_rejects_invalid_arguments(spark, secret, kinds):
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), secret, kinds)
