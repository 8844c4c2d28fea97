"""All keys, addresses and numbers here are synthetic or are the issuers' published test values."""

import re
from datetime import datetime

import pytest

from farehouse.llm.feistel import Permutation
from farehouse.llm.pii import Pseudonymizer, pseudonymize
from farehouse.llm.pii_formats import FORMATS, Cipher
from farehouse.llm.queries import pseudonymized_documents
from farehouse.sources.datasets import read_table
from tests.llm.made_up import create_dataframe, with_clashing_columns

KEY = b"a key for the tests"
VALUES = {
    "Ada.Quill+7@mail.example.com": "email",
    "éleü.55@mail4.example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "192.0.2.10": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "078-05-1120": "ssn",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
}


def rewritten(text: str, key: bytes = KEY) -> str:
    return Pseudonymizer(key).rewrite(text)[0]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_permutation_is_invertible_with_no_fixed_points(size):
    permutation = Permutation(KEY, "test", size)
    outputs = [permutation.shift(number, 1) for number in range(size)]
    assert (
        sorted(outputs)
        == [permutation.shift(output, -1) for output in outputs]
        == list(range(size))
    )
    assert all(output != number for number, output in enumerate(outputs))


@pytest.mark.parametrize(("value", "kind"), VALUES.items())
def test_pseudonym_is_valid_format_preserving_and_reversible(value, kind):
    text, spans = Pseudonymizer(KEY).rewrite(f"😀 ({value}). ")
    pseudonym = text[3:-3]
    assert spans == [(kind, 3, len(value))] == Pseudonymizer(KEY).rewrite(text)[1]
    assert shape(pseudonym) == shape(value)
    assert len({value, pseudonym, rewritten(value, b"another key")}) == 3
    matches = (
        (fmt, fmt.pattern.fullmatch(pseudonym)) for fmt in FORMATS if fmt.kind == kind
    )
    assert (
        next(fmt.replace(Cipher(KEY, -1), match) for fmt, match in matches if match)
        == value
    )


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(value):
        return re.sub(r"\D", "", rewritten(value))

    assert get_pseudonym_digits("4111111111111111") == get_pseudonym_digits(
        "4111-1111-1111-1111"
    )
    assert get_pseudonym_digits("+12025550143") == "1" + get_pseudonym_digits(
        "(202) 555-0143"
    )
    assert rewritten("ADA@EXAMPLE.COM") == rewritten("ada@example.com").upper()
    date_formats = (
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %b %Y",
    )
    dates = {
        datetime.strptime(rewritten(f"{datetime(1987, 3, 25):{fmt}}"), fmt)
        for fmt in date_formats
    }
    assert len(dates) == 1


@pytest.mark.parametrize(
    "text",
    [
        "4111 1111 1111 1112",
        "GB00 WEST 1234 5698 7654 32",
        "256.1.1.1 or 1.2.3.4.5 or 01.2.3.4",
        "000-12-3456 666-12-3456",
        "2023-02-29 13/13/2020 1776-07-04",
        "Version 2.0, page 12 of 300, 0.4111111111111111, @home, ab4111111111111111",
    ],
)
def test_leaves_invalid_values_unchanged(text):
    assert Pseudonymizer(KEY).rewrite(text) == (text, [])


def test_replaces_adjacent_values_independently():
    for separator in (" ", "\n", " and " * 70):
        text, spans = Pseudonymizer(KEY).rewrite(
            separator.join(["May 5, 2001", *VALUES] * 2)
        )
        expected = [rewritten(value) for value in ["May 5, 2001", *VALUES] * 2]
        assert [text[start : start + length] for _, start, length in spans] == expected
        assert text == separator.join(expected)


def test_replaces_only_selected_kinds_and_rejects_unknown_kinds():
    assert Pseudonymizer(KEY, ["ssn"]).rewrite("192.0.2.1 078-05-1120")[1] == [
        ("ssn", 10, 11)
    ]
    with pytest.raises(ValueError, match="unknown kinds"):
        Pseudonymizer(KEY, ["shoe size"])


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = "word " * 400_000 + "1" * 50_000 + " 192.0.2.10"
    rows = [
        (1, None),
        (2, ""),
        (None, long_text),
        (3, "at 192.0.2.10"),
        (3, "at 192.0.2.10"),
    ]
    docs = with_clashing_columns(create_dataframe(spark, rows), "rewritten pii_spans")
    result_df = pseudonymize(docs, KEY)
    assert result_df.columns == docs.columns
    expected = [
        text and text.replace("192.0.2.10", rewritten("192.0.2.10")) for _, text in rows
    ]
    actual = [(row.text, len(row.pii_spans)) for row in result_df.collect()]
    assert actual == list(zip(expected, [0, 0, 1, 1, 1]))
    assert pseudonymize(create_dataframe(spark, []), KEY).collect() == []


def test_replaces_only_pii_in_sample_documents(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = pseudonymized_documents(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        before, after = texts[row.doc_id], row.text
        pii_values = re.findall(
            r"\S+@[\w.]+\w|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+", before
        )
        assert not any(value in after for value in pii_values)
        replaced_offsets = {
            start + n for _, start, length in row.pii_spans for n in range(length)
        }
        assert {
            n for n, (a, b) in enumerate(zip(before, after, strict=True)) if a != b
        } <= replaced_offsets
