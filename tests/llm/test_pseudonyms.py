"""All keys, numbers and addresses in these tests are synthetic or published examples."""

import re
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import queries
from loanloom.llm.feistel import Feistel
from loanloom.llm.pseudonyms import pseudonymize, replace_values, restore
from tests.llm import corpus
from tests.llm.corpus import documents, count_by_columns

KEY = b"a key made up for the tests"
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "ipv4": ["192.0.2.17"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024"],
    "email": ["Jo.Doe7@example.com"],
}


def pseudonym(value, key=KEY):
    return replace_values(value, Feistel(key))[0]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_network_is_an_invertible_permutation(size):
    ciphertexts = [Feistel(KEY)(value, size, "tweak") for value in range(size)]
    assert (
        sorted(ciphertexts)
        == [
            Feistel(KEY, inverse=True)(ciphertext, size, "tweak")
            for ciphertext in ciphertexts
        ]
        == list(range(size))
    )


@pytest.mark.parametrize(
    "kind, value",
    [(kind, value) for kind, values in PII_VALUES.items() for value in values],
)
def test_pseudonym_is_valid_format_preserving_and_reversible(kind, value):
    pseudonymized, spans = replace_values(f"é ({value}).", Feistel(KEY))
    assert spans == [(kind, 3, 3 + len(value))]
    assert value not in pseudonymized and shape(pseudonymized) == shape(f"é ({value}).")
    assert replace_values(pseudonymized, Feistel(KEY, inverse=True)) == (
        f"é ({value}).",
        spans,
    )
    assert pseudonym(value) != pseudonym(value, KEY[::-1])


def test_pseudonym_is_consistent_across_formats():
    assert (
        len({pseudonym(card).replace(" ", "") for card in PII_VALUES["card"][:2]}) == 1
    )
    assert (
        len(
            {
                re.sub(r"\D", "", pseudonym(phone))[-10:]
                for phone in PII_VALUES["phone"][:3]
            }
        )
        == 1
    )
    assert (
        len(
            set(
                map(
                    datetime.strptime,
                    map(pseudonym, PII_VALUES["date"]),
                    ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"],
                )
            )
        )
        == 1
    )
    assert pseudonym("Jo.Doe7@Example.com").lower() == pseudonym("jo.doe7@example.com")


def test_invalid_values_resembling_pii_are_unchanged():
    text = "4111111111111112 DE88370400440532013000 666-45-6789 256.1.1.1 1.2.3.4.5 01.2.3.4"
    text += " 2023-02-29 x4111111111111111"
    assert replace_values(text, Feistel(KEY)) == (text, [])


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.sampled_from([*sum(PII_VALUES.values(), []), *" \n.,-+(@T1"])).map(
        "".join
    )
)
def test_arbitrarily_concatenated_values_round_trip(text):
    assert replace_values(pseudonym(text), Feistel(KEY, inverse=True))[0] == text


def test_handles_edge_case_rows_and_keeps_pseudonyms_consistent_across_documents(spark):
    rows = [
        (1, "Call 202-555-0143"),
        (2, f"{corpus.generate_text(2, 30_000)} 202-555-0143"),
        *corpus.make_edge_case_rows(),
    ]
    pseudonymized_df = pseudonymize(
        corpus.with_conflicting_columns(documents(spark, rows)), KEY
    )
    result = pseudonymized_df.collect()
    assert [
        row.text[span.start : span.end] for row in result for span in row.pii_spans
    ] == [pseudonym("202-555-0143")] * 2
    assert count_by_columns(result[2:], "doc_id", "text") == Counter(rows[2:])
    assert count_by_columns(
        restore(pseudonymized_df, KEY).collect(), "doc_id", "text"
    ) == Counter(rows)
    corpus.assert_conflicting_columns_preserved(result)


def test_accepts_empty_input_and_rejects_short_key(spark):
    assert pseudonymize(documents(spark, []), KEY).collect() == []
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), b"short")


def test_round_trip_on_sample_corpus(spark, setting):
    setting(queries.PSEUDONYM_KEY_SETTING, KEY.decode())
    pseudonymized_df = queries.pseudonymized_documents(spark, corpus.get_sample_dir())
    original_texts = {
        row.doc_id: row.text
        for row in queries.read_table(
            spark, corpus.get_sample_dir(), "documents"
        ).collect()
    }
    assert {
        (row.text != original_texts[row.doc_id], row.n_replaced > 0)
        for row in pseudonymized_df.collect()
    } == {(0, 0), (1, 1)}
    assert {
        row.doc_id: row.text for row in restore(pseudonymized_df, KEY).collect()
    } == original_texts
