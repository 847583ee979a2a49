"""All addresses, numbers and secrets in this module are synthetic test data."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from blotter.llm.feistel import FeistelCipher
from blotter.llm.pseudonyms import pseudonymize, replace_pii, pseudonymize_text
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
)

SECRET = "test secret"
PII_SAMPLES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "phone": [
        "+1 (974) 555-3436",
        "974-555-3436",
        "(974) 555-3436",
        "+44 20 7946 0958",
        "+44 (20) 7946 0958",
    ],
    "ssn": ["219-09-9999", "667-01-0001"],
    "ip_address": ["192.0.2.45", "10.255.0.1"],
    "mac_address": ["00:1A:2B:3C:4D:5E", "a4:83:e7:19:c2:6f"],
    "date": ["1984-02-29", "02/29/1984", "29.02.1984", "2099-12-31"],
    "email": [
        "Ann.Lee7@mail.example.com",
        "ann.lee7@mail.example.com",
        "josé_b@mail.example.com",
    ],
}
NON_PII_SAMPLES = """4111111111111112 DE00370400440532013000 666-12-3456 000-12-3456 256.1.1.1 1.2.3.4.5 1983-02-29
    1850-01-01 0.4111111111111111 a4111111111111111 version 2.0. name@host 12345 555-3436
    February 30, 1984 Mayor 5, 1984 31 April 2001 13/13/2001 12:30:45 face::add a:b::c 1:2:3:4::5:6:7:8
    43:51:43:a1:b5:fc:8b:b7:0a:3a:a9:b1:0f:66:73:a8"""


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [value for values in PII_SAMPLES.values() for value in values]
    rows = pseudonymize(
        documents(spark, [f"At {value}, or {value}." for value in values]), SECRET
    ).orderBy("doc_id")
    rows = rows.collect()
    assert [row.pii_kinds for row in rows] == [
        [kind, kind] for kind, values in PII_SAMPLES.items() for _ in values
    ]
    return {
        value: re.fullmatch(r"At (.*), or \1\.", row.text)[1]
        for value, row in zip(values, rows)
    }


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def digits(value):
    return re.sub(r"\D", "", value)


def test_pseudonyms_differ_but_preserve_format_and_validity(pseudonyms):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonyms.items()
    )
    for card in map(pseudonyms.get, PII_SAMPLES["card"]):
        assert (
            sum(
                sum(divmod(int(d) * (1 + i % 2), 10))
                for i, d in enumerate(digits(card)[::-1])
            )
            % 10
            == 0
        )
    for iban in (pseudonyms[value].replace(" ", "") for value in PII_SAMPLES["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        int(octet) < 256
        for value in PII_SAMPLES["ip_address"]
        for octet in pseudonyms[value].split(".")
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert len({digits(pseudonyms[value]) for value in PII_SAMPLES["card"][:2]}) == 1
    assert (
        len({digits(pseudonyms[value])[-10:] for value in PII_SAMPLES["phone"][:3]})
        == 1
    )
    formats = "%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in zip(PII_SAMPLES["date"], formats)
            }
        )
        == 1
    )
    assert len({pseudonyms[value].lower() for value in PII_SAMPLES["email"]}) == 2
    assert len({pseudonyms[value].split("@")[1] for value in PII_SAMPLES["email"]}) == 1


def test_date_pseudonyms_are_consistent_and_preserve_month_name_and_unpadded_formats(
    spark,
):
    formats = [
        "%Y-%m-%d",
        "%B %-d, %Y",
        "%b %d, %Y",
        "%-d %B %Y",
        "%d-%b-%Y",
        "%-m/%-d/%Y",
        "%-d.%-m.%Y",
        "%d-%m-%Y",
    ]
    days = [date(1950 + 7 * i, 3, i) for i in range(1, 10)]
    texts = ["; ".join(map(day.strftime, formats)) for day in days]
    for day, text in zip(
        days,
        collect_sorted_by_id(
            pseudonymize_text(documents(spark, texts), SECRET), "text"
        ),
    ):
        new_day = date.fromisoformat(text[:10])
        assert new_day != day and text == "; ".join(map(new_day.strftime, formats))


def test_day_first_dates_do_not_collide_with_other_dates(spark):
    days = [date(1984, month, day) for month in range(1, 13) for day in (13, 20, 28)]
    pseudonymized_df = pseudonymize_text(
        documents(spark, [f"{day:%d/%m/%Y}" for day in days]), SECRET
    )
    restored = replace_pii(F.col("text"), FeistelCipher(SECRET, inverse=True))["text"]
    texts = collect_sorted_by_id(
        documents(spark, collect_sorted_by_id(pseudonymized_df, "text")).withColumn(
            "text", restored
        ),
        "text",
    )
    assert all(
        text in (f"{day:%d/%m/%Y}", f"{day:%m/%d/%Y}") for day, text in zip(days, texts)
    )


def test_ipv6_pseudonyms_are_valid_and_consistent_across_notations(spark):
    addresses = [
        "2001:db8::8a2e:370:7334",
        "2001:0DB8:0000:0000:0000:8A2E:0370:7334",
        "2001:db8:0:0:0:8a2e:370:7334",
    ]
    texts = collect_sorted_by_id(
        pseudonymize_text(
            documents(spark, [f"IPv6:{address}." for address in addresses]), SECRET
        ),
        "text",
    )
    pseudonymized = [text.removeprefix("IPv6:").removesuffix(".") for text in texts]
    assert list(map(shape, pseudonymized)) == list(map(shape, addresses))
    assert (
        len(set(map(ip_address, pseudonymized))) == 1
        and pseudonymized[0] != addresses[0]
    )


def test_non_pii_values_are_unchanged(spark):
    (row,) = pseudonymize(documents(spark, [NON_PII_SAMPLES]), SECRET).collect()
    assert (row.text, row.pii_kinds) == (NON_PII_SAMPLES, [])


def test_cipher_is_a_permutation_that_depends_on_secret_and_tweak(spark):
    numbers = spark.range(1000).select(F.format_string("%03d", "id").alias("plain"))
    cipher_params = (SECRET, "a"), (SECRET, "b"), ("another", "a")
    encrypted_df = numbers.select(
        "plain",
        *(
            FeistelCipher(key).characters(F.col("plain"), tweak)
            for key, tweak in cipher_params
        ),
    )
    plaintexts, *permutations = zip(*encrypted_df.collect())
    assert all(tuple(sorted(permutation)) == plaintexts for permutation in permutations)
    assert len({plaintexts, *permutations}) == 4


def test_inverse_cipher_restores_original_text(spark):
    days = " ".join(str(date(1900, 1, 1) + timedelta(i * 367)) for i in range(200))
    texts = [" and ".join(values) for values in PII_SAMPLES.values()] + [
        days,
        NON_PII_SAMPLES,
        "on 2024-01-05T10:00:00",
    ]
    pseudonymized = collect_sorted_by_id(
        pseudonymize_text(documents(spark, texts), SECRET), "text"
    )
    restored = replace_pii(F.col("text"), FeistelCipher(SECRET, inverse=True))["text"]
    assert pseudonymized[-1] != texts[-1]
    assert (
        collect_sorted_by_id(
            documents(spark, pseudonymized).withColumn("text", restored), "text"
        )
        == texts
    )


def test_handles_edge_cases_and_empty_input(spark, pseudonyms):
    docs = make_edge_case_documents(spark).withColumn(
        "text", F.concat("text", F.lit(f" {'7' * 100_000} 192.0.2.45"))
    )
    pseudonymized_df = pseudonymize_text(docs, SECRET)
    assert_runs_in_the_jvm(pseudonymized_df)
    assert pseudonymized_df.columns == docs.columns
    expected = [
        text and text.replace("192.0.2.45", pseudonyms["192.0.2.45"])
        for text in collect_sorted_by_id(docs, "text")
    ]
    assert sorted(collect_sorted_by_id(pseudonymized_df, "text"), key=str) == sorted(
        expected, key=str
    )
    assert collect_sorted_by_id(
        pseudonymize(documents(spark, [None, ""]), SECRET), "pii_kinds"
    ) == [[], []]
    assert pseudonymize(documents(spark, []), SECRET).isEmpty()
