"""Test column expressions against Python's decimal, hash and date implementations."""

from __future__ import annotations

import hashlib
import hmac
import random
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, expr, lit

from claimstrata.functions import money
from claimstrata.functions.dates import parse_date, format_utc
from claimstrata.functions.fingerprints import keyed_token, record_hash, row_digest
from claimstrata.functions.text import normalize_code, to_title_case, is_blank
from claimstrata.operators.frames import create_literal_df
from claimstrata.session import session_options
from tests.support import assert_same_rows, rows_of


def round_half_up(value: Decimal, places: int = 2) -> float:
    return float(value.quantize(Decimal(10) ** -places, ROUND_HALF_UP))


def random_amounts(count: int) -> list[float]:
    rng = random.Random(7)
    amounts = [rng.uniform(-1, 1) * 10 ** rng.randrange(10) for _ in range(count)]
    return [round(amount, rng.choice([0, 2, 2, 3])) for amount in amounts]


def test_sums_and_means_match_decimal_arithmetic(spark):
    rows = [(i % 400, amount) for i, amount in enumerate(random_amounts(1000))]
    groups = defaultdict(list)
    for group, amount in rows:
        groups[group].append(Decimal(str(amount)))
    grouped = (
        create_literal_df(spark, rows, "id int, amount double")
        .repartition(5)
        .groupBy("id")
    )
    expected = [
        (group, round_half_up(sum(values)), round_half_up(sum(values) / len(values)))
        for group, values in groups.items()
    ]
    assert_same_rows(
        grouped.agg(money.total("amount"), money.mean("amount")), expected, tolerance=0
    )


def test_differences_match_decimal_arithmetic(spark):
    amounts = random_amounts(600)
    pairs = [
        *zip(amounts[::2], amounts[1::2], strict=True),
        (1.005, 0.0),
        (0.0, 1.005),
        (0.3, 0.1),
    ]
    actual = create_literal_df(spark, pairs, "a double, b double").select(
        "a", money.difference("a", "b")
    )
    assert_same_rows(
        actual,
        [(a, round_half_up(Decimal(str(a)) - Decimal(str(b)))) for a, b in pairs],
        tolerance=0,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "amounts", [[1e21, 5.0], [9e20] * 20], ids=["one amount", "their sum"]
)
def test_decimal_overflow_raises_instead_of_returning_null(spark, amounts, ansi):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException
    ):
        create_literal_df(
            spark, [(amount,) for amount in amounts], "amount double"
        ).agg(money.total("amount")).collect()


def test_non_finite_amounts_are_treated_as_null(spark):
    amounts = create_literal_df(
        spark, [(float("nan"),), (float("inf"),), (None,)], "amount double"
    )
    assert rows_of(amounts.agg(money.total("amount"), money.mean("amount"))) == [
        (None, None)
    ]


def test_ratio_rounds_half_away_from_zero_and_is_zero_for_zero_denominator(spark):
    cases = [
        (140.0, 185.0, 0.7568),
        (1.0, 32.0, 0.0313),
        (1.0, -32.0, -0.0313),
        (5.0, 0.0, 0.0),
        (5.0, None, None),
    ]
    df = create_literal_df(spark, cases, "paid double, billed double, ratio double")
    assert_same_rows(
        df.withColumn("ratio", money.ratio("paid", "billed")), cases, tolerance=0
    )


def test_unparseable_dates_become_null(spark):
    expected_date = date(2025, 3, 9)
    cases = {
        "2025-3-9": expected_date,
        " 2025-03-09T10:00 ": expected_date,
        "2025-03": date(2025, 3, 1),
    }
    cases |= dict.fromkeys(["2025-02-30", "03/09/2025", "20250309", "", None])
    df = create_literal_df(spark, [(text,) for text in cases], "text string")
    assert_same_rows(df.withColumn("day", parse_date("text")), cases.items())


def test_run_timestamps_are_formatted_in_utc():
    assert (
        format_utc("2026-01-01T08:00:00+02:00")
        == format_utc("2026-01-01T06:00")
        == "2026-01-01 06:00:00"
    )


def test_only_ascii_spaces_are_trimmed_or_delimit_words(spark):
    cases = [
        (" HOME-BASED  élan ", "Home-based  Élan", "HOME-BASED  ÉLAN", False),
        ("\to'neil bay", "\to'neil bay", "\tO'NEIL BAY", False),
        ("  ", "", "", True),
        (None, None, None, True),
    ]
    df = create_literal_df(spark, [case[:1] for case in cases], "text string")
    assert_same_rows(
        df.select(
            "text", to_title_case("text"), normalize_code("text"), is_blank("text")
        ),
        cases,
    )


def test_record_hash_is_sha256_of_concatenated_values(spark):
    df = create_literal_df(
        spark, [("é ", None, 280.0, 1.25e7)], "a string, b string, c double, d double"
    )
    expected = hashlib.sha256("é ||<null>||280.0||1.25E7".encode()).hexdigest()
    assert rows_of(df.select(record_hash(df.columns))) == [(expected,)]


def test_row_digest_avoids_delimiter_and_null_collisions(spark):
    records = [
        ("a||b", "c"),
        ("a", "b||c"),
        (None, "x"),
        ("x", None),
        ("<null>", "x"),
        ("-", "x"),
        ("", "x"),
    ]
    digests = create_literal_df(spark, records, "a string, b string").select(
        row_digest(["a", "b"])
    )
    assert len(set(rows_of(digests))) == len(records)


def test_keyed_token_matches_hmac_and_does_not_leak_key_in_query_plans(spark):
    # Dummy secret, used only in this test.
    secret = "not-a-real-secret"
    expected = hmac.new(
        hashlib.sha256(secret.encode()).digest(), "Mé1".encode(), "sha256"
    ).hexdigest()
    tokens = spark.range(1).select(
        keyed_token(spark, concat(lit("Mé"), expr("string(id + 1)")), secret)
    )
    assert rows_of(tokens) == [(expected,)]
    plans = tokens._jdf.queryExecution().toString().lower()
    key = hashlib.sha256(secret.encode()).digest()
    assert not any(
        bytes(byte ^ pad for byte in key[:4]).hex() in plans for pad in (0, 0x36, 0x5C)
    )
    with pytest.raises(ValueError, match="secret"):
        keyed_token(spark, "id", "")
