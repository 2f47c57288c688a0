"""Format-preserving pseudonyms for personal data in texts, by a keyed Feistel network.

Found and checked: payment card numbers (Luhn), telephone numbers, social
security numbers, IPv4 addresses, calendar dates and e-mail addresses. Each is
replaced by another value of the same format, by a permutation that only the
key determines: equal values get equal pseudonyms in every document, different
values different ones. What doesn't pass its check stays as it is.

A value is an array of numbers, each below a radix of its own: 10 for a digit,
26 for a letter, 256 for a part of an address. Rounds change every other number
by a keyed hash of the rest, which can be undone, so the whole is a
permutation. A date is its day among the 146,097 days (27 x 5,411) of 400 years.
Of a number only the digits count, so it gets the same ones however it is grouped.

Everything is a DataFrame expression. A null text stays null. `dd/MM/yyyy` is
tried before `MM/dd/yyyy`. The top-level domain of an address stays, and so do
dates before the year 200 or after 9799. Repeated rows are alike, and an empty
table stays empty.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
DATE = r"(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)"
CARD = r"\d(?:[ -]?\d){12,18}(?!\d)"
#: Cards as they are usually written. They are looked for first, so that no number beside them joins the match; in
#: groups, they begin with the digit of a card issuer, which tells them from the end of a number before them.
USUAL_CARD = r"[2-6]\d{3}[ -]\d{4}[ -]\d{4}[ -]\d{4}|3\d{3}[ -]\d{6}[ -]\d{4,5}|\d{13,19}"
CARD_START, CARD_END = r"(?<![\w.+])", r"(?![\d@])"
SSN = r"\d{3}-\d\d-\d{4}(?!\d)"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{8,15}(?!\d)"
#: The first alternative that matches at a place wins.
PERSONAL = f"{EMAIL}|(?<![\\w.])(?:{DATE}|{IPV4}|{SSN}|{CARD}|{PHONE})"
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")
FIRST_DAY, DAYS = "1800-01-01", 146_097
ROUNDS = 10


def permuted(values: Column, radices: Column, key: str) -> Column:
    """A keyed permutation of arrays of numbers below the given radices."""

    def one_round(state: Column, number: Column) -> Column:
        others = F.filter(state, lambda x, i: i % 2 != number % 2)
        digest = F.sha2(F.concat_ws(",", F.lit(key), number.cast("string"), F.size(state).cast("string"), others.cast("array<string>")).cast("binary"), 256)

        def change(x: Column, i: Column) -> Column:
            noise = F.conv(F.substring(digest, i % 10 * 6 + 1, F.lit(6)), 16, 10).cast("int")
            return F.when(i % 2 == number % 2, F.pmod(x + noise, F.get(radices, i))).otherwise(x)

        return F.transform(state, change)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, one_round)


def with_characters_permuted(text: Column, key: str) -> Column:
    """Digits become digits, letters letters of the same case; all else stays."""
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    base = lambda c: F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(c)
    radix = lambda c: F.when(c.between(48, 57), 10).when(c.between(65, 90) | c.between(97, 122), 26).otherwise(1)
    new = permuted(F.transform(codes, lambda c: c - base(c)), F.transform(codes, radix), key)
    return F.array_join(F.zip_with(codes, new, lambda c, x: F.char(base(c) + x)), "")


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def with_digits(text: Column, digits: Column) -> Column:
    """The text with its digits replaced, one after another; all else stays."""
    place = lambda i: F.length(digits_of(F.substring(text, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.between("0", "9"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def number_pseudonym(number: Column, key: str) -> Column:
    """Another number, which has the same digits however it is grouped."""
    return with_digits(number, with_characters_permuted(digits_of(number), key))


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a number."""

    def part(digit: Column, i: Column) -> Column:
        value = digit.cast("int")
        return F.when(i % 2 == 1, value * 2 - F.when(value > 4, 9).otherwise(0)).otherwise(value)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda a, x: a + x)


def card_pseudonym(card: Column, key: str) -> Column:
    """Another card number with a right check digit; null if the number isn't valid."""
    digits = digits_of(card)
    body = with_characters_permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))
    return F.when(luhn_sum(digits) % 10 == 0, with_digits(card, F.concat(body, check.cast("string"))))


def address_pseudonym(address: Column, key: str) -> Column:
    parts = F.split(address, r"\.").cast("array<int>")
    new = permuted(parts, F.array(*[F.lit(256)] * 4), key)
    return F.when(F.forall(parts, lambda x: x < 256), F.array_join(new.cast("array<string>"), "."))


def date_pseudonym(date: Column, key: str) -> Column:
    def moved(pattern: str) -> Column:
        day = F.datediff(F.try_to_date(date, pattern), F.lit(FIRST_DAY).cast("date"))
        inside = F.pmod(day, F.lit(DAYS))  # within its own 400 years, which have the same days all
        new = permuted(F.array(F.floor(inside / 5411).cast("int"), inside % 5411), F.array(F.lit(27), F.lit(5411)), key)
        moved_by = F.get(new, F.lit(0)) * 5411 + F.get(new, F.lit(1)) - inside
        written = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), day + moved_by), pattern)
        return F.when(day.between(-4 * DAYS, 20 * DAYS - 1), written)

    return F.coalesce(*map(moved, DATE_FORMATS))


def email_pseudonym(email: Column, key: str) -> Column:
    last = F.substring_index(email, ".", -1)
    name = F.substring(email, F.lit(1), F.length(email) - F.length(last) - 1)
    return F.concat_ws(".", with_characters_permuted(name, key), last)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match, or the match itself if it fails its check."""
    is_a = lambda pattern: found.rlike(f"^(?:{pattern})$")
    new = (
        F.when(found.contains("@"), email_pseudonym(found, key))
        .when(is_a(DATE), date_pseudonym(found, key))
        .when(is_a(IPV4), address_pseudonym(found, key))
        .when(is_a(SSN), number_pseudonym(found, key))
        .when(is_a(CARD), F.coalesce(card_pseudonym(found, key), F.when(is_a(PHONE), number_pseudonym(found, key))))
        .otherwise(number_pseudonym(found, key))
    )
    return F.coalesce(new, found)


def replaced(text: Column, pattern: Column, change: Callable[[Column], Column], rest: Callable[[Column], Column] = lambda x: x) -> Column:
    """The text with one change made to all matches of a pattern, and another to what lies between them."""
    new = F.concat(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), change), F.array(F.lit("")))
    return F.array_join(F.zip_with(F.transform(F.split(text, pattern), rest), new, lambda a, b: F.concat(a, b)), "")


def valid_cards(text: Column) -> Column:
    """A pattern that finds just the numbers in a text that have a usual card grouping and a right check digit."""
    likely = F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=({USUAL_CARD}){CARD_END})"), F.lit(1))
    valid = F.array_distinct(F.filter(likely, lambda x: luhn_sum(F.regexp_replace(x, "[ -]", "")) % 10 == 0))
    any_of = F.when(F.size(valid) > 0, F.array_join(valid, "|")).otherwise("(?!)")
    return F.concat(F.lit(f"{CARD_START}(?:"), any_of, F.lit(f"){CARD_END}"))


def pseudonymized(text: Column, key: str) -> Column:
    """The text with all personal data replaced under a secret key."""
    others = lambda part: replaced(part, F.lit(PERSONAL), lambda x: pseudonym(x, key))
    new = F.transform(F.array(valid_cards(text)), lambda cards: replaced(text, cards, lambda x: card_pseudonym(x, key), others))
    return F.when(text.rlike(r"@|\d"), F.get(new, F.lit(0))).otherwise(text)


def run_pseudonyms(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data under pseudonyms; without a key, a new one is drawn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.withColumn("text", pseudonymized(F.col("text"), key or secrets.token_hex(16)))
