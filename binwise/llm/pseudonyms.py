"""Replacing personal data by pseudonyms of the same format.

Numbers and dates are permuted with a secret key inside the set of valid values of
their format: a payment card number becomes another one with a right check digit, a
date another date.  The permutation is a Feistel network, so different values stay
different and equal values stay equal in all documents.  E-mail addresses become
keyed names.  Values that fail the checks of their format (a card number with a
wrong check digit, 31 February) are ordinary text and stay.

| kind | what is checked | what is kept |
|---|---|---|
| e-mail address | form | that two share a domain |
| phone number with ``+`` | form | country code, layout |
| US phone number | form, or ten digits behind a word for phones | layout |
| social security number | ranges of its three parts; behind a word for it also without hyphens | layout |
| IPv4 address | four numbers up to 255 | - |
| date (ISO, day first with . or /, or month first with / if the day can't be first) | calendar, year 1800 to 2199 | layout |
| card number, 13 to 19 digits | check digit | layout, length |

A value has one pseudonym in all its layouts.  Other numbers may stand beside a card number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwise.llm.arrow import free_name

#: Steps of the Feistel network; an even number.
STEPS = 8
#: Days permuted among each other, from 1900-01-01 on, and the two factors used for it.
DATE_BLOCK, DATE_FACTORS = 73_000, (250, 292)

_BEFORE, _AFTER = r"(?<![\p{L}\p{N}.@+-])", r"(?![\p{L}\p{N}@]|[.-]\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
#: Country calling codes: one digit, the two-digit ones, or else three digits.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PHONE = _BEFORE + r"(?:\+\d{1,3}[ .-]?)(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}" + _AFTER
US_PHONE = _BEFORE + r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}" + _AFTER
SSN = _BEFORE + r"\d{3}-\d{2}-\d{4}" + _AFTER
#: Words that say what a plain number behind them is.
PHONE_WORDS = "phone|telephone|tel|mobile|cell|call|fax|téléphone|tél|portable|teléfono|móvil|telefon|handy|mobil"
SSN_WORDS = "ssn|social security|social security number"
_behind = lambda words: r"(?=\d{3})(?<=(?<!\p{L})(?i:" + words + r")[^\p{L}\p{N}]{1,4}(?:(?i:is|no|number|nr|at)[^\p{L}\p{N}]{1,3})?)"
PLAIN_PHONE, PLAIN_SSN = r"\d{3} ?\d{3} ?\d{4}", r"\d{3} ?\d{2} ?\d{4}"
IPV4 = _BEFORE + r"\d{1,3}(?:\.\d{1,3}){3}" + _AFTER
DATE = _BEFORE + r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})" + _AFTER
#: One number; groups of four, with what follows them; or other groups that stand alone.
CARD = (_BEFORE + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3,}(?:[ -]\d{1,3})?|3\d{3}[ -]\d{6}[ -]\d{4,5}"
        r"|(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]\d))" + _AFTER)
#: Card numbers among other digits: usual layouts and beginnings.
CARD_INSIDE = (r"(?<!\d)(?=((?:[3-6]\d|2[2-7])\d{2}([ -])\d{4}\2\d{4}\2\d{4}|(?:[3-6]\d|2[2-7])\d{11,17}"
               r"|3\d{3}[ -]\d{6}[ -]\d{4,5})(?!\d))")
ANY = "|".join((EMAIL, PHONE, US_PHONE, SSN, IPV4, DATE, _behind(PHONE_WORDS) + PLAIN_PHONE + _AFTER,
                _behind(SSN_WORDS) + PLAIN_SSN + _AFTER, CARD))


def _hash(key: str, *parts: Column | str) -> Column:
    """60 bits of a keyed hash."""
    text = F.concat_ws(":", F.lit(key), *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permute(value: Column, a: Column, b: Column, key: str, tag: str) -> Column:
    """A keyed permutation of the numbers 0 to a*b - 1.

    The value is split into a quotient below ``a`` and a remainder below ``b``.
    Each step adds a keyed hash of one part to the other and swaps them; every
    step can be undone, so no two values meet.
    """
    low = F.pmod(value, b).cast("long")
    high = F.round((value - low) / b).cast("long")  # exact: the quotient has at most 10 digits
    start = F.struct(high.alias("x"), low.alias("y"), a.cast("long").alias("p"), b.cast("long").alias("q"))

    def step(s: Column, i: Column) -> Column:
        mixed = F.pmod(s["x"] + F.pmod(_hash(key, tag, i, s["y"]), s["p"]), s["p"])
        return F.struct(s["y"].alias("x"), mixed.alias("y"), s["q"].alias("p"), s["p"].alias("q"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda s: s["x"] * s["q"] + s["y"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced by ``digits``, one after the other."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(s["out"], F.when(digit, F.substring(digits, s["at"], F.lit(1))).otherwise(c)).alias("out"),
                        (s["at"] + F.when(digit, 1).otherwise(0)).alias("at"))

    return F.aggregate(F.split(layout, ""), start, put, lambda s: s["out"])


def _permute_digits(digits: Column, key: str, tag: str) -> Column:
    """A permutation of all digit strings of the same length, up to 18."""
    n = F.length(digits)
    half = F.floor(n / 2)
    power = lambda k: F.pow(F.lit(10.0), k).cast("long")
    return F.lpad(permute(digits.cast("long"), power(half), power(n - half), key, tag).cast("string"), n, "0")


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum whose last digit is 0 for a valid card number."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda a, v: a + v)


def _card(x: Column, key: str) -> Column:
    """``x`` with the card numbers in it replaced; null if no part of it has a right check digit."""
    def replaced(text: Column, card: Column) -> Column:
        digits = _digits(card)
        payload = _permute_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
        check = F.pmod(-luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10))
        return F.replace(text, card, _refill(card, F.concat(payload, check.cast("string"))))

    parts = F.concat(F.regexp_extract_all(x, F.lit(CARD_INSIDE), F.lit(1)), F.array(x))
    valid = F.filter(parts, lambda c: F.length(_digits(c)).between(13, 19) & (luhn_sum(_digits(c)) % 10 == 0))
    return F.when(F.size(valid) > 0, F.aggregate(valid, x, replaced))


def _phone(x: Column, key: str) -> Column:
    country = F.regexp_extract(x, "^" + COUNTRY, 0)
    rest = x.substr(F.length(country) + 1, F.length(x))
    return F.concat(country, _refill(rest, _permute_digits(_digits(rest), key, "phone")))


def _ssn(x: Column, key: str) -> Column:
    """Area 001 to 899 without 666, group from 01, serial from 0001."""
    area, group, serial = (F.substring(_digits(x), at, n).cast("long") for at, n in ((1, 3), (4, 2), (6, 4)))
    valid = (area.between(1, 899)) & (area != 666) & (group > 0) & (serial > 0)
    index = (area - F.when(area > 666, 2).otherwise(1)) * 99 * 9999 + (group - 1) * 9999 + serial - 1
    new = permute(index, F.lit(898), F.lit(99 * 9999), key, "ssn")
    serial, rest = F.pmod(new, F.lit(9999)) + 1, F.floor(new / 9999)
    group, area = F.pmod(rest, F.lit(99)) + 1, F.floor(rest / 99) + 1
    area = area + F.when(area >= 666, 1).otherwise(0)
    digits = F.concat(*[F.lpad(v.cast("string"), n, "0") for v, n in ((area, 3), (group, 2), (serial, 4))])
    return F.when(valid, _refill(x, digits))


def _ipv4(x: Column, key: str) -> Column:
    parts = F.transform(F.split(x, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    new = permute(value, F.lit(65536), F.lit(65536), key, "ipv4")
    text = F.concat_ws(".", *[F.pmod(F.shiftright(new, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)])
    return F.when(F.forall(parts, lambda p: p < 256), text)


def _date(x: Column, key: str) -> Column:
    """A date in ISO form or with the day first; with the month first only if it is no date otherwise."""
    day = F.regexp_replace(x, r"^(\d\d)[/.](\d\d)[/.](\d{4})$", "$3-$2-$1").try_cast("date")
    month_first = day.isNull() & x.contains("/")
    day = F.coalesce(day, F.regexp_replace(x, r"^(\d\d)/(\d\d)/(\d{4})$", "$3-$1-$2").try_cast("date"))
    since = F.datediff(day, F.lit("1900-01-01").cast("date"))
    new = F.date_add(F.lit("1900-01-01").cast("date"), (
        since - F.pmod(since, F.lit(DATE_BLOCK))
        + permute(F.pmod(since, F.lit(DATE_BLOCK)), *map(F.lit, DATE_FACTORS), key, "date")).cast("int"))
    form = lambda pattern: F.date_format(new, pattern)
    text = F.when(month_first, form("MM/dd/yyyy")).when(x.contains("/"), form("dd/MM/yyyy")).when(x.contains("."), form("dd.MM.yyyy")).otherwise(form("yyyy-MM-dd"))
    return F.when(F.year(day).between(1800, 2199), text)


def _email(x: Column, key: str) -> Column:
    name = lambda part, tag: F.lower(F.lpad(F.hex(_hash(key, tag, F.lower(part))), 15, "0"))
    local, domain = (F.substring_index(x, "@", i) for i in (1, -1))
    return F.concat(F.lit("user-"), name(F.concat(local, F.lit("@"), domain), "mailbox"), F.lit("@host-"),
                    name(domain, "domain").substr(1, 8), F.lit(".example"))


def pseudonym(x: Column, key: str) -> Column:
    """The pseudonym of one matched value; null if the value fails its checks."""
    whole = lambda pattern: x.rlike("^(?:" + pattern + ")$")
    return (F.when(x.contains("@"), _email(x, key)).when(whole(PHONE) | whole(US_PHONE) | whole(PLAIN_PHONE), _phone(x, key))
            .when(whole(SSN) | whole(PLAIN_SSN), _ssn(x, key)).when(whole(IPV4), _ipv4(x, key))
            .when(whole(DATE), _date(x, key)).otherwise(_card(x, key)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with personal data in every whole text replaced by pseudonyms.

    ``key`` is the secret that the pseudonyms depend on.  ``count_col`` names a
    new column for the number of values replaced.  Null texts stay null with a
    count of 0; empty texts, repeated rows and all other columns stay.
    """
    text, values = F.col(text_col), free_name(docs, "_found")
    found = F.when(text.rlike(r"[@\d]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    pairs = F.transform(found, lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new")))
    kept = [c for c in docs.columns if c == text_col or c.lower() != (count_col or "").lower()]
    rows = docs.select(*kept, pairs.alias(values))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(between, F.transform(values, lambda p: F.coalesce(p["new"], p["old"])),
                                     lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.coalesce(values, F.array()), lambda p: p["new"].isNotNull()))
    new_text = F.when(changed > 0, joined).otherwise(text).alias(text_col)
    counts = [changed.cast("int").alias(count_col)] if count_col else []
    return rows.select(*[new_text if c == text_col else F.col(c) for c in kept], *counts)
