"""Format-preserving pseudonyms for personal data in text.

Card numbers, phone numbers, bank account numbers, social security numbers,
IP addresses, email names and dates are found by pattern, checked (check
digits, ranges, real calendar days) and replaced by another valid value of the
same format.  The replacement is a keyed permutation, a Feistel network over
the value, so equal values get equal pseudonyms in every document, different
values stay different, and nothing has to be stored or joined.

Everything is built from Spark's own expressions; a document is read once and
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9](?:[A-Za-z0-9-]*+\.)++[A-Za-z]{2,}"
# Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers end at their country's length; those of other countries as late as possible."""
    known = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        end = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        known.append(rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{end}")
    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed})[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d{{2}})(?:{'|'.join(known)}|{other})(?![A-Za-z0-9])"


IBAN = _iban_pattern()
IPV4 = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
ISO_DATE = r"(?<![\d/.-])\d{4}(?:-\d{2}-|/\d{2}/|\.\d{2}\.)\d{2}(?![/-]?\d|\.\d)"
YEAR_LAST_DATE = r"(?<![\d/.-])\d{2}(?:-\d{2}-|/\d{2}/|\.\d{2}\.)\d{4}(?![/-]?\d|\.\d)"
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d-])(?:\d{13,19}|(?:\d{4}[ -]){3}\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])"
LOCAL_PHONE = r"(?<![\d+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])"
# International numbers have 8 to 15 digits in groups of any length.  After the
# eighth, a space ends the number if six digits stand before it or another value follows.
PHONE = (
    r"(?<![\d+])\+(?:1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\d(?:[ .-]?\(?\d\)?){7}"
    rf"(?:(?:[.-]|(?<!\d{{6}}) (?!{'|'.join((IPV4, ISO_DATE, YEAR_LAST_DATE, SSN, CARD, LOCAL_PHONE))}))?\(?\d\)?){{0,7}})(?![\d-])"
    rf"|{LOCAL_PHONE}"
)

# Dates from 1900-01-01 to 2099-12-31 are 73,049 = 17 * 4,297 days.
FIRST_DAY = "1900-01-01"
DAY_FACTORS = (17, 4297)
# Enough repeats to find a day of the wanted part of the month.
DAY_TRIES = 100


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest(key: str, kind: str, step: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), other.cast("string")), 512)


def permute_pair(key: str, kind: str, left: Column, right: Column, n_left: Column, n_right: Column) -> Column:
    """Permute the pairs (left < n_left, right < n_right); returns a struct of l and r.

    Each round adds a keyed hash of one part to the other, so every round, and
    with it the whole, can be undone."""

    def step(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        other = F.when(even, state.r).otherwise(state.l)
        number = F.conv(F.substring(_digest(key, kind, i, other), 1, 14), 16, 10).cast("long")
        return F.struct(
            F.when(even, (state.l + number) % n_left).otherwise(state.l).alias("l"),
            F.when(even, state.r).otherwise((state.r + number) % n_right).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Permute the digit strings of one length (2 to 18 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    pair = permute_pair(
        key, kind, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), power(half), power(rest)
    )
    return _let(pair, lambda p: F.concat(F.lpad(p.l.cast("string"), half, F.lit("0")), F.lpad(p.r.cast("string"), rest, F.lit("0"))))


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def fill_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by those of ``digits``."""
    place = lambda i: F.length(only_digits(F.substring(shape, F.lit(1), i + 1)))
    return F.array_join(
        F.transform(
            F.split(shape, ""), lambda c, i: F.when(c.rlike("^[0-9]$"), F.substring(digits, place(i), F.lit(1))).otherwise(c)
        ),
        "",
    )


def luhn_sum(digits: Column) -> Column:
    """Sum of digits with every second one, from the last but one, doubled and reduced."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: _doubled(c.cast("int"), i % 2 == 1))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))


def _doubled(digit: Column, wanted: Column) -> Column:
    twice = digit * 2
    return F.when(wanted, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)


def _card(key: str, found: Column) -> Column:
    def replaced(digits: Column) -> Column:
        payload = permute_digits(key, "card", F.substring(digits, F.lit(1), F.length(digits) - 1))
        checked = _let(payload, lambda p: F.concat(p, ((10 - luhn_sum(F.concat(p, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0, fill_digits(found, checked)).otherwise(found)

    return _let(only_digits(found), replaced)


def _phone(key: str, found: Column) -> Column:
    """The first digit stays: it is the zone of an international number."""

    def replaced(digits: Column) -> Column:
        rest = permute_digits(key, "phone", F.substring(digits, F.lit(2), F.length(digits) - 1))
        valid = F.length(digits).between(8, 15)
        return F.when(valid, fill_digits(found, F.concat(F.substring(digits, 1, 1), rest))).otherwise(found)

    return _let(only_digits(found), replaced)


def _ssn(key: str, found: Column) -> Column:
    """Areas 001 to 899 but 666, groups 01 to 99 and serials 0001 to 9999 are valid."""
    area, group, serial = (F.split(found, "-")[i].cast("long") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    left = area - F.when(area > 666, 2).otherwise(1)
    pair = permute_pair(key, "ssn", left, (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999))

    def text(p: Column) -> Column:
        number = p.l + F.when(p.l >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", number, F.floor(p.r / 9999) + 1, p.r % 9999 + 1)

    return F.when(valid, _let(pair, text)).otherwise(found)


def _ip(key: str, found: Column) -> Column:
    part = lambda i: F.split(found, r"\.")[i].cast("long")
    valid = F.forall(F.split(found, r"\."), lambda x: x.cast("int") <= 255)
    size = F.lit(65536)
    pair = permute_pair(key, "ip", part(0) * 256 + part(1), part(2) * 256 + part(3), size, size)
    text = lambda p: F.format_string("%d.%d.%d.%d", F.floor(p.l / 256), p.l % 256, F.floor(p.r / 256), p.r % 256)
    return F.when(valid, _let(pair, text)).otherwise(found)


def _permute_day(key: str, day: Column) -> Column:
    """Permute days counted from FIRST_DAY, days after the 12th among themselves.

    So a date that can only be month-first stays one, and no two dates are
    written alike.  The permutation is repeated until it meets such a day."""
    left, right = DAY_FACTORS
    late = lambda x: F.dayofmonth(F.date_add(F.lit(FIRST_DAY).cast("date"), x.cast("int"))) > 12

    def step(state: Column, _: Column) -> Column:
        pair = permute_pair(key, "date", F.floor(state.day / right), state.day % right, F.lit(left), F.lit(right))
        moved = _let(pair, lambda p: p.l * right + p.r)
        found = _let(moved, lambda m: F.struct(m.alias("day"), (late(m) == late(day)).alias("done")))
        return F.when(state.done, state).otherwise(found)

    start = F.struct(day.alias("day"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(DAY_TRIES)), start, step, lambda s: s.day)


def _date(key: str, found: Column, order: tuple[str, str, str], otherwise: Column | None = None) -> Column:
    """Replace a date written in this order; ``otherwise`` is the result if it is none."""
    separator = F.substring(found, 5 if order[0] == "yyyy" else 3, 1)
    parts = F.split(found, "[-/.]")
    iso = F.concat_ws("-", *(parts[order.index(x)] for x in ("yyyy", "MM", "dd")))

    def replaced(day: Column) -> Column:
        moved = _let(_permute_day(key, day), lambda d: F.date_add(F.lit(FIRST_DAY).cast("date"), d.cast("int")))
        text = _let(moved, lambda d: F.concat_ws("-", *(F.date_format(d, x) for x in order)))
        valid = day.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1)
        return F.when(valid, F.replace(text, F.lit("-"), separator)).otherwise(found if otherwise is None else otherwise)

    return _let(F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long"), replaced)


def _year_last_date(key: str, found: Column) -> Column:
    """Day-first, or month-first if that is no calendar date."""
    return _date(key, found, ("dd", "MM", "yyyy"), _date(key, found, ("MM", "dd", "yyyy")))


def _remainder_97(text: Column) -> Column:
    """An account number's letters as numbers (A is 10), modulo 97."""
    values = F.transform(F.split(text, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    step = lambda a, x: F.when(x > 9, (a * 100 + x) % 97).otherwise((a * 10 + F.coalesce(x, F.lit(0))) % 97)
    return F.aggregate(values, F.lit(0), step)


def _iban(key: str, found: Column) -> Column:
    """Country and bank letters stay; the digits are permuted and the check digits made anew."""

    def replaced(plain: Column) -> Column:
        country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain) - 4)

        def new(digits: Column) -> Column:
            # at most 18 digits fit one permutation; longer accounts keep their first ones
            kept = F.greatest(F.length(digits) - 18, F.lit(0))
            moved = F.concat(
                F.substring(digits, F.lit(1), kept),
                permute_digits(key, "iban", F.substring(digits, kept + 1, F.length(digits) - kept)),
            )
            filled = fill_digits(account, moved)
            check = lambda a: F.lpad((98 - _remainder_97(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0")
            return _let(filled, lambda a: _fill_account(found, F.concat(country, check(a), a)))

        valid = (_remainder_97(F.concat(account, F.substring(plain, 1, 4))) == 1) & F.length(plain).between(15, 34)
        enough = F.length(only_digits(account)) >= 2
        return F.when(valid & enough, _let(only_digits(account), new)).otherwise(found)

    return _let(F.replace(found, F.lit(" "), F.lit("")), replaced)


def _fill_account(shape: Column, plain: Column) -> Column:
    place = lambda i: F.length(F.replace(F.substring(shape, F.lit(1), i + 1), F.lit(" "), F.lit("")))
    return F.array_join(
        F.transform(F.split(shape, ""), lambda c, i: F.when(c == " ", c).otherwise(F.substring(plain, place(i), F.lit(1)))), ""
    )


def shift_characters(text: Column, digest: Column) -> Column:
    """Move letters and digits within their own alphabets by the bytes of a hash."""

    def moved(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(digest, (i % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        turn = lambda first, size: F.char(F.lit(first) + (F.ascii(c) - first + by) % size)
        return (
            F.when(c.rlike("^[a-z]$"), turn(97, 26)).when(c.rlike("^[A-Z]$"), turn(65, 26)).when(c.rlike("^[0-9]$"), turn(48, 10))
        ).otherwise(c)

    return F.when(text == "", text).otherwise(F.array_join(F.transform(F.split(text, ""), moved), ""))


def _email(key: str, found: Column) -> Column:
    """The name before the @ is permuted character by character; the domain stays."""
    name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    half = F.floor(F.length(name) / 2).cast("int")

    def step(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        digest = _digest(key, "email", i, F.lower(F.when(even, state.r).otherwise(state.l)))
        return F.struct(
            F.when(even, shift_characters(state.l, digest)).otherwise(state.l).alias("l"),
            F.when(even, state.r).otherwise(shift_characters(state.r, digest)).alias("r"),
        )

    start = F.struct(
        F.substring(name, F.lit(1), half).alias("l"), F.substring(name, half + 1, F.length(name) - half).alias("r")
    )
    pair = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)
    return _let(pair, lambda p: F.concat(p.l, p.r, F.lit("@"), domain))


# In the order in which they are tried at each place of a text.
KINDS: list[tuple[str, Callable[[str, Column], Column]]] = [
    (EMAIL, _email),
    (IBAN, _iban),
    (IPV4, _ip),
    (ISO_DATE, lambda key, found: _date(key, found, ("yyyy", "MM", "dd"))),
    (YEAR_LAST_DATE, _year_last_date),
    (SSN, _ssn),
    (PHONE, _phone),
    (CARD, _card),
]


def any_kind() -> str:
    """One pattern for all kinds.

    Most places of a text can start no match: the middle of a word and any
    letter for kinds that start with a digit, plus sign or bracket.  A check
    in front of each part skips them."""
    words, numbers = [], []
    for pattern, _ in KINDS:
        (words if pattern in (EMAIL, IBAN) else numbers).append(pattern)
    return rf"(?<![\w.%+-])(?:{'|'.join(words)})|(?=[0-9+(])(?:{'|'.join(numbers)})"


def pseudonym(key: str, found: Column) -> Column:
    """The pseudonym of one matched value; the value itself if it isn't valid."""
    result = found
    for pattern, replace in reversed(KINDS):
        result = F.when(found.rlike(f"^(?:{pattern})$"), replace(key, found)).otherwise(result)
    return result


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """docs with personal data in ``column`` replaced by keyed pseudonyms.

    Other columns and all rows stay as they are, repeated rows included.  Null
    and empty texts stay null and empty.  Numbers that fail their check
    (Luhn, modulo 97, octet and calendar ranges) are ordinary text and stay."""
    text = F.col(column)
    pattern = F.lit(any_kind())
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, any_kind(), -1)
    pieces = F.zip_with(between, F.transform(found, lambda v: pseudonym(key, v)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return docs.withColumn(column, F.when(text.rlike("[0-9@]"), F.array_join(pieces, "")).otherwise(text))
