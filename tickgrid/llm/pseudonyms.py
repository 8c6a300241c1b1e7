"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Values are found by their form, checked (card numbers by their check digit, IP
addresses by their parts, dates by the calendar) and replaced by a keyed
permutation of the same form: a Feistel network whose round function is SHA-256
of the key and the other half. The permutation depends on nothing but the value
and the key, so equal values stay equal across documents, and different values
of one form stay different. Of card and phone numbers only the digits count: one
number in several spellings gets the same new digits, each in its own spelling. A
date gets the same new day however it is written.

Everything is a column expression. Null and empty texts stay as they are, and
so do values that fail their check. Rows are changed one by one; other columns
pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Forms of values; a match is tried in this order.
FORMS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "date": r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d-])",
    "phone": (
        r"(?<![\w+])\+\d{1,3}[ .-]?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
        r"|(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
        r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\d-])"
    ),
    "personal": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])",
}
PATTERN = "|".join(f"(?:{form})" for form in FORMS.values())
#: Dates move within spans of so many days, a product of two whole numbers, of which one starts on this day.
FIRST_DAY, DAYS = "1900-01-01", (170, 430)
#: Ways to write a date, by separator; a date with slashes is read month first if it can be.
DATES = (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy"), ("/", "dd/MM/yyyy"))
#: Calling codes of one and two digits; all others have three.
CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def round_number(key: str, turn: Column, other: Column) -> Column:
    """The round function: a whole number of 60 bits."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def permuted_number(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute the whole numbers below ``sizes[0] * sizes[1]``."""
    a, b = sizes
    halves = F.struct(F.floor(value / b).cast("bigint").alias("x"), (value % b).cast("bigint").alias("y"))

    def step(s: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        x = F.when(even, (s["x"] + round_number(key, turn, s["y"])) % a).otherwise(s["x"])
        y = F.when(even, s["y"]).otherwise((s["y"] + round_number(key, turn, s["x"])) % b)
        return F.struct(x.cast("bigint").alias("x"), y.cast("bigint").alias("y"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, step, lambda s: s["x"] * b + s["y"])


def shifted(half: Column, stream: Column) -> Column:
    """Move each digit and letter within its own kind; other characters stay."""

    def move(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(stream, i % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        kinds = (("[0-9]", 48, 10), ("[a-z]", 97, 26), ("[A-Z]", 65, 26))
        out = c
        for kind, first, size in kinds:
            out = F.when(c.rlike(kind), F.char((F.ascii(c) - first + by) % size + first)).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(half, ""), move), "")


def permuted_text(value: Column, key: str) -> Column:
    """Permute the strings that have a digit or letter of the same kind at each place."""
    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(
        F.substring(value, F.lit(1), middle).alias("x"), F.substring(value, middle + 1, F.length(value)).alias("y")
    )

    def stream(turn: Column, other: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other), 512)

    def step(s: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        x = F.when(even, shifted(s["x"], stream(turn, s["y"]))).otherwise(s["x"])
        y = F.when(even, s["y"]).otherwise(shifted(s["y"], stream(turn, s["x"])))
        return F.struct(x.alias("x"), y.alias("y"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, step, lambda s: F.concat(s["x"], s["y"]))


def luhn_sum(digits: Column) -> Column:
    """The weighted sum of a card number's digits; a valid number's sum ends in 0."""

    def weight(c: Column, i: Column) -> Column:
        d = c.cast("int")
        twice = d * 2 - F.when(d > 4, 9).otherwise(0)
        return F.when((F.length(digits) - i) % 2 == 0, twice).otherwise(d)

    return F.aggregate(F.transform(F.split(digits, ""), weight), F.lit(0), lambda a, x: a + x)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def respelled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in order."""

    def spell(new: Column) -> Column:
        def change(c: Column, i: Column) -> Column:
            nth = F.length(digits_of(F.substring(value, F.lit(1), i + 1)))
            return F.when(c.rlike("[0-9]"), F.substring(new, nth, F.lit(1))).otherwise(c)

        return F.array_join(F.transform(F.split(value, ""), change), "")

    # As an element of an array the new digits are worked out once, not for every character.
    return F.transform(F.array(digits), spell)[0]


def pseudonym_card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the check digit again."""
    digits = digits_of(value)
    moved = F.array(permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), f"{key}card"))
    checked = F.transform(moved, lambda d: F.concat(d, ((10 - luhn_sum(F.concat(d, F.lit("0"))) % 10) % 10).cast("string")))
    new = respelled(value, checked[0])
    return F.when(luhn_sum(digits) % 10 == 0, new).otherwise(value)


def pseudonym_phone(value: Column, key: str) -> Column:
    """The digits after the calling code are permuted."""
    digits = digits_of(value)
    code = F.when(F.startswith(value, F.lit("+")), F.regexp_extract(digits, CALLING_CODE, 0)).otherwise(F.lit(""))
    rest = F.substring(digits, F.length(code) + 1, F.length(digits))
    return respelled(value, F.concat(code, permuted_text(rest, f"{key}phone")))


def pseudonym_address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("bigint"))
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda a, x: a * 256 + x)
    moved = permuted_number(number, (1 << 16, 1 << 16), f"{key}address")
    octets = F.transform(
        F.array(*[F.lit(k) for k in (1 << 24, 1 << 16, 1 << 8, 1)]),
        lambda k: (F.floor(moved / k) % 256).cast("string"),
    )
    return F.when(F.array_max(parts) < 256, F.array_join(octets, ".")).otherwise(value)


def pseudonym_date(value: Column, key: str) -> Column:
    """Another day of the same span of 200 years, written in the same way; years from 100 to 9799."""
    first, span = F.lit(FIRST_DAY).cast("date"), DAYS[0] * DAYS[1]

    def reading(sign: str, form: str) -> Column:
        date = F.to_date(F.try_to_timestamp(value, F.lit(form)))
        return F.when(F.contains(value, F.lit(sign)) & F.year(date).between(100, 9799), date)

    readings = [(form, reading(sign, form)) for sign, form in DATES]
    day = F.datediff(F.coalesce(*[date for _, date in readings]), first).cast("bigint")

    def moved(day: Column) -> Column:
        new = day - F.pmod(day, F.lit(span)) + permuted_number(F.pmod(day, F.lit(span)), DAYS, f"{key}date")
        return F.date_add(first, new.cast("int"))

    new, out = F.transform(F.array(day), moved)[0], value
    for form, date in reversed(readings):
        out = F.when(date.isNotNull(), F.date_format(new, form)).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that has one of the forms."""
    at = F.instr(value, "@")
    made = {
        "email": F.concat(
            permuted_text(F.substring(value, F.lit(1), at - 1), f"{key}email"), F.substring(value, at, F.length(value))
        ),
        "address": pseudonym_address(value, key),
        "date": pseudonym_date(value, key),
        "phone": pseudonym_phone(value, key),
        "personal": permuted_text(value, f"{key}personal"),
        "card": pseudonym_card(value, key),
    }
    out = value
    for form in reversed(FORMS):
        out = F.when(value.rlike(f"^(?:{FORMS[form]})$"), made[form]).otherwise(out)
    return out


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every checked value in ``text`` replaced by its pseudonym under ``key``."""
    held = "_found"
    while held in docs.columns:
        held += "_"
    found = F.regexp_extract_all(F.col(text), F.lit(PATTERN), F.lit(0))
    suspect = F.col(text).rlike("[0-9@]")
    cut = docs.withColumn(held, F.when(suspect, found))
    between = F.split(F.col(text), PATTERN, -1)
    changed = F.array_join(
        F.zip_with(
            between, F.transform(held, lambda v: pseudonym(v, key)),
            lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))),
        ),
        "",
    )
    return cut.withColumn(text, F.when(F.size(held) > 0, changed).otherwise(F.col(text))).select(*docs.columns)
