"""Pseudonyms against a plain version, and repeated lines with other line ends. All personal values are made up."""

import datetime as dt
import hashlib

import pytest

from tickgrid.llm import line_dedup, pseudonyms


def shifted(half, stream):
    out = ""
    for i, c in enumerate(half):
        by = int(stream[i % 64 * 2 : i % 64 * 2 + 2], 16)
        out += str((int(c) + by) % 10) if c.isdigit() else c
    return out


def permuted_digits(digits, key):
    x, y = digits[: len(digits) // 2], digits[len(digits) // 2 :]
    for turn in range(1, 9):
        stream = lambda other: hashlib.sha512(f"{key}|{turn}|{other}".encode()).hexdigest()
        if turn % 2 == 0:
            x = shifted(x, stream(y))
        else:
            y = shifted(y, stream(x))
    return x + y


def permuted_day(day, key):
    first = dt.date(1900, 1, 1).toordinal()
    a, b = 170, 430
    start, n = divmod(day.toordinal() - first, a * b)
    x, y = divmod(n, b)
    for turn in range(1, 9):
        draw = lambda other: int(hashlib.sha256(f"{key}|{turn}|{other}".encode()).hexdigest()[:15], 16)
        if turn % 2 == 0:
            x = (x + draw(y)) % a
        else:
            y = (y + draw(x)) % b
    return dt.date.fromordinal(first + start * a * b + x * b + y)


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def spelled(form, digits):
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in form)


@pytest.fixture(scope="module")
def changed(spark):
    def run(values):
        docs = spark.createDataFrame([(i, f"see {v}, ok") for i, v in enumerate(values)], "doc_id long, text string")
        found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "k").collect()}
        return [found[i].removeprefix("see ").removesuffix(", ok") for i in range(len(values))]

    return run


def test_one_card_in_three_spellings_gets_the_same_digits(changed):
    cards = ["4539578763621486", "4539 5787 6362 1486", "4539-5787-6362-1486"]
    new = permuted_digits(cards[0][:-1], "kcard")
    new += str((10 - luhn(new + "0")) % 10)
    assert luhn(new) == 0 and new != cards[0]
    assert changed(cards) == [spelled(c, new) for c in cards]


def test_one_phone_number_in_many_spellings_gets_the_same_digits(changed):
    phones = ["+1 (415) 555-0100", "+1-415-555-0100", "+1 415 555 0100", "(415) 555-0100", "415-555-0100"]
    new = permuted_digits("4155550100", "kphone")
    assert changed(phones) == [spelled(p, "1" * (p[0] == "+") + new) for p in phones]
    abroad = changed(["+49 30 1234 567", "+493012 34567", "+353 1 234 5678"])
    assert abroad[0] == spelled("+49 30 1234 567", "49" + permuted_digits("301234567", "kphone"))
    assert abroad[1].startswith("+49") and abroad[1] != "+493012 34567"


def test_dates_of_all_ages_and_orders_get_the_same_new_day(changed):
    day, old = permuted_day(dt.date(1980, 12, 25), "kdate"), permuted_day(dt.date(1899, 5, 5), "kdate")
    got = changed(["1980-12-25", "25.12.1980", "25/12/1980", "12/25/1980", "1899-05-05", "2250-01-31", "1980-13-45"])
    assert got[:5] == [
        day.isoformat(), day.strftime("%d.%m.%Y"), day.strftime("%d/%m/%Y"), day.strftime("%m/%d/%Y"), old.isoformat()
    ]
    assert got[5] == permuted_day(dt.date(2250, 1, 31), "kdate").isoformat() and got[6] == "1980-13-45"


def test_blank_lines_with_carriage_returns_are_no_text(spark):
    rows = [(1, "a\r\n\r\n\r\n\r\nb"), (2, "c\r\n\r\n\r\n\r\nd"), (3, "one\r\ntwo\r\n\r\nthree\r\nx"), (4, "y\none\ntwo\n\n three\t\nz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert kept[1] == rows[0][1] and kept[2] == rows[1][1] and kept[3] == rows[2][1]
    assert [line for line in kept[4].split("\n") if line] == ["y", "z"]
