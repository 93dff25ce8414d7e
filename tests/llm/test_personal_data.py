"""Personal data in made-up texts, against the plain patterns applied one match at a time."""

from __future__ import annotations

import random
import re

import pytest

from bourse.llm import personal_data

# Invented addresses and numbers; the card numbers are well-known test numbers.
PIECES = [
    "anna.b+c@mail.example.org", "@", "a@b", "x@y.z%q@r.s-t.u", "😀", "é", " ", "  ", ".", "-", "+", "\n", "1", "12", "4111 1111 1111 1111",
    "4111-1111-1111-1112", "3782 822463 10005", "10.0.255.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "007.000.1.0", "+49 (30) 1234-5678",
    "+1", "+1 2", "+123456789012345678", "(030) 1234 5678", "word", "%", "_",
]


def passes_luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def sure_spans(text: str | None) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [
        (m.start(), number, kind, m.end())
        for number, (kind, (pattern, rule)) in enumerate(rules.items())
        if text and (kind != "email" or "@" in text)
        for m in re.finditer(pattern, text)
        if rule(m)
    ]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def found_in(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}


def test_sure_spans_match_the_plain_patterns(spark):
    dice = random.Random(3)
    texts = ["".join(dice.choice(PIECES) for _ in range(dice.randrange(40))) for _ in range(800)] + [None, ""]
    found = found_in(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [s[:3] for s in found[i] if s[3]] == sure_spans(text), text
        # What the classifier adds overlaps nothing else.
        for start, _, end, sure in found[i]:
            if not sure:
                assert sum(s < end and start < e for s, _, e, _ in found[i]) == 1


@pytest.mark.parametrize("piece", ["a", "1", "a.", "1.", "1 ", "+1", "a@", "(", "10.0.0.1 ", "x@y.z ", "a@b.c."])
def test_very_long_texts(spark, piece):
    """Texts that would make the plain patterns try again and again, or nest too deeply."""
    text = piece * 20_000
    assert [s[:3] for s in found_in(spark, [text])[0] if s[3]] == sure_spans(text)


def test_classifier_adds_unusual_ways_of_writing(spark):
    usual = [f"Please write to person{i}@mail{i}.example.com or call +49 30 123456{i}" for i in range(10, 60)]
    unusual = ["Please write to person (at) mail [dot] example.com", "Please call (030) 1234 5678"]
    plain = ["Order 1234 5678 9012 3456 has version 1.2.3", "Look at host dot org", "In 1998 and 2004, 100 000 people"]
    found = found_in(spark, usual + unusual + plain)
    text = unusual[0]
    assert [s[1:] for s in found[50]] == [("email", len(text), False)] and text[found[50][0][0] :].startswith("person")
    assert [s[1] for s in found[51]] == ["phone"]
    assert found[52] == found[53] == found[54] == []


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a@b.c", 1), (None, "a@b.c", 1)], "doc_id long, text string, spans int")
    assert [tuple(r.spans[0]) for r in personal_data.find_personal_data(rows).collect()] == 2 * [(0, "email", 5, True)]
    assert personal_data.find_personal_data(rows.limit(0)).count() == 0
