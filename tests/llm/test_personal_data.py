"""Personal data against plain patterns on random texts, and at the edges. All identifiers here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from profitlens.llm.personal_data import base_spans, find_personal_data, instances, redact_documents, surroundings


def _luhn(digits: str) -> bool:
    total = 0
    for at, digit in enumerate(map(int, reversed(digits))):
        total += digit if at % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def _expected(text: str) -> list[tuple[int, int, int]]:
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and _luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(plain) for m in re.finditer(pattern, text) if holds(m[0]))


def test_spans_equal_plain_patterns_on_random_texts():
    rng = random.Random(6)
    parts = ["a", "b.", "@", "x@y.z", ".", "-", " ", "+", "(", ")", "1", "22", "255", "256", "0", "4111 1111 1111 1111", "1.2.3.4", "+84 (9) 12-345", "é", "\n", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        assert base_spans(text) == _expected(text), text


def test_surroundings_are_whole_words():
    long = "w" * 500
    text = f"one {long} 12 two (7777) {long}x"
    start = text.index("7777")
    assert surroundings(text, [(start, start + 4)]) == [("two (", ")")]
    assert surroundings(f"{long} {long} 5", [(1002, 1003)]) == [(f"{long} {long}", "")]


def test_numbers_without_words_take_linear_time():
    began = time.process_time()
    assert len(instances("12345 " * 200_000, [])) == 200_000
    assert time.process_time() - began < 20


def test_identifiers_and_numbers_of_any_length_are_found(spark):
    value = "user" + "9" * 80 + "@localhost"
    rows = [(i, f"reach me at user{i}@host{i}.example today") for i in range(8)]
    rows += [(20, f"reach me at {value} today"), (21, "0" * 5000 + "1.1.1.1"), (22, "9" * 5000 + ".1.1.1")]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[20]["spans"] == f"email:12:{12 + len(value)}" and found[20]["n_email"] == 0
    assert found[21]["n_ip"] == 1 and found[22]["n_ip"] == 0


def test_redacted_rows_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, "write to me@host.example", "a", "b", 24)], "doc_id long, text string, _hash string, text_hash string, n_chars int")
    assert [tuple(r) for r in redact_documents(rows).collect()] == [(1, "write to [email]", "a", "b", 16)]
