"""Personal data in texts.  All addresses and numbers here are made up for the tests."""

import random
import re

import pytest

from estrela.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(part) <= 255 for part in match.split("."))
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = [(m.start(), order, m.end(), kind) for order, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_spans_equal_the_patterns():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "-", "+", " ", "1", "25", "255", "256", "4111 1111 1111 1111", "10.0.0.1", "x@y.zz",
             "+1 (555) 010-9999", "é", "%", "_", "(", "00"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert pd.find_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "@a" * 100_000, "1." * 100_000, "+1 " * 100_000, "a.b@" * 80_000])
def test_long_runs_take_linear_time(text):
    pd.find_spans(text)


def test_terms_outside_overlap_no_span():
    text = "ab 4111 1111 1111 1111 cd x@y.zz ef"
    spans = pd.find_spans(text)
    assert [text[start:end] for _, start, end in pd.terms_outside(text, spans)] == ["ab", "cd", "ef"]
    many = "to x@y.zz " * 50_000
    assert sum(1 for _ in pd.terms_outside(many, pd.find_spans(many))) == 50_000


def test_no_pattern_is_left_after_redaction():
    rng = random.Random(9)
    parts = ["1", "41111", "4111 1111 1111 1111", "10.0.0.1", "x@y.zz", "+1 (555) 010-9999", " ", "-", ".", "@", "word"]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert not pd.find_spans(pd.redact(text))
    assert pd.redact("Write to Ann at ann@example.com now", [(9, 12, "generalised"), (13, 15, "removed")]) == (
        "Write to [NAME]  at [EMAIL] now".replace(" at ", " ", 1))


def made_up_documents():
    """Ten people write from the same address under a name; common words stand everywhere."""
    rows = [(i, f"note {i} from the desk of Zorblax at zb@example.com about w{i} things", "x") for i in range(10)]
    return rows + [(100 + i, f"note {i} from the desk about other things of the day w{i}", "x") for i in range(190)]


def test_terms_that_give_an_entity_away(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, more string")
    for row in pd.find_personal_data(docs).collect():
        texts = dict((i, text) for i, text, _ in made_up_documents())
        terms = {texts[row["doc_id"]][s["start"]:s["end"]] for s in row["more"]}
        assert terms == ({"Zorblax", "at"} if row["doc_id"] < 100 else set())
    redacted = pd.redact_documents(docs)
    assert redacted.columns == docs.columns
    texts = {row["doc_id"]: row["text"] for row in redacted.collect()}
    assert len(texts) == 200 and "Zorblax" not in "".join(texts.values()) and "@" not in "".join(texts.values())
    assert texts[100] == made_up_documents()[10][1]


def test_terms_far_from_the_entity_are_marked_in_every_text(spark):
    """Made-up letters: the name greets, the address ends the letter, and one text has the name alone."""
    filler = "and so on with the usual words of a long letter that says little " * 10
    rows = [(i, f"Zorblax greets. {filler} Zorblax ends. zb@example.com", 0) for i in range(10)]
    rows += [(10, f"Call Zorblax. {filler}", 0)] + [(11 + i, f"greets ends call {filler}", 0) for i in range(189)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    found = {row["doc_id"]: [rows[row["doc_id"]][1][s["start"]:s["end"]] for s in row["more"]]
             for row in pd.find_personal_data(docs).collect()}
    assert found == {i: ["Zorblax"] * (2 if i < 10 else i == 10) for i in range(200)}
    assert pd.redact_documents(docs).where("text like '%Zorblax%'").count() == 0


def test_joined_terms_redact_alike(spark, monkeypatch):
    """More disclosing terms than are sent to every task are joined with the texts instead."""
    rows = made_up_documents() + [(None, None, "x"), (5, "", "x"), (3, made_up_documents()[3][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, more string")
    sent = sorted(map(str, pd.redact_documents(docs).collect()))
    monkeypatch.setattr(pd, "TERMS_SENT", 0)
    assert sorted(map(str, pd.redact_documents(docs).collect())) == sent


def test_odd_rows(spark):
    rows = [(None, None, 5, "r"), (1, "", 0, "r"), (1, "", 0, "r"), (2, "to x@y.zz", 9, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, row string")
    got = sorted(tuple(row) for row in pd.redact_documents(docs).fillna(-1, "doc_id").collect())
    assert got == [(-1, None, 5, "r"), (1, "", 0, "r"), (1, "", 0, "r"), (2, "to [EMAIL]", 10, "r")]
    assert pd.redact_documents(docs.limit(0)).count() == 0
