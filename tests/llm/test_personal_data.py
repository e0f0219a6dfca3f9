"""All names, numbers and addresses here are made up for the tests."""

import random
import re
import time

from vendra.llm.personal_data import KINDS, find_spans, luhn, mod97, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text):
    """The certain spans by the plain patterns."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def certain(text):
    return [(s["kind"], s["start"], s["end"]) for s in find_spans(text) if s["certain"]]


def test_certain_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "Z9", "@", "@@", ".", "-", "+", " ", "é", "1.2.3.4", "255", "256", "007", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-9999", "x@y.z", "0", "\n", "(", ")"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert certain(text) == plainly(text), text


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")


def test_added_spans():
    kinds = lambda text: [(s["kind"], text[s["start"] : s["end"]]) for s in find_spans(text)]
    assert kinds("IBAN: GB82 WEST 1234 5698 7654 32.") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert kinds("call me: 030 1234567 today") == [("phone", "030 1234567")]
    assert kinds("part 030 1234567 is out of stock") == []


def test_long_runs_take_linear_time():
    start = time.time()
    for run in ("7", "a", "a.", "1.", "@", "a@", "+1", "1 ", "(030) "):
        find_spans("phone " + run * (200_000 // len(run)))
    assert time.time() - start < 20


def test_table(spark):
    rows = [(1, "mail a@b.co", "x"), (2, None, "x"), (3, "", "x"), (None, "é 10.0.0.1", "x"), (1, "mail a@b.co", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in personal_data(df).collect()]
    assert got == [(1, [("email", 5, 11)]), (2, []), (3, []), (None, [("ip", 2, 10)]), (1, [("email", 5, 11)])]
    assert personal_data(df.limit(0)).collect() == []


def test_local_numbers_are_added_outside_other_spans_only():
    """Each made-up local number either stands alone or within a longer international one."""
    alone, within = "phone 030 1234567, ", "phone +49 (030) 1234567, "
    text = (alone + within) * 50
    found = [text[s["start"] : s["end"]] for s in find_spans(text)]
    assert found == ["030 1234567", "+49 (030) 1234567"] * 50
    start = time.time()
    assert len(find_spans((alone + within) * 20_000)) == 40_000
    assert time.time() - start < 20
