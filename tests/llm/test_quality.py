import random
import re
from collections import Counter

from vendra.llm.quality import judge, keep_good, with_counts

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def plainly(text):
    text = text or ""
    words = SPLIT.findall(text)
    seen = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if SPLIT.search(x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "\n\n", "a a a a", "a b c a b c", "é é", "x" * 100_000, "t " * 5000]
    for _ in range(150):
        few = [rng.choice(["é", "A#", "b", "c", "<d>", "e1"]) for _ in range(3)]
        words = [rng.choice([*few, f"w{rng.randrange(500)}"]) for _ in range(rng.randrange(120))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t", " \r\n"]) for w in words))
    df = spark.createDataFrame(list(enumerate(texts)), "i long, text string").withColumnRenamed("i", "n_chars")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r.n_chars: tuple(r[c] for c in names) for r in with_counts(df).collect()}
    assert got == {i: plainly(t) for i, t in enumerate(texts)}


def made_up_site():
    """A site with a footer on every page, one page copied often, and one page of footers."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    prose = lambda: " ".join(word() for _ in range(70))
    footer = [f"Footer {k}: " + prose() for k in range(3)]
    rows = [(i, f"{prose()}\n{prose()}\n{footer[i % 3]}", "site") for i in range(90)]
    copied = f"{prose()}\n{prose()}\n{prose()}"
    rows += [(100 + i, copied, "site") for i in range(60)]
    rows += [(200, "\n".join(footer), "site"), (201, "\n".join(footer), "other"), (202, "too short", "site"), (203, None, None)]
    return rows, footer


def test_boilerplate_is_rejected_and_copies_are_kept(spark):
    rows, footer = made_up_site()
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in judge(df, most_docs=20).collect()}
    assert kept == {i: i not in (200, 202, 203) for i, _, _ in rows}
    good = keep_good(df, most_docs=20)
    assert good.columns == df.columns
    texts = {r.doc_id: r.text for r in good.collect()}
    assert set(texts) == {i for i in kept if kept[i]}
    assert texts[0] == rows[0][1].removesuffix("\n" + footer[0])
    assert texts[100] == rows[90][1] and texts[201] == "\n".join(footer)


def test_pages_with_many_shared_lines_and_repeated_ones(spark):
    rng = random.Random(6)
    line = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(20))
    shared, own = [line() for _ in range(10)], [[line() for _ in range(3)] for _ in range(60)]
    rows = [(i, "\n".join([*shared, *x, shared[0]]), "many") for i, x in enumerate(own)]
    rows += [(100 + i, "\n".join([shared[0], *x, shared[0]]), "twice") for i, x in enumerate(own)]
    # Fewer different texts than the limit, though more documents.
    rows += [(200 + i, "\n".join([*shared, *own[i % 15]]), "copies") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (round(r.site_share, 6), r.kept) for r in judge(df, most_docs=20).collect()}
    assert got == {i: {0: (round(11 / 14, 6), False), 1: (0.4, True), 2: (0, True)}[i // 100] for i, _, _ in rows}
    assert {r.doc_id: r.text for r in keep_good(df, most_docs=20).collect()} == {
        i: "\n".join(own[i - 100]) if i < 200 else t for i, t, _ in rows if i >= 100
    }


def test_pages_too_short_without_their_footer_are_rejected(spark):
    rng = random.Random(7)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    footer = words(60)
    rows = [(i, f"{words(30 if i < 40 else 50)}\n{footer}", "site") for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.kept for r in judge(df).collect()} == {i: i >= 40 for i in range(80)}
    assert {r.doc_id for r in keep_good(df).collect()} == set(range(40, 80))


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b", "s")] * 2 + [(None, "a", None)], "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0, r.n_words, r.kept) for r in judge(df).collect()) == [(0, 1, False), (1, 2, False), (1, 2, False)]
    assert judge(df.limit(0)).collect() == [] and keep_good(df.limit(0)).collect() == []
