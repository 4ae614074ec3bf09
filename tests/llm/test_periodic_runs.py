"""Periodic runs against a search of every period at every place."""

import random
import re

import pytest

from loadcast.llm.periodic_runs import collapse_runs, run_digests

WORDS = re.compile("[^\x20\x09-\x0d]+")


def every_run(words, least=12):
    """(start, length, period) of each run, by trying all periods, smallest first."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def looping_texts(seed):
    """Made-up texts of few different words with loops in loops, near loops, and loops that overlap."""
    rnd = random.Random(seed)
    pick = lambda k, n: [rnd.choice(["a", "b", "é", "日本", "x9"][:k]) for _ in range(n)]
    fibonacci, after = ["a"], ["a", "b"]
    for _ in range(9):
        fibonacci, after = after, after + fibonacci
    inner = ["a", "b"] * 7 + ["a"]
    out = [
        fibonacci,
        ["a", "b"] * 30 + ["b", "a"] * 30,
        ["a"] * 50,
        (inner + ["b"] * 3) * 3 + inner,
        (["a"] * 9 + ["b"] + ["a"] * 4) * 3 + ["b"] + ["a"] * 9,
        ["a"] * 11,
        ["a"] * 12,
        pick(5, 6) * 2,
    ]
    for _ in range(40):
        out.append(pick(2, rnd.randint(0, 90)))
        out.append(pick(4, 3) + pick(3, rnd.randint(1, 30)) * rnd.randint(2, 5) + pick(3, 5))
    return [rnd.choice([" ", " \n", "\t"]).join(words) for words in out]


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_and_collapsed_text(spark, seed):
    texts = [*looping_texts(seed), None, "", " \n ", "a a a " * 40 + "end", "one"]
    rows = [(i, t, "clash") for i, t in enumerate([*texts, texts[1]])]
    got = {r.doc_id: r for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        words = WORDS.findall(text or "")
        runs = every_run(words)
        assert [tuple(r) for r in got[i].runs] == runs, text
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i].n_words == len(words)


def test_longest_run_and_empty_table(spark):
    schema = "doc_id long, text string"
    tied = "a b " * 6 + "x y " + "c " * 12
    got = {r.doc_id: r for r in run_digests(spark.createDataFrame([(1, tied), (2, "no loop"), (3, None)], schema)).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 0, 12, 2, 6000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)
    assert got[3].collapsed_sha256 == got[3].runs_sha256 is not None
    assert run_digests(spark.createDataFrame([], schema)).count() == 0
