"""Rearranged texts against plain slicing, and exact round trips."""

import hashlib
import re

from loadcast.llm.fill_in_middle import fill_in_middle, restore_text, rotate

TOKEN = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, two, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or chance % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if order % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_and_restored(spark):
    base = ["", None, " ", "one", " two words \n", "été 日本語 \t x y ", "holds <S> already", "a <P <M> b", "<", "P> <M S>", "word " * 90_000]
    rows = [(i, t, "clash") for i, t in enumerate(base * 12)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3))
    got = {r.doc_id: r for r in restore_text(made.drop("text")).collect()}
    forms = set()
    for i, text, _ in rows:
        r = got[i]
        assert (r.n_tokens, r.form, r.prefix_chars, r.middle_chars, r.fim_text) == expected(i, text)
        assert r.text == (text or "")
        forms.add(r.form)
    assert forms == {"plain", "spm", "psm"}
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rotation_of_long_blocks():
    data = bytes(range(251)) * 2000
    for cut in (0, 1, 70_000, len(data) - 1, len(data)):
        buffer = bytearray(data)
        rotate(buffer, 0, cut, len(buffer))
        assert buffer == data[cut:] + data[:cut]
