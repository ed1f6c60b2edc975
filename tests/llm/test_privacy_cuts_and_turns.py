"""Personal data, cut texts and repaired conversations. All names, addresses and turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from clickflow.llm import conversations, fill_in_middle, personal_data, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD = [None, "", " ", "a@b", "x" * 20_000, "1" * 5_000, "é😀 a.b@c-d.org_e@f.gh 😀", "1.2.3.4.5.6.7.8 999.1.1.1 007.0.0.1"]


def counts(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = ((kind, m) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or ""))
    return [f"{kind}:{m.start()}:{m.end()}" for kind, m in found if counts(kind, m[0])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents full of signs that the patterns look at, with nulls, repeated rows and an extra column."""
    draw = random.Random(5)
    signs = ["@", ".", "-", " ", "+", "4", "40", "255", "a", "é", "_", "(", "4111 1111 1111 1111", "me@x.io", "<P>", "Z" * 9]
    texts = [*ODD, *["".join(draw.choice(signs) for _ in range(draw.randint(1, 80))) for _ in range(400)]]
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    path = tmp_path_factory.mktemp("documents")
    spark.createDataFrame([*rows, rows[6]], "doc_id bigint, text string, email string").write.parquet(f"{path}/documents.parquet")
    return str(path), dict(row[:2] for row in rows)


def test_personal_data_has_the_spans_of_the_plain_patterns(spark, folder):
    path, texts = folder
    rows = queries.personal_data(spark, path).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        want = plain_spans(texts[row.doc_id])
        assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == want
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert row.n_card == sum(s.startswith("card") for s in want)


def test_words_that_give_a_value_away_are_personal_too(spark):
    common = "we met the whole team in the old hall and spoke for an hour about plans".split()
    draw = random.Random(1)
    prose = lambda: " ".join(draw.sample(common, 9))
    texts = [prose() for _ in range(300)]
    texts += [f"{prose()} Marlowe {prose()} k.m@example.org {prose()}" for _ in range(4)]
    texts += [f"{prose()} Quillon f.q@example.org"] * 5  # copies are one context only
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        terms = {text[s.start : s.end] for s in found[i].personal if s.kind == "term"}
        assert terms == ({"Marlowe"} if "Marlowe" in text else set())
    safe = {r.doc_id: r.text for r in personal_data.generalise_personal_data(docs).collect()}
    assert safe[0] == texts[0] and safe[305] == texts[305].replace("f.q@example.org", "[EMAIL]")
    assert safe[300] == texts[300].replace("k.m@example.org", "[EMAIL]").replace("Marlowe", "")
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_running_totals_over_several_blocks(spark):
    row = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(2500)), lambda n: n.cast("bigint")).alias("n"))
    totals = row.select(personal_data.running_totals(F.col("n"))).first()[0]
    assert totals == [n * (n + 1) // 2 for n in range(1, 2501)]


def test_cuts_fall_between_units_and_texts_come_back(spark, folder):
    path, texts = folder
    rows = queries.fill_in_the_middle(spark, path).collect()
    forms = {"plain": 0, "psm": 0, "spm": 0}
    for row in rows:
        text = texts[row.doc_id] or ""
        ends = [0, *[m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)]]
        digest = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted(ends[h % len(ends)] for h in (h1, h2))
        form, out = "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        if h4 % 100 < 20:
            form, out = "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
            form, out, a, b = "plain", text, None, None
        lengths = (a, None if a is None else b - a)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (len(ends) - 1, form, *lengths)
        assert row.output_sha256 == hashlib.sha256(out.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        forms[form] += 1
    assert min(forms.values()) > 10


def test_boundary_index_is_exact_where_lines_break():
    text = "".join("x" * (900 * (i % 7 == 0)) + " " for i in range(3000)) + "," * 9000
    offsets = fill_in_middle.boundaries(text)
    index = fill_in_middle.BoundaryIndex(offsets)
    assert len(index.first) > 3 and [index[i] for i in range(len(offsets))] == offsets.tolist()


def cheapest(turns):
    """Cost and edits of the cheapest repair, ties to the first in the alphabet, by plain search."""
    after = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    heap = [(0, "", 0, 0)]
    while heap:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(turns) and state in (0, 3):
            return cost, edits
        new = [(cost + 3, edits + "I", at, after[r][state]) for r in "ua" if state in after[r]]
        if at < len(turns):
            role, fault = turns[at]
            more = 3 * (fault == "t")
            new.append((cost + 4, edits + "D", at + 1, state))
            if fault in "kt":
                new += [(cost + 3 + more, edits + "R", at + 1, after[r][state]) for r in "ua" if state in after[r]]
                kept = after.get(role, {}).get(state)
                new += [(cost + more, edits + "K", at + 1, kept)] if kept else []
        for entry in new:
            heapq.heappush(heap, entry)


def test_cheapest_edits_match_a_plain_search():
    draw = random.Random(2)
    for _ in range(600):
        turns = [draw.choice("suuaax") + draw.choice("kkktbd") for _ in range(draw.randint(0, 6))]
        turns = [turn for turn in turns for _ in range(draw.choice([1, 1, 1, 2]))][:6]
        runs = [(symbol, len(list(same))) for symbol, same in groupby(turns)]
        assert conversations.cheapest_edits(runs) == cheapest(turns)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Why is it dark?"),
        (1, 1, "assistant", "It is night."),
        (2, 0, "system", "Be kind."),
        (2, 3, "user", "Hello."),
        (2, 4, "user", "Hello."),
        (2, 5, "assistant", " "),
        (3, None, "assistant", "Well."),
        (3, 1, None, None),
        (3, 1, "user", "and then"),
        (None, 7, "user", "Yes."),
    ]
    turns = spark.createDataFrame([(*row, "own") for row in rows], "conv_id bigint, turn bigint, role string, text string, place string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id bigint")
    got = {r.conv_id: r for r in conversations.repair_report(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Why is it dark?", "assistant:It is night."))
    assert tuple(got[2])[1:] == (2, 1, 1, 0, 1, 11, "KKDDI", digest("system:Be kind.", "user:Hello.", "assistant:"))
    assert tuple(got[3])[1:] == (0, 1, 0, 1, 2, 11, "IKDD", digest("user:", "assistant:Well."))
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", digest())
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Yes.", "assistant:"))
    assert len(got) == 5 and conversations.repair_report(turns.limit(0), ids.limit(0)).count() == 0
