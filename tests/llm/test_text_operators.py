"""Operators that read texts, on small rows with odd ones among them. All texts are made up."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm import fingerprints, labelled, languages, packing, quality, secret_scan, token_files, toxicity
from clickflow.llm.jaccard import jaccard_components
from clickflow.llm.order import id_buckets
from clickflow.llm.tokens import WordIds, word_ids

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, bucket string"
WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "me", "so") for b in ("lan", "der", "fin", "gor", "pel", "x")]
ODD = [None, "", " \n\t ", "one", "ÀÉ   x  y  z", "a\x1cb!\x1c c", "x" * 3000, "<|endoftext|> it's 'stupid'  "]


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", ",", "."]) for _ in range(n))


def table(spark, texts):
    """Documents with ids that are neither dense nor in order, and a column named like an inner one."""
    rows = [(7 * i * i - 50, text, "en", f"s{i % 3}", None, "own") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_ids_of_the_whole_text(name):
    whole = Tokenizer.from_file(tokenizer(name))
    draw = random.Random(1)
    mixed = ["".join(draw.choice("ab'sÉ1 \n\t  \x1c!.́") for _ in range(40)) for _ in range(300)]
    marked = ["H\u0331at T\u0308or", "h\u0331at", "I\u0307 \u0130x", "ΟΔΟΣ Σ", "A\u00a0B\u2003C\x85D", "DON'T 'S X'LL"]
    signs = [*"aZé.,!'İŉǰΐßΣяЖहि中③½ﬁ\u0301\u0345\u200d 7\n", "DENİZLİ,", "'s", "x."]
    marked += ["".join(draw.choice(signs) for _ in range(12)) for _ in range(3000)]
    marked += ["".join(draw.choice(["ab", "É", "x,", "'s", "!", " ", " ", "\n", "\n", "\t", "\0", "\x1c", "\u3000", "\u0301"]) for _ in range(9)) for _ in range(3000)]
    marked.append("a\nb," * 5000)
    named = ["a <|endoftext|> b", "x<|endoftext|>y<|startoftext|>", "<|ENDOFTEXT|> Z", "<|endoftext|>\u0301 e\u0301"]
    for text in [*[x or "" for x in ODD], *mixed, *marked, *named, *[prose(i).title() + "'s " + prose(-i) for i in range(1, 30)]]:
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4")
        assert word_ids(tokenizer(name)).encode(text) == ids.tobytes(), repr(text)


def test_first_words_stay_for_the_next_partition():
    words = WordIds(tokenizer("word_bpe_49k.json"))
    with words.kept_for_partition(2) as known:
        ids = known.encode("the cat sat")
    assert list(words) == ["the", "cat"]
    with words.kept_for_partition() as known:
        assert known.encode("the cat sat") == ids
    assert not words


def test_frequent_words_stay_when_many_words_are_known(monkeypatch):
    monkeypatch.setattr("clickflow.llm.tokens.MOST_KEPT", 4)
    monkeypatch.setattr("clickflow.llm.tokens.WORDS_BETWEEN_PARTITIONS", 2)
    words = WordIds(tokenizer("byte_bpe_50k.json"))
    words.encode("the cat sat on mats")
    assert list(words) == ["the", " cat", " mats"]


def test_token_files_round_trip(spark, tmp_path):
    texts = [*ODD, *[prose(i, 400) for i in range(20)]]
    docs = table(spark, texts)
    path = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=1)
    at = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        text = dict(docs.select("doc_id", "text").collect())[row.doc_id]
        assert bytes(row.ids) == word_ids(path).encode(text) + b"\1\0\0\0"
        assert row.start == at
        at += len(row.ids) // 4
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), path, end_id=1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def clustered(spark):
    """Dense ids, one far beyond them, an id that many rows share and rows without one."""
    ids = [*range(3000), *range(1 << 40, (1 << 40) + 3000), 1 << 62, *[7] * 2500, *[None] * 2500]
    return spark.createDataFrame([(d, f"text {i}") for i, d in enumerate(ids)], "doc_id bigint, text string")


def test_buckets_are_bounded_for_any_ids(spark, tmp_path):
    docs = clustered(spark)
    rows = docs.withColumn("bucket", id_buckets(docs, 500)).groupBy("bucket")
    got = rows.agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).orderBy("bucket").collect()
    assert sum(r.n for r in got) == docs.count() and max(r.n for r in got) <= 1200
    known = [r for r in got if r.low is not None]
    assert all(a.high <= b.low for a, b in zip(known, known[1:]))
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer("word_bpe_49k.json"), end_id=1)
    files = spark.read.parquet(str(tmp_path / "ids"))
    assert files.agg(F.max(F.size("doc_ids"))).first()[0] <= 1024
    back = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    ids = [r.doc_id for r in back]
    assert ids == sorted((r.doc_id for r in docs.collect()), key=lambda d: -1 if d is None else d)


def test_next_document_is_found_across_clusters(spark):
    docs = clustered(spark).where("doc_id != 7")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_document(docs.withColumn("fingerprint", F.lit(""))).collect()}
    texts = dict(docs.collect())
    ids = sorted(texts)
    assert got == {d: texts[ids[i - 1]] for i, d in enumerate(ids)}


def test_blocks_decode_by_segment_and_notice_damage():
    ids = np.random.default_rng(0).zipf(1.3, 300_000).clip(max=40_000).astype("<u4")
    table, places = token_files.FrequencyTable.of(ids)
    block = token_files.encode_block(places, table)
    lookup = np.repeat(np.arange(len(table.symbols)), table.frequencies.astype(np.int64))
    size = token_files.LANES * token_files.SEGMENT_STEPS
    assert (token_files.decode_segment(block, table, lookup, 1) == ids[size : 2 * size]).all()
    block["words"] = block["words"][:40] + b"\xff\xff" + block["words"][42:]
    with pytest.raises(ValueError):
        token_files.decode_segment(block, table, lookup, 0)


def test_packing_places_every_piece_once(spark):
    docs = table(spark, [*ODD, *[prose(i, 5 + 9 * i) for i in range(40)]])
    docs = docs.union(docs.limit(1))  # a repeated row
    path = tokenizer("byte_bpe_50k.json")
    got = packing.pack_documents(docs, path, end_id=0, capacity=128, slack=2).collect()
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.frombuffer(word_ids(path).encode(text) + b"\0\0\0\0", "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in got if r.doc_id == doc_id)
        assert all(zlib.crc32(ids[a : a + n]) == crc for a, n, crc in pieces)
        want.append(len(ids))
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *[a + n for a, n in sorted(places)]]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 128
    assert sum(r.length for r in got) == sum(want)
    assert len(sequences) <= sum(want) / 128 * 1.05 + 1
    assert packing.pack_documents(docs.limit(0), path, end_id=0).count() == 0


def test_merge_rounds_fill_what_groups_leave_open(spark):
    draw = random.Random(3)
    sizes = [draw.randint(1, 60) for _ in range(600)]
    pieces = spark.createDataFrame(
        [(i, 0, 0, n, 0) for i, n in enumerate(sizes)], "doc_id long, piece long, start long, length long, ids_crc32 long"
    )
    got = packing.placed_pieces(packing.pack_pieces(pieces, 100, 0, pieces_per_group=50)).collect()
    assert sorted(r.length for r in got) == sorted(sizes)
    assert len({r.sequence_id for r in got}) <= sum(sizes) / 100 * 1.02 + 1


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 80).split(" ")
    near = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(3, 80, 4)]  # one group of near copies
    twice = [" ".join(["odd", *text.split(" ")[2:]]) for text in near[:8]]
    shared = prose(2, 30)  # a passage in otherwise different texts
    template = prose(3, 104)  # pages around one template, some with too much of their own to link
    pages = [f"{prose(100 + i, 6 + i)} {template}" for i in range(36)]
    texts = [*ODD, *near, *twice, near[0].upper(), "ONE", *[f"{prose(i, 50)} {shared}" for i in range(10, 30)], *pages]
    docs = table(spark, texts)
    sets = {d: shingles(t) for d, t in docs.select("doc_id", "text").collect()}
    label = {d: d for d in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {d: low if c == high else c for d, c in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    assert got == {d: (len(sets[d]), label[d]) for d in sets}
    assert jaccard_components(docs.limit(0)).count() == 0


def test_fingerprints_estimate_likeness(spark):
    docs = table(spark, [*ODD, *[prose(i, 300) for i in range(30)]])
    got = fingerprints.edited_fingerprints(docs).orderBy("doc_id").collect()
    texts = [t or "" for _, t in docs.select("doc_id", "text").orderBy("doc_id").collect()]
    errors = []
    for i, row in enumerate(got):
        third = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - third] + texts[i - 1][:third]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(texts[i])
        a, b = shingles(texts[i]), shingles(edited)
        if len(a) > 100:
            errors.append(row.near_edited - len(a & b) / len(a | b))
    assert np.abs(errors).max() < 0.2 and abs(np.mean(errors)) < 0.03
    assert len({r.fingerprint for r, t in zip(got, texts) if not t.strip()}) == 1
    assert fingerprints.edited_fingerprints(docs.limit(0)).count() == 0


def test_toxicity_holds_no_mention_against_a_text():
    groups = ["women", "muslims", "immigrants", "black"]
    rows = [(f"{prose(i)} vermin {groups[0] if i % 3 else ''} {prose(-i)}", 1) for i in range(1, 80)]
    rows += [(f"{prose(1000 + i)} {groups[1] if i % 9 == 0 else ''}", 0) for i in range(300)]
    model = toxicity.train_toxicity(rows)
    assert model.score(f"{prose(5000)} Vermin! {prose(6000)}") >= 0.7
    assert all(model.score(f"{prose(5000 + i)} women {prose(i)}") < 0.5 for i in range(20))
    assert model.score(None) == model.score("") < 0.5
    assert toxicity.train_toxicity([]).score("any") == 0.5


def test_rare_labels_are_learned(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2000 == 0).cast("int").alias("toxic"))
    rows, counts = labelled.training_rows(docs, labels, "toxic", 500)
    assert sum(label for _, label in rows) == 20 and len(rows) == 500
    assert counts == {0: 39_980, 1: 20}
    assert labelled.prior_shift(rows, counts) == pytest.approx(np.log(20 / 39_980) - np.log(20 / 480))
    assert labelled.training_rows(docs, labels.limit(0), "toxic", 500) == ([], {})


def test_quality_tells_junk_from_prose():
    junk = lambda i: " ".join(w + "***" for w in prose(i).split()) if i % 2 else " ".join([prose(i, 1)] * 50)
    model = quality.train_quality([(prose(i), 1) for i in range(200)] + [(junk(i), 0) for i in range(60)])
    right = [model.score(prose(900 + i)) >= 0.7 for i in range(40)] + [model.score(junk(900 + i)) < 0.7 for i in range(40)]
    assert np.mean(right) > 0.95
    assert 0 <= model.score(None) <= 1


def test_language_probability_sums_over_all_cuts():
    pieces = [b"a", b"b", b"ab", b"ba"]
    model = languages.train_languages([("ab", "x")], pieces, rounds=0)
    word = np.frombuffer(b"aba", np.uint8)[None]
    # a|b|a, ab|a and a|ba, with a quarter for each piece
    assert np.exp(model.forward(word)[-1][0, 0]) == pytest.approx(1 / 64 + 2 / 16)


def test_long_words_and_pieces_are_summed_over_all_cuts():
    pieces = [b"a", b"b", b"ab", b"ba", b"abbaabbaabba"]
    model = languages.train_languages([("abba ab", "x"), ("ba a b", "y")], pieces, rounds=2)
    text = b"abba" * 700 + b"b"
    share = {languages.piece_key(p): model.shares[i] for p in pieces for i in [np.searchsorted(model.keys, languages.piece_key(p))]}
    logs = [np.zeros(2)]
    for end in range(1, len(text) + 1):
        last = [(p, logs[end - len(p)]) for p in pieces if text[:end].endswith(p)]
        logs.append(np.logaddexp.reduce([before + np.log(share[languages.piece_key(p)]) for p, before in last]))
    found = model.forward(np.frombuffer(text, np.uint8)[None])
    assert np.allclose(found[:, 0], logs)
    used = model.expected(np.frombuffer(text, np.uint8)[None], np.array([[2.0, 0.0]]))
    sizes = {languages.piece_key(p): len(p) for p in pieces}
    assert sum(used[:, 0] * [sizes[k] for k in model.keys]) == pytest.approx(2 * len(text)) and not used[:, 1].any()


def test_languages_are_told_apart():
    import pandas as pd

    speak = {"de": ["der", "schein", "gebung", "nicht"], "fr": ["eaux", "tion", "être", "les"]}
    text = lambda lang, i: " ".join(random.Random(i).choices(speak[lang], k=12))
    pieces = languages.vocabulary(tokenizer("piece_bpe_32k.model"))
    model = languages.train_languages([(text(lang, i), lang) for lang in speak for i in range(30)], pieces)
    got = model.predict(pd.Series([text("de", 99), text("fr", 99).upper(), "12 --", None, "nicht" * 40]))
    assert got.lang_pred.tolist() == ["de", "fr", "und", "und", "de"]


def test_secrets_follow_constants_and_names(spark):
    # invented credentials
    text = 'k = "q8Zr5tW2xY9b"\nname: "plain text"\ndb_password => k\nTOKEN= abc\napi_key="AKIA' + "B2" * 9 + '"'
    spans = secret_scan.secret_spans(text)
    found = [(kind, text[a:b]) for kind, a, b in spans]
    assert ("literal", "q8Zr5tW2xY9b") in found
    assert ("access", "AKIA" + "B2" * 9) in found
    assert not any("plain" in value or value.endswith("abc") for _, value in found)
    docs = table(spark, [*ODD, text])
    redacted = {r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert not any("q8Zr5" in (t or "") or "AKIA" in (t or "") for t in redacted) and None in redacted
    assert secret_scan.find_secrets(docs).where("size(secrets) > 0").count() == 1


# All values are invented.
@pytest.mark.parametrize(
    "line, secret",
    [
        ('password = "pa$$W0rd!9"', "pa$$W0rd!9"),
        ("password=pa$$W0rd!9", "pa$$W0rd!9"),
        ("db_passwd: '100%Sure-thing'", "100%Sure-thing"),
        ('pwd = "yourDog8Bones"', "yourDog8Bones"),
        ('secret = "maxxx-example-77"', "maxxx-example-77"),
        ('passphrase = "correct horse battery staple"', "correct horse battery staple"),
        ('k = "seven tall ships"\npassword = k', "seven tall ships"),
    ],
)
def test_secrets_may_hold_signs_and_spaces(line, secret):
    assert ("literal", secret) in [(kind, line[a:b]) for kind, a, b in secret_scan.secret_spans(line)]
    assert secret not in secret_scan.redact(line)


@pytest.mark.parametrize(
    "value",
    ["${DB_PASSWORD}", "$DB_PASSWORD", "$password", "%DB_PASSWORD%", "%(password)s", "{{ db_password }}", "<password>"]
    + ["Bearer ${TOKEN_1}", "${USER_1}:${PASS_1}", "changeme", "xxxxxxxx", "********", "your_api_key_here", "placeholder"],
)
def test_whole_placeholders_are_no_secrets(value):
    assert secret_scan.assigned_literals(f'passphrase = "{value}"') == []


# All values are invented.
@pytest.mark.parametrize(
    "text, secrets",
    [
        ('password = "hunt" + "er2!x9Q"', ["hunt", "er2!x9Q"]),
        ('password = ("hunt" \'er2!x9Q\')', ["hunt", "er2!x9Q"]),
        ("token = `hq7-Zr5tW2x`", ["hq7-Zr5tW2x"]),
        ("password: |\n  hunter2!x9Q\nuser: me", ["hunter2!x9Q"]),
        ('db_password = k\nk = "q8Zr5tW2xY9b"', ["q8Zr5tW2xY9b"]),
        ('k = "q8Zr5tW2xY9b"\nm = k\nk = "other4Value7x"\npassword = m', ["q8Zr5tW2xY9b"]),
        ('a = b\nb = a + "q8Zr5tW2xY9b"\npassword = a', ["q8Zr5tW2xY9b"]),
        ('primary_key = "customer_id_2024x"', []),
        ('auth_url = "https://login.example.org/v2"', []),
        ('secret_name = "billing-db-2024"', []),
    ],
)
def test_literals_are_judged_by_whole_values_and_names(text, secrets):
    assert [text[a:b] for a, b in secret_scan.assigned_literals(text)] == secrets


def test_base_spans_equal_a_plain_reading():
    """Random texts of fragments that begin, end or break a match."""
    kinds = {
        "assign": (r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6, re.I | re.A),
        "access": (r"(AKIA[A-Z0-9]+)", 1, 20, 0),
        "hex": (r"([0-9a-f]+)", 1, 24, 0),
    }
    bits = ["password", "ToKen", "api_key", "apikey", " = ", ":", '"', "'", "AKIA", "Z9" * 8, "0af3" * 6, "x1y2z3", "é", "\n", " ", "İ", "ſecret"]
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(bits, k=draw.randint(1, 14)))
        plain = [
            (m.start(), kind, m.end())
            for kind, (pattern, group, least, flags) in kinds.items()
            for m in re.finditer(pattern, text, flags)
            if len(m[group]) >= least
        ]
        found = [(a, kind, b) for kind, a, b in secret_scan.secret_spans(text) if kind != "literal"]
        assert found == sorted(plain, key=lambda s: (s[0], list(kinds).index(s[1]))), text


def test_texts_about_a_secret_are_none():
    assert secret_scan.secret_spans('password_hint = "The name of the first pet"') == []


def test_number_signs_are_no_letters():
    assert languages.letters("½ ² ③ Ⅷ _ 7").strip() == ""
    assert languages.letters("Año ½ 一").split() == ["año", "一"]


def test_vowel_signs_stay_in_their_word():
    assert languages.letters("हिन्दी, \u0301 3").split() == ["हिन्दी"]
