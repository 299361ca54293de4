"""Operators that look at one text at a time, on small invented rows."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from starmart.llm import byte_bpe, licenses, pii, quality, range_coder, token_store
from starmart.llm.texts import tokenizer_file

ODD_TEXTS = [None, "", " \n\t", "a" * 3000, "é漢🙂 x\x1cy z", "It's 1234  done.\n\n", "<|endoftext|>"]


@pytest.fixture()
def odd_docs(spark):
    rows = [(i, t, "own") for i, t in enumerate([*ODD_TEXTS, "a" * 3000])] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_byte_bpe_gives_the_ids_of_the_vocabulary(spark, odd_docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_docs, path), path).collect()
    assert len(coded) == len(ODD_TEXTS) + 2
    for row in coded:
        assert row["token_ids"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    draw = random.Random(1)
    texts = ["".join(draw.choice("abcde 's\n12é漢") for _ in range(draw.randint(0, 900))) for _ in range(100)]
    encoder = byte_bpe.ByteEncoder(open(path, "rb").read())
    assert [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts)] == known.encode_ordinary_batch(texts)


def test_pieces_of_any_length_give_the_ids_of_the_vocabulary():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        rank_file = f.read()
    ranks = byte_bpe.read_ranks(rank_file)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw, encoder = random.Random(2), byte_bpe.ByteEncoder(rank_file)
    # Invented runs without a place to split, around the length where the queue takes over and far beyond it.
    letters = ("ab", "aaaab", "etaoinshrdlu", "0123456789", "é漢字a", "-=_", " \t\n")
    texts = ["".join(draw.choices(own, k=n)) for own in letters for n in (254, 255, 256, 257, 2000, 20_000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == known.encode_ordinary(text)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The four patterns as they read, without care for time."""
    out = []
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and pii.luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if right[kind]:
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_pattern_spans_equal_the_plain_patterns():
    draw = random.Random(2)
    for _ in range(5000):
        text = "".join(draw.choice("0123456789..@@ab-_% +()\n") for _ in range(draw.randint(0, 60)))
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_model_adds_spans_and_keeps_those_of_the_patterns(spark):
    # Invented personal data.
    text = "call (212) 555-0147 or write to ann [at] example dot com, not 2024-01-02 or 12,345,678; bob@example.com"
    none = "Order 4411 7788 of 2024-01-02, version 10.4.1"
    docs = spark.createDataFrame([(1, text, 5), (2, none, 5), (3, None, 5), (4, "", 5)], "doc_id long, text string, n_chars int")
    marked = {r["doc_id"]: r["pii_spans"] for r in pii.mark_documents(docs).collect()}
    assert [(s["kind"], text[s["start"] : s["end"]], s["from_pattern"]) for s in marked[1]] == [
        ("phone", "(212) 555-0147", False),
        ("email", "ann [at] example dot com", False),
        ("email", "bob@example.com", True),
    ]
    assert marked[2] == marked[3] == marked[4] == []
    clean = {r["doc_id"]: r for r in pii.redact(docs).collect()}
    assert clean[1]["text"] == "call [PHONE] or write to [EMAIL], not 2024-01-02 or 12,345,678; [EMAIL]"
    assert clean[1]["n_chars"] == len(clean[1]["text"]) and clean[3]["text"] is None
    again = pii.redact(pii.mark_documents(docs))  # a marked table keeps its marks
    assert again.columns == [*docs.columns, "pii_spans"]
    assert {r["doc_id"]: r["text"] for r in again.collect()} == {i: r["text"] for i, r in clean.items()}


def test_model_judges_spans_of_any_shape():
    model = pii.train()
    # Invented or reserved numbers and addresses.
    for kind, value in (
        ("phone", "020 7946 0958"),
        ("account", "GB29 NWBK 6016 1331 9268 19"),
        ("email", "smith [at] example.com"),
        ("email", "john.smith[at]example.com"),
    ):
        for before, after in (("", ""), ("reach them under ", " from now on"), ("so: ", ".")):
            text = before + value + after
            assert model.spans(text) == [(kind, len(before), len(before + value))], text
    for harmless in (
        "ISBN 978-3-16-148410-0 in 1234567 copies",
        "83,190,556 people on 2020-12-31 12:30:45",
        "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962",
        "2001 2002 2003 2004",
        "3.14159265358979",
        "run 1699999999 of 20240102T101112",
    ):
        assert model.spans(harmless) == [], harmless


def test_quality_model_tells_held_out_texts_apart(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("aeiounrst") for _ in range(draw.randint(2, 9)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(draw.randint(10, 80))]
        good = i % 3 > 0
        rows.append((" ".join(words) + "." if good else " | ".join(words), int(good)))
    model = quality.train(spark.createDataFrame(rows[:300], "text string, good int"))
    scores = model.score([t for t, _ in rows[300:]])
    assert ((scores >= quality.ACCEPTED) == [g == 1 for _, g in rows[300:]]).mean() > 0.95


def test_quality_scores_odd_rows_and_one_class_labels(spark, odd_docs):
    labels = spark.createDataFrame([("a b", 1), (None, 1), ("c", None)], "text string, good int")
    for rows in (labels, labels.limit(0)):
        scored = quality.score_documents(odd_docs, quality.train(rows)).collect()
        assert len(scored) == len(ODD_TEXTS) + 2 and all(0 <= r["score"] <= 1 for r in scored)


@pytest.mark.parametrize("n", [0, 1, 129, 20_000])
def test_range_coder_returns_its_ids(n):
    draw = np.random.default_rng(4)
    for ids in (draw.integers(0, 65536, n), np.zeros(n, int), draw.zipf(1.3, n) % 49408):
        block = range_coder.encode_block(ids)
        assert range_coder.decode_block(block).tolist() == ids.tolist()
    assert n < 1000 or len(range_coder.encode_block(np.arange(n) % 7)) < n // 2


def test_range_coder_reports_damage():
    block = bytearray(range_coder.encode_block(np.arange(5000) % 900))
    block[len(block) // 2] ^= 64
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode_block(bytes(block))
    with pytest.raises(ValueError, match="ids must be"):
        range_coder.encode_block(np.array([70000]))


def test_token_store_keeps_order_places_and_ids(spark, odd_docs, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    token_store.write_tokens(odd_docs.repartition(3), str(tmp_path / "ids"), path)
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    stored = sorted(token_store.read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in stored] == [None, *range(len(ODD_TEXTS) + 1)]
    place = 0
    for row, text in zip(stored, ["no id", *ODD_TEXTS, "a" * 3000]):
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert row["start"] == place
        place += len(ids)
    token_store.write_tokens(odd_docs.limit(0), str(tmp_path / "none"), path)
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_token_store_encodes_the_parts_of_words_once(monkeypatch):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    known, encoder = Tokenizer.from_str(definition), token_store.WordEncoder(definition)
    known.encode_special_tokens = True
    # Invented mixtures of letters, marks, white space and control characters.
    draw = random.Random(3)
    letters = "abzAZ019'stREvmld.,<|>\x00\x01\x1c\x7f \t\n\x85\xa0\xadéÉ\u0301ßİıſΣςﬁ漢½🙂"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(3000)] + ["tree élan", None]
    for ids, coded in zip(encoder.encode(pa.array(texts)), known.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == coded.ids
    sent, encode = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda tokenizer, own: sent.extend(own) or encode(tokenizer, own))
    encoder.encode(pa.array(["Tree, TREE. (Élan) tree's trees"]))
    assert not {"tree", "élan"} & set(" ".join(sent).lower().split()) and "trees" in " ".join(sent)


def test_licences_are_stated_or_inherited_from_the_nearest_folder(spark):
    rows = [
        ("LICENSE", "Licensed under CC BY 4.0."),
        ("a/COPYING.txt", "Some project\n\nReleased under the MIT License."),
        ("a/b/x.py", None),
        ("a/b/y.py", "Licensed under the Apache License, Version 2.0.\ncode = 1"),
        ("ab/z", ""),
        (None, "text"),
    ]
    found = {r["path"]: r for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {p: (r["license"], r["stated_in"]) for p, r in found.items()} == {
        "LICENSE": ("CC-BY-4.0", "LICENSE"),
        "a/COPYING.txt": ("MIT", "a/COPYING.txt"),
        "a/b/x.py": ("MIT", "a/COPYING.txt"),
        "a/b/y.py": ("Apache-2.0", "a/b/y.py"),
        "ab/z": ("CC-BY-4.0", "LICENSE"),
        None: (None, None),
    }


def test_close_licences_are_told_apart():
    gpl = "This program is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {}General Public License\n * as published by the Free Software Foundation; either version {}\n * of the License, or (at your option) any later version."
    bsd = licenses._BSD.replace("1.", "*").replace("2.", "*")
    stated = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        gpl.format("", 2): "GPL-2.0",
        gpl.format("", 3): "GPL-3.0",
        gpl.format("Lesser ", "3"): "LGPL-3.0",
        gpl.format("Lesser ", "2.1"): "LGPL-2.1",
        gpl.format("Affero ", 3): "AGPL-3.0",
        gpl.format("", 1): None,
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY-3.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY 2.0.": None,
        "Copyright (c) 2021 A. Author\n\n" + licenses._BSD + licenses._BSD_WARRANTY: "BSD-2-Clause",
        "Copyright (c) 2021 A. Author\n\n" + licenses._BSD + licenses._BSD_NAMES + licenses._BSD_WARRANTY: "BSD-3-Clause",
        bsd + licenses._BSD_WARRANTY: "BSD-2-Clause",
        bsd.split(":")[0]: None,
        "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "CC0 1.0 Universal: this work is dedicated to the public domain.": "CC0-1.0",
        "Three plain words about a licence, and 2 more.": None,
    }
    found = licenses.match_notices(list(stated))
    assert {text: m and m[0] for text, m in zip(stated, found)} == stated


def test_cosines_equal_a_plain_computation():
    words = lambda text: Counter(re.findall(r"[a-z0-9]+", text.lower()))
    notices = [(name, words(text)) for name, text in licenses.NOTICES]
    weight = lambda w: math.log((1 + len(notices)) / (1 + sum(w in n for _, n in notices))) + 1
    length = lambda c: math.sqrt(sum((k * weight(w)) ** 2 for w, k in c.items()))
    for text in [t for _, t in licenses.NOTICES] + ["Released under the new MIT License today", "Licensed under the Apache License, Version 2.0, by us"]:
        best = 0.0
        for part in {text, *text.split("\n")}:
            held = words(part)
            for (_, n), (_, notice) in zip(notices, licenses.NOTICES):
                heeded = [w for w in licenses.TELLING if "\n" not in notice or not w.isdigit()]
                if held and [w in held for w in heeded] == [w in n for w in heeded]:
                    best = max(best, sum(k * n[w] * weight(w) ** 2 for w, k in held.items()) / length(held) / length(n))
        found = licenses.match_notices([text])[0]
        assert abs((found[1] if found else 0) - (best if best >= licenses.MIN_COSINE else 0)) < 1e-9, text


def test_vocabulary_folder_comes_from_the_environment():
    assert tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
