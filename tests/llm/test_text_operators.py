"""Text operators on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from biblioflow.llm import (
    chat,
    exact_dedup,
    html_text,
    jobs,
    licences,
    mixing,
    packing,
    simhash,
    toxicity,
    warc,
    winnowing,
)
from biblioflow.llm.tokens import WordTokenizer
from biblioflow.operators import lookup
from biblioflow.session import new_work_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, size int"


def documents(spark, rows):
    """Made-up documents, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, None, "k", 1) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd_rows():
    long = " ".join(f"word{i % 977}" for i in range(9000))
    return [
        (1, "one two three four", "a"), (2, "one  two\tthree\nfour", "a"), (3, None, None), (4, "", "b"), (5, " ", "b"),
        (6, long, "a"), (7, long + " more", "b"), (8, "don't 2024 x²?!", None), (8, "don't 2024 x²?!", None), (None, "no id", "c"),
    ]


def test_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer

    definition = jobs.tokenizer_definition()
    exact = Tokenizer.from_str(definition)
    texts = ["", " \n", "don't I'LL '' x²y ½ 2024", "<|endoftext|>a", "ΣΑΣ é İs 汉字 👍🏽", "a\x1cb\x85c\xa0d", "Ɓig ».' «a»", "a,b." * 50]
    for got, text in zip(WordTokenizer(definition, remember=3).encode_batch(texts), texts, strict=True):
        assert got.tolist() == exact.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, odd_rows, monkeypatch):
    for rows_per_range in (packing.ROWS_PER_RANGE, 2):
        monkeypatch.setattr(packing, "ROWS_PER_RANGE", rows_per_range)
        rows = packing.pack_documents(documents(spark, odd_rows), jobs.tokenizer_definition(), 256).collect()
        ends = Counter()
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends[r.sequence_id]
            ends[r.sequence_id] += r.length
        assert max(ends.values()) <= 256
        assert {r.doc_id for r in rows} == {i for i, _, _ in odd_rows}
        assert sum(r.piece == 0 for r in rows) == len(odd_rows)
        assert [r.length for r in rows if r.doc_id == 3] == [1]
    assert len(ends) <= sum(ends.values()) // 256 + 2


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 7 + 1), f"s{min(i % 5, 2)}") for i in range(400)] + [(900, None, None)]
    docs = documents(spark, rows)
    first, again = (mixing.mix_sources(docs).orderBy("doc_id").collect() for _ in range(2))
    assert first == again and len(first) == len(rows)
    total = sum(r["size"] for r in first)
    targets = {r.source: r.target for r in first}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in first if r.source == source) - target) <= 7
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in first)


def test_mix_follows_each_documents_odds(spark):
    docs = documents(spark, [(i, "w", "a") for i in range(8000)]).withColumn("liking", F.when(F.col("doc_id") % 2 == 0, 3).otherwise(1))
    for share, liked, other in ((0.5, 0.75, 0.25), (1.5, 2.25, 0.75)):
        copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs, (1,), share, odds="liking").collect()}
        assert sum(copies.values()) == pytest.approx(8000 * share, abs=1)
        for first, expected in ((0, liked), (1, other)):
            own = [copies[i] for i in range(first, 8000, 2)]
            assert sum(own) / len(own) == pytest.approx(expected, abs=0.03)
            assert set(own) == {int(expected), int(expected) + 1}


def test_exact_groups(spark, odd_rows, monkeypatch):
    plain = {}
    for i, t, _ in odd_rows:
        plain.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    expected = {(i, min(g)[2], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in plain.items() for _, _, i in g}
    hot = lambda rows, key: [r[0] for r in rows.select(key).distinct().collect()]
    for keys in (lookup.hot_keys, hot):
        monkeypatch.setattr(lookup, "hot_keys", keys)
        rows = exact_dedup.exact_groups(documents(spark, odd_rows).repartition(5)).collect()
        assert len(rows) == len(odd_rows)
        assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows} == expected


def test_the_smallest_id_of_the_longest_copies_stays(spark):
    least, most = -(2**63), 2**63 - 1
    rows = [(most, "a b", "x"), (least, "ab", "x"), (None, "a b", "x"), (2**53 + 1, "a b", "x"), (None, "c", "x"), (most, "d", "x"), (least, "d", "x"), (None, "e", "x")]
    found = exact_dedup.exact_groups(documents(spark, rows).repartition(4)).collect()
    kept = {(r.text_sha256[:4], r.keep_id, r.group_size) for r in found}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()[:4]
    assert kept == {(sha("ab"), 2**53 + 1, 4), (sha("c"), None, 1), (sha("d"), least, 2), (sha("e"), None, 1)}


def test_fingerprint_links_are_complete(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(-(2**63), 2**63 - 1, 12)
    prints = {int(c) ^ int(f) for c in centres for f in [0, *(1 << rng.integers(0, 62, 14)) ^ (1 << rng.integers(0, 62, 14))]}
    table = spark.createDataFrame([(p,) for p in sorted(prints)], "fp long")

    def groups(links):
        root = {p: p for p in prints}
        for a, b in links:
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        top = lambda p: p if root[p] == p else top(root[p])
        return {p: top(p) for p in prints}

    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    for crowded in (simhash.CROWDED, 1):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        links = [tuple(r) for r in simhash.close_links(table).collect()]
        assert set(links) <= set(near) and groups(links) == groups(near)


def test_near_duplicates_of_odd_rows(spark, odd_rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, odd_rows)).collect()}
    assert found[3].component_id == found[4].component_id == found[5].component_id == 3
    assert found[3].fingerprint == "0" * 16
    assert found[1].component_id == found[2].component_id == 1


def test_fingerprints_equal_a_plain_count_of_bits(spark, odd_rows):
    rows = [*odd_rows, (20, "To be or NOT to be or not TO be", "a"), (21, "É\xa0é two", "a"), (22, "alone", "a")]
    found = {(r.doc_id, r.fingerprint) for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    expected = set()
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        expected.add((i, f"{bits:016x}"))
    assert found == expected


def test_toxicity_finds_insults_and_searches_exactly(spark):
    # Made-up texts; "zounderkite" plays the insult.
    rows = [(i, f"the {i} cat sat on mat {i % 13}" + (" zounderkite you zounderkites" if i % 6 == 0 else ""), "a") for i in range(240)]
    rows += [(1000, None, "a"), (1001, "ZOUNDERKITE!", "a")]
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, rows), labels).collect()}
    assert all((score[i] >= 0.7) == (i % 6 == 0) for i in range(200, 240))
    assert score[1001] >= 0.7 > score[1000]

    rng = np.random.default_rng(1)
    examples = [(i, sorted({*rng.integers(0, 30, 6).tolist()}), None, i % 2) for i in range(1500)]
    examples = [(i, t, [1] * len(t), y) for i, t, _, y in examples]
    index = toxicity.BlockMaxIndex(rng.random(30) + 0.1, examples)
    for i, terms, counts, _ in examples[:40]:
        at, w = index.unit(terms, counts)
        cosines = []
        for j, t, c, _ in examples:
            other = dict(zip(*(x.tolist() for x in index.unit(t, c)), strict=True))
            cosines.append(0 if j == i else sum(x * other.get(a, 0) for a, x in zip(at.tolist(), w, strict=True)))
        nearest = [s for s, _ in index.nearest(terms, counts, but=i)]
        assert nearest == pytest.approx(sorted(cosines, reverse=True)[: toxicity.NEIGHBOURS], abs=1e-5)


def test_archive_gives_records_back(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a", page), (2, "http://b\r\nX: 1", page), (3, None, page), (4, "u", "small"), (5, "u", "small"), (6, "u", None)]
    path = new_work_path(spark, "archive_test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    for i, _, html in rows:
        payload = (html or "").encode()
        assert bytes(found[i].payload) == payload and found[i].payload_digest == hashlib.sha1(payload).hexdigest()
        header, http = found[i].header.split("\r\n\r\n")[:2]
        length = int(re.search(r"\r\nContent-Length: (\d+)", header)[1])
        assert length == len(http) + 4 + (len(payload) if found[i].record_type == "response" else 0)
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_main_text_of_pages(spark):
    article = "<article><h1>A &amp; B</h1><p><b>One  long\nsentence stands here.<br><p>Two.</p></article>"
    html = f"<head><title>T</title><script>'</p>'</script></head><nav><a href=/>Home</a></nav>{article}<footer>&copy; us</footer>"
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (3, "u", "<nav><a>x</a></nav>"), (None, "u", article[:-14])]
    out = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "A & B\n\nOne long sentence stands here.\n\nTwo."
    assert sorted(r.text for r in out) == ["", "", "", text, text]
    assert all(r.n_chars == len(r.text) for r in out)
    pages = [html_text.leaf_blocks(p) for p in html_text.labelled_pages()]
    field = html_text.BlockField(pages)
    assert all(field.main_blocks(p) == [b.main for b in p] for p in pages)


def test_head_ends_without_its_end_tag(spark):
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x>no</noscript><style>p {}</style>\n"
    article = "<article><h1>A walk</h1><p>One long sentence stands here.</p></article>"
    rows = [(i, "u", head + between + article) for i, between in enumerate(["", "</head><body>", "<body>"])]
    out = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in out] == ["A walk\n\nOne long sentence stands here."] * 3
    for start in ("Plain words", "<b>Plain</b> words"):
        assert [b.text for b in html_text.leaf_blocks(head + start)] == ["Plain words"]


def test_chats_come_back_from_their_text(spark):
    # Made-up turns, some of which look like the format's own marks.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST] <<</s> \\"), (2, 1, "assistant", None),
        (2, 0, None, "[IN"), (2, None, "tool</s>", "<<END>>"), (None, 0, "user", " "), (3, 0, "user", ""), (3, 0, "user", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.digest_chats(chat.format_chats(table)).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is None, t[1] or 0))
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        learnt = "".join(t or "" for _, _, r, t in own if r == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert [found[c].in_order for c in (1, 2, 3, None)] == [True, False, False, True]


def test_winnowing_keeps_rightmost_minima(spark, monkeypatch):
    texts = ["", "a", "abc" * 90, "x" * 300, " ".join(str(i * i) for i in range(150))]
    for at_once in (winnowing._AT_ONCE, 40):
        monkeypatch.setattr(winnowing, "_AT_ONCE", at_once)
        for t in texts[1:]:
            hashes = winnowing._gram_hashes(np.frombuffer(t.encode("utf-32-le"), "<u4")).tolist()
            w = min(winnowing.WINDOW, len(hashes))
            spots = sorted({max(range(i, i + w), key=lambda k: (-hashes[k], k)) for i in range(len(hashes) - w + 1)})
            assert [x.tolist() for x in winnowing.winnow(t)] == [[hashes[k] for k in spots], spots]
    shared = texts[-1][: winnowing.GRAM + winnowing.WINDOW - 1]
    assert winnowing.likeness(winnowing.winnow("left " * 40 + shared)[0], winnowing.winnow(shared + " right" * 40)[0]) > 0
    rows = spark.createDataFrame([(1, "a b", "a b"), (None, None, "")], "doc_id long, text string, other string")
    assert [r.near_other for r in winnowing.compare_texts(rows, "text", ["other"]).collect()] == [1.0, 1.0]


def test_short_texts_are_like_their_edited_copies():
    text, other = "The ferry leaves the harbour at noon, weather permitting.", "Bring two kilos of flour, salt and a good rolling pin."
    kept, _ = winnowing.winnow(text)
    assert winnowing.likeness(kept, winnowing.winnow(text[:29] + other[:28])[0]) > 0.3
    assert winnowing.likeness(kept, winnowing.winnow(other)[0]) == 0


def test_licences_equal_plain_comparison(spark, odd_rows):
    texts = ["Intro.\nReleased under the MIT license\nend", "all rights RESERVED", licences.TEMPLATES[2][1].replace(", ", ",\n"), "the rights of others"]
    rows = [*odd_rows, *((100 + i, t, "a") for i, t in enumerate(texts))]
    found = licences.find_licences(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[100 + i].licences for i in range(4)] == [["MIT"], ["All rights reserved"], ["MIT"], []]
    assert by_id[100].matches[0].dice == pytest.approx(licences.dice("Released under the MIT license", licences.TEMPLATES[0][1]))
    assert by_id[3].matches == []


def test_notices_beside_other_words(spark):
    # Made-up notices.
    header = next(t for n, t in licences.TEMPLATES if n == "GPL-3.0-or-later" and t.startswith("free")).replace("modify it", "modify\n * it").replace("either", "\n * either")
    texts = {
        "Copyright (c) 2020 Acme Corp. All rights reserved.": [("All rights reserved", "All rights reserved")],
        "This project is licensed under the MIT License - see the LICENSE file for details.": [("This project is licensed under the MIT License", "MIT")],
        "Released under the MIT License. See LICENSE for details.": [("Released under the MIT License", "MIT")],
        f"/*\n * tool.c - sorts the lines of a file by their length and date\n *\n * This program is {header}\n *\n * It is distributed in the hope that it will be useful to many.\n */": [(header[:-1], "GPL-3.0-or-later")],
        "All rights reserved. Licensed under the Apache License, Version 2.0, by us.": [("All rights reserved", "All rights reserved"), ("Licensed under the Apache License, Version 2.0", "Apache-2.0")],
        "The rights of others, and a license to the public.": [],
    }
    found = licences.find_licences(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [sorted((m.passage, m.licence) for m in r.matches) for r in found] == [sorted(x) for x in texts.values()]


def test_licences_win_over_their_relatives(spark):
    # Made-up notices, and every template's own text, alone and in a sentence.
    header = "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = [
        ("Licensed under the Mozilla Public License, Version 2.0.", "MPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        (header.format("This program", "Lesser General", "2.1"), "LGPL-2.1-or-later"),
        (header.format("This library", "General", "2"), "GPL-2.0-or-later"),
        (header.format("Toolbox", "Affero General", "3"), "AGPL-3.0-or-later"),
        *((t, n) for n, t in licences.TEMPLATES),
    ]
    rows = [(i, f"{before}{t}{after}", "a") for i, (t, _) in enumerate(texts) for before, after in (("", ""), ("Please note: ", " Thanks go to all who helped us with this small tool over so many years."))]
    found = licences.find_licences(documents(spark, rows)).collect()
    assert {(r.doc_id, *r.licences) for r in found} == {(i, n) for i, (_, n) in enumerate(texts)}


def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        packing.pack_documents(docs, jobs.tokenizer_definition()), mixing.mix_sources(docs), exact_dedup.exact_groups(docs),
        simhash.near_duplicates(docs), toxicity.score_toxicity(docs, labels), licences.find_licences(docs), winnowing.fingerprint_texts(docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages(spark, odd_rows, tmp_path):
    import corpus_pipeline

    folder = str(tmp_path)
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    documents(spark, odd_rows).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        kept[name] = out.count()
    assert kept["toxicity"] == len(odd_rows)
    assert kept["exact dedup"] == 6 and kept["SimHash near-dedup"] <= 6
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where(F.col("piece") == 0).count() > 0
    assert os.listdir(folder)
