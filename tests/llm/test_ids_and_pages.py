"""Large ids beside missing ones stay exact in every operator, and no page is too broken to read."""

from __future__ import annotations

import time

import pytest

from biblioflow.llm import chat, html_text, jobs, packing, rows, simhash, toxicity, winnowing

BIG = 2**53 + 1


def found_ids(df, name="doc_id"):
    return {r[name] for r in df.collect()}


def test_ids_beside_missing_ones(spark):
    docs = spark.createDataFrame([(BIG, "one two three"), (None, "four"), (7, None)], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(BIG, 1), (7, 0)], "doc_id long, toxic int")
    for found in (
        packing.pack_documents(docs, jobs.tokenizer_definition()),
        simhash.near_duplicates(docs),
        toxicity.score_toxicity(docs, labels),
        winnowing.fingerprint_texts(docs),
    ):
        assert found_ids(found) == {BIG, None, 7}
        assert dict(found.dtypes)["doc_id"] == "bigint"
    pages = docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    assert found_ids(html_text.extract_text(pages), "page_id") == {BIG, None, 7}
    # Made-up chats of one turn each.
    turns = docs.selectExpr("doc_id AS conv_id", "0 AS turn", "'user' AS role", "text")
    segments = chat.format_chats(turns)
    assert found_ids(segments, "conv_id") == found_ids(chat.digest_chats(segments), "conv_id") == {BIG, None, 7}


def test_columns_named_like_the_results_give_way(spark):
    docs = spark.createDataFrame([(1, "a text", "x", 5)], "doc_id long, text string, Hashes string, b int")
    found = winnowing.fingerprint_texts(docs)
    assert found.columns == ["doc_id", "b", "hashes", "positions"] and found.first()["b"] == 5
    numbered, name = rows.with_row_id(docs.withColumnRenamed("Hashes", "_ROW"))
    assert name == "__row" and numbered.first()["_ROW"] == "x"


# Deliberately broken markup, made up for the tests.
@pytest.mark.parametrize("broken", ["<![ endif]>", "<![foo[", "<![", "<!", "<![if !IE]>", "<![CDATA[x]]>", "</", "<!-->", "<![ foo >"])
def test_malformed_declarations_do_not_stop_a_page(broken):
    page = f"<body><article><p>First words of the text.</p>{broken}<p>Last words of it.</p></article>"
    assert "First words of the text." in [b.text for b in html_text.leaf_blocks(page)]
    if broken.endswith(">"):
        assert "Last words of it." in [b.text for b in html_text.leaf_blocks(page)]
    html_text.leaf_blocks(page.replace("</article>", broken))


@pytest.mark.parametrize("tag", ["<div class='c{i}'>", "<b>", "<ul><li>", "<div></i></x>", "<svg>", "<b></i><p>"])
def test_very_many_open_tags_take_seconds(tag):
    n = 100_000
    began = time.monotonic()
    blocks = html_text.leaf_blocks("<i>" + "".join(tag.replace("{i}", str(i % 7)) + "word " for i in range(n)))
    assert time.monotonic() - began < 30
    if tag != "<svg>":
        assert sum(b.text.count("word") for b in blocks) == n
