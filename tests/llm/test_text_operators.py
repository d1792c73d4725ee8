"""Operators that don't compare documents: packing, token counts, archives, page texts, personal data, quality."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import zstandard
from table_rows import data_dir

from estrela.llm import html_text, packing, personal_data, quality, token_counts, warc

# Made-up texts for the tests, odd ones included.
TEXTS = [None, "", " ", "a\tb  c!", "x<|endoftext|> y", "Été, ÿß. Σς İ!", "a" * 700, "日本語 \U0001f600 ▁▁ x", "\x00 \n\n =====", "the cat sat " * 900]


def documents(spark, texts=TEXTS):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash"), (1, "again", "clash"), (1, "again", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(3)


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(documents(spark)).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        if i == 1:
            continue
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["token_bytes"] for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 4096 for r in pieces)
        assert all(r["doc_tokens"] == len(ids) for r in pieces)


def test_pieces_lie_in_folders_of_equal_length(spark, scratch):
    folder = os.path.join(scratch, "pieces-by-length")
    packing.write_by_length(packing.pack_documents(documents(spark)), folder)
    written = spark.read.parquet(folder).collect()
    assert {f"length={r['length']}" for r in written} == {f for f in os.listdir(folder) if f.startswith("length=")}
    assert all(len(r["token_bytes"]) == 4 * r["length"] for r in written)
    assert len(written) == packing.pack_documents(documents(spark)).count()


def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r["doc_id"]: r for r in token_counts.count_tokens(documents(spark), limit=100).collect()}
    for i, text in enumerate(TEXTS):
        if i != 1:
            assert (got[i]["n_tokens"], got[i]["n_bytes"]) == (len(model.encode(text or "")), len((text or "").encode()))
            assert got[i]["over_limit"] == (got[i]["n_tokens"] > 100)


def test_archives_round_trip(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, *(f"<p>page {i} of a site</p>" * 20 for i in range(60))]
    rows = [(i, None if i == 2 else f"http://h.example/{i}\r\nX: y", h) for i, h in enumerate(html)] + [(None, "u", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = {r["record_id"]: r for r in warc.read_archives(warc.write_archives(pages, archive_bytes=20_000)).collect()}
    assert len(records) == len(rows)
    for i, h in enumerate(html):
        record = records[f"urn:page:{i}"]
        payload = (h or "").encode()
        assert (record["payload_bytes"], record["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        later = [j for j, x in enumerate(html) if (x or "") == (h or "")][-1]
        assert record["refers_to_id"] == (None if later == i else f"urn:page:{later}")
        assert record["payload"] == (payload if later == i else None)
    assert records["urn:page:none"]["record_type"] == "response"


def test_damaged_records_are_refused():
    record = warc.write_record(1, "u", b"payload", None)
    assert warc.parse_record(record)["payload"] == b"payload"
    for damaged in (record[:-5] + record[-4:], record.replace(b"payload\r", b"pAyload\r"), record.replace(b"WARC/1.1", b"HTTP/1.1")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(warc.read_archive(warc.write_archive([record])[:-3]))


def test_marked_article_and_neighbour_differencing(spark):
    # Made-up pages: one with a marked article, and a site whose pages share their furniture lines.
    marked = "<nav>menu</nav><article><h1>T &amp; t</h1><p>one\n two<br>three<p>four<aside>no</aside></article><footer>f</footer>"
    page = "<div>Top line</div><p>{}</p><div>Bottom line</div>"
    rows = [(1, "http://a.example/x", marked), (2, "http://b.example/1", page.format("first text")), (3, "http://b.example/2", page.format("second text"))]
    rows += [(4, "http://c.example/", page.format("only page")), (5, None, None), (None, "http://b.example/3", page.format("third text"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert got == {
        1: "T & t\none two three\nfour",
        2: "first text",
        3: "second text",
        4: "Top line\nonly page\nBottom line",
        5: "",
        None: "third text",
    }


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up site: copies under other query strings and paths, and a page without text between them.
    page = "<div>Top line</div><p>{}</p><div>Bottom line</div>"
    urls = ["a?x=1", "a?x=2", "a?x=3", "b", "c", "c?x=1", "d", "e"]
    texts = ["first", "first", "first", None, "second", "second", "first", "third"]
    rows = [(i, f"http://a.example/{u}", t and page.format(t)) for i, (u, t) in enumerate(zip(urls, texts))]
    rows += [(10 + i, f"http://b.example/?x={i}", page.format("only text")) for i in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert got == {i: t or "" for i, t in enumerate(texts)} | dict.fromkeys((10, 11), "Top line\nonly text\nBottom line")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<article><p class="notice">Note<p>Body</article>', "Body"),
        ('<article><p class="notice"><b>Note<div>Body</div></p>End</article>', "Body\nEnd"),
        ('<article><ul><li class="promo"><p>Buy<ul><li>now</ul><li>Body</ul></article>', "Body"),
        ('<article><dl><dt class="ad">Buy<dd>Body<dt>End</dl></article>', "Body\nEnd"),
        ('<article><table><caption class="ad">Buy<tr><td class="ad">now<td>Body<tr><td>End</table></article>', "Body\nEnd"),
        ('<article><div class="ad"><p>Buy<p>now</div><p>Body</article>', "Body"),
        ("<html><head><title>Title</title><body><article>Body</article>", "Body"),
    ],
)
def test_furniture_ends_where_html_implies_its_end_tag(html, text):
    # Made-up pages that leave out end tags.
    assert html_text.page_blocks(html) == (text, [])


def test_personal_data_patterns_and_repeats():
    # Invented addresses and numbers.
    text = "mail a.b@x.example, 10.0.0.1 and 999.1.1.1; card 4111 1111 1111 1111, call +1 (555) 010-9999."
    found = personal_data.write_spans(personal_data.pattern_spans(text))
    assert [s.split(":")[0] for s in found.split(",")] == ["email", "ip", "card", "phone"]
    model = personal_data.fit([text, f"no data 7 but {text}", "nothing 12 3"] * 20)
    for odd in (None, "", "@", "7", text, "1 " * 3000):
        base, spans = personal_data.find_spans(odd, model)
        assert set(base) <= set(spans)


def plain_spans(text):
    """Matches of the plain patterns, searched from left to right, that pass their checks."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(*m.span(), k) for k, (pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text) if good(m)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_pattern_matches_equal_the_plain_patterns():
    chance = random.Random(11)
    parts = ["a", "b_", ".", "@", "@x.y", "-", " ", "+1", "0", "00", "25", "255", "4111 1111 1111 1111", "1.1.1", "é", "(", "\n", "%"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(25))) for _ in range(20_000)] + ["a@b.cc_d@e.f", "0" * 4200 + "1.1.1.1"]
    assert [personal_data.pattern_spans(t) for t in texts] == [plain_spans(t) for t in texts]


def test_personal_data_in_very_long_runs():
    model = personal_data.fit(["call +1 555 010 9999"])
    started = time.monotonic()
    for text in ("7" * 1_000_000, "字" * 1_000_000 + " 7", "a" * 1_000_000 + "!b@c.d", "0" * 1_000_000 + ".1.1.1", "@" * 100_000):
        personal_data.find_spans(text, model)
    assert time.monotonic() - started < 60


def test_a_late_repeat_takes_the_label_of_a_clear_mention():
    # A made-up number, told by its shape at the first of its many mentions only.
    words = personal_data.chain("+15550109999 " + "so 15550109999 and " * 100)
    unary = np.zeros((personal_data.FEATURES, 5))
    unary[words.features[0, 0], 4] = 8
    beliefs = personal_data.SkipChain(unary, np.zeros((5, 5)), 3 * np.eye(5)).beliefs(words)
    assert len(beliefs) == 101 and (beliefs.argmax(axis=1) == 4).all()


def test_personal_data_of_odd_tables(spark):
    docs = documents(spark, [*TEXTS, "write to a@b.example", "+1 555 010 9999"])
    model = personal_data.train(docs)
    rows = personal_data.personal_data(docs, model).collect()
    assert len(rows) == docs.count() and sum(r["n_email"] for r in rows) == sum(r["n_phone"] for r in rows) == 1
    assert personal_data.personal_data(docs.where("false"), personal_data.train(docs.where("false"))).count() == 0


def test_quality_on_held_out_labels(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    odd = labels["doc_id"] % 2 == 1
    classifier = quality.train(docs, labels.where(odd))
    scored = quality.classify(docs.select("doc_id", "text", "source", "lang"), classifier).drop("text")
    rows = quality.judge(scored).join(labels.where(~odd), "doc_id").collect()
    bad = [r["rejected"] for r in rows if r["quality"] == 0 or r["toxic"] == 1]
    good = [r["rejected"] for r in rows if r["quality"] == 1 and r["toxic"] == 0]
    assert sum(bad) / len(bad) > 0.7
    assert sum(good) / len(good) < 0.05


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    assert packing.pack_documents(docs).count() == 0
    assert token_counts.count_tokens(docs).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages)).count() == 0
    assert html_text.extract_text(pages).count() == 0
