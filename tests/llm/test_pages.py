"""Page texts by comparison with a neighbour, and archives that other programs wrote or that are damaged."""

from __future__ import annotations

import random

import pytest
import zstandard
from pyspark.sql import functions as F
from table_rows import data_dir

from estrela.llm import html_text, warc


def longest_common(a, b):
    """Length of the longest common subsequence, by the plain table."""
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(2000):
        a, b = rng.choices("abcdef", k=rng.randrange(12)), rng.choices("abcdxy", k=rng.randrange(12))
        left = html_text.unshared_lines(a, b)
        rest = iter(a)
        assert all(line in rest for line in left)
        assert len(a) - len(left) == longest_common(a, b)
    assert html_text.unshared_lines(["a"], None) == ["a"]


def test_comparison_finds_the_marked_articles(spark):
    """Pages whose articles aren't marked give, for most pages, the text that the mark would have given."""
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    marked = html_text.extract_text(pages).select("page_id", F.col("text").alias("marked"))
    plain = pages.withColumn("html", F.regexp_replace("html", "(</?)article", "$1div"))
    both = html_text.extract_text(plain).join(marked, "page_id")
    total, equal = both.agg(F.count("*"), F.count_if(F.col("text") == F.col("marked"))).first()
    assert total == pages.count() and equal > 0.9 * total


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<form><input><article>Body</article><p>Send</form>", "Body"),
        ('<div class="has-sidebar"><article>Body</article></div>', "Body"),
        ('<div class="post comments-open"><article>Body</article></div>', "Body"),
        ("<article><header><h1>Title</h1></header><p>Body</article>", "Title\nBody"),
        ('<article>Body</article><article class="comment">Nice</article>', "Body"),
        ('<article>Body<div class="comments"><article>Nice</article></div></article>', "Body"),
        ("<article>Body<form>Name <input></form>End</article>", "Body\nEnd"),
        ("<aside><form><article>Teaser</article></form></aside><main>Body</main>", "Body"),
    ],
)
def test_wrappers_keep_an_article(html, text):
    # Made-up pages.
    assert html_text.page_blocks(html) == (text, [])


def foreign_record(payload=b"caf\xe9", digest="", http=b"HTTP/1.0 200 OK\r\nX-Title: caf\xe9\r\n\tand more\r\n\r\n"):
    """A made-up record as another program might write it: Latin-1 and folded headers, other digests."""
    block = http + payload
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Target-URI:\r\n http://a.example/\r\n{digest}"
    return f"{head}Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_records_of_other_programs_are_read():
    import hashlib

    payload = b"caf\xe9"
    hexadecimal = hashlib.sha1(payload).hexdigest()
    for digest, given in [
        ("", None),
        (f"sha1:{hexadecimal}", warc.payload_digest(payload)),
        (f"sha256:{hashlib.sha256(payload).hexdigest()}", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        ("blake9:abc", "blake9:abc"),
    ]:
        record = warc.parse_record(foreign_record(payload, digest and f"WARC-Payload-Digest: {digest}\r\n"))
        assert (record["payload"], record["target_uri"], record["payload_digest"]) == (payload, "http://a.example/", given)
    with pytest.raises(ValueError):
        warc.parse_record(foreign_record(payload, f"WARC-Payload-Digest: sha256:{'0' * 64}\r\n"))


def test_damaged_records_are_returned_with_a_reason(spark):
    good = [warc.write_record(i, "u", b"payload %d" % i, None) for i in range(3)]
    frames = [zstandard.compress(r) for r in good]
    torn = bytearray(frames[1])
    torn[8:20] = b"\xff" * 12
    wrong = zstandard.compress(good[1].replace(b"payload 1", b"pAyload 1"))
    archives = [b"".join([frames[0], bytes(torn), frames[2]]), b"".join([frames[0], wrong, frames[2]]), b"".join(frames)[:-5], b"no archive", None, b""]
    rows = warc.read_archives(spark.createDataFrame([(a,) for a in archives], "content binary")).collect()
    assert sorted(r["record_id"] for r in rows if r["reason"] is None) == ["urn:page:0"] * 3 + ["urn:page:1"] + ["urn:page:2"] * 2
    assert len([r for r in rows if r["reason"] is not None]) == 4
    assert all(r["payload"] is None and r["record_id"] is None for r in rows if r["reason"])
