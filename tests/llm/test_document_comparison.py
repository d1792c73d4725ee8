"""Operators that compare documents with each other or with a benchmark, against brute force."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from estrela.llm import decontamination, exact_dedup, near_dedup, substring_dedup


def made_up_rows() -> list[tuple[int | None, str | None]]:
    """Invented documents: copies, near copies, shared passages at odd offsets, and odd rows."""
    rng = random.Random(7)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, base = prose(70), prose(300)
    rows: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One"), (5, "one two"), (None, "one two")]
    rows += [(10 + i, " ".join(prose(rng.randrange(40)) + passage + prose(rng.randrange(60)))) for i in range(20)]
    for i in range(40):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(300)] = "new"
        rows.append((50 + i, " ".join(words)))
    rows += [(100 + i, "  ".join(base)) for i in range(5)] + [(100, "  ".join(base)), (101, "another text"), (200, "x" * 100_000)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, key string, n long").repartition(4)


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


LAST = 1 << 60


def test_exact_copies(docs, rows):
    import re

    same: dict[str, list[int | None]] = {}
    for doc_id, text in rows:
        same.setdefault(re.sub(r"[ \x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = [(i, min(g, key=lambda x: LAST if x is None else x), len(g)) for g in same.values() for i in g]
    got = exact_dedup.exact_duplicates(docs, bucket_keys=3).select("doc_id", "keep_id", "group_size").collect()
    assert ordered(map(tuple, got)) == ordered(want)


def test_repeated_passages(docs, rows):
    first: dict[tuple, int] = {}
    split = [(LAST if i is None else i, (t or "").split()) for i, t in rows]
    for i, words in split:
        for j in range(len(words) - 49):
            key = tuple(words[j : j + 50])
            first[key] = min(first.get(key, LAST + 1), i)
    want = []
    for i, words in split:
        gone = {k for j in range(len(words) - 49) if first[tuple(words[j : j + 50])] < i for k in range(j, j + 50)}
        want.append((None if i == LAST else i, len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = substring_dedup.remove_repeats(docs, chunk_bytes=5_000).select("doc_id", "n_removed", "kept_text").collect()
    assert ordered(map(tuple, got)) == ordered(want)


def near_duplicate_components(rows):
    """(doc_id, size of the shingle set, component) of each row, from comparing all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words)} if 0 < len(words) < 3 else {tuple(words[i : i + 3]) for i in range(len(words) - 2)})
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root[find(i)] = find(j)
    want = []
    for i, (doc_id, _) in enumerate(rows):
        group = [rows[j][0] for j in range(len(rows)) if find(j) == find(i) and rows[j][0] is not None]
        want.append((doc_id, len(sets[i]), min(group, default=None)))
    return want


def check_components(docs, texts, **options):
    got = near_dedup.near_duplicates(docs, **options).select("doc_id", "n_shingles", "component_id").collect()
    assert ordered(map(tuple, got)) == ordered(near_duplicate_components(texts))


def test_near_duplicate_components(docs, rows):
    check_components(docs, rows)


def test_near_duplicates_far_from_the_most_central_copy(spark):
    """Invented family of one text: edited copies, copies of heavily edited copies, and ever shorter endings."""
    rng = random.Random(11)

    def edited(words, times):
        words = list(words)
        for _ in range(times):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        return words

    base = [f"w{i}" for i in range(200)]
    texts = [edited(base, rng.randrange(16)) for _ in range(120)]
    for _ in range(6):
        far = edited(base, 9)
        texts += [far] + [edited(far, rng.randrange(5)) for _ in range(4)]
    texts += [base[: 200 - 4 * i] for i in range(1, 16)] + [base[60 - 4 * i :] for i in range(4)] + [edited(base[:165], 1) for _ in range(5)]
    rng.shuffle(texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    check_components(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def test_links_inside_a_large_group_of_almost_similar_texts(spark):
    """Invented versions of one text, all just too different from each other, each with one partner that is similar enough."""
    rng = random.Random(5)

    def edited(words, times):
        words = list(words)
        for at in rng.sample(range(len(words)), times):
            words[at] = f"new{rng.randrange(10**9)}"
        return words

    base = [f"w{i}" for i in range(1000)]
    versions = [edited(base, 17) for _ in range(60)]
    texts = versions + [edited(words, 22) for words in versions]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    # Bands of one bin bring nearly all of them together.
    check_components(spark.createDataFrame(rows, "doc_id long, text string"), rows, bands=8, rows=1)


def test_corpus_loses_texts_that_share_four_fifths_of_their_five_word_shingles(spark):
    """Invented texts: a longer copy (five-word similarity 0.83), and one with scattered edits (0.78)."""
    base, other = [f"a{i}" for i in range(1000)], [f"b{i}" for i in range(1000)]
    longer = base + [f"new{i}" for i in range(200)]
    edited = [f"new{i}" if i % 40 == 20 else word for i, word in enumerate(other)]
    rows = [(i, " ".join(words)) for i, words in enumerate([base, longer, other, edited])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 2, 3]


def test_benchmark_phrases(spark, docs, rows):
    long = (rows[10][1] or "").split()
    items = [(1, " ".join(long[20:45])), (2, "ONE, two"), (3, None), (4, "absent words"), (None, "another text"), (11, " ".join(long[30:42]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    phrases = {}
    for item_id, text in items:
        words = decontamination.words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i : i + 10]), set()).add("null" if item_id is None else str(item_id))
    want = []
    for doc_id, text in rows:
        words, hit, found = decontamination.words(text), set(), set()
        for phrase, owners in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i : i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= owners
        want.append((doc_id, len(words), len(hit), ",".join(sorted(found))))
    got = [(r["doc_id"], r["n_words"], r["n_hit"], ",".join(r["items"])) for r in decontamination.contamination(docs, table).collect()]
    assert ordered(got) == ordered(want)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
    assert decontamination.contamination(docs, items).where("n_hit > 0").count() == 0


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    import corpus_pipeline

    # Made-up documents whose further columns are named like those the stages work with.
    names = ["sha256", "repeat", "gone_id", "rejected", "p_toxic", "kept", "host", "toxic_logit", "node"]
    rows = [(i, f"words of text number {i // 2} " * 9, "s", None, *[f"{n}{i}" for n in names]) for i in range(6)] + [(None, None, None, "x", *names)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, lang string, {', '.join(f'{n} string' for n in names)}")
    spark.createDataFrame([(0, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    given = set(rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        kept = [tuple(r) for r in docs.collect()]
        assert set(kept) <= given and len(set(kept)) == len(kept), name
    assert {r[0] for r in kept} == {0, 2, 4, None}


def test_texts_that_nobody_asks_for_are_left_out_early(spark):
    texts = spark.range(20_000).selectExpr("nullif(id, 7) AS id", "'some text' AS text")
    wanted = spark.range(0, 20_000, 50).selectExpr("id AS doc_id").unionByName(spark.sql("SELECT CAST(NULL AS LONG) AS doc_id"))
    found = [row.id for row in near_dedup.perhaps_wanted(texts, wanted).collect()]
    assert {*range(0, 20_000, 50), None} <= set(found) and len(found) == len(set(found)) < 3000


def test_members_outside_their_bands_largest_cluster(spark):
    members = [(1, 10), (1, 10), (1, 10), (1, 20), (1, 30), (2, 20), (2, 20)]
    homes = near_dedup.band_homes(spark.createDataFrame(members, "band long, cluster long"))
    assert [tuple(row) for row in homes.collect()] == [(1, 10, 2)]
