"""Rules, shards, benchmark copies and scores on small made-up tables with odd rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from tagcast.llm import contamination, passage_quality, quality, sharding, urls

# Column names that the operators may use themselves.
EXTRA = ("x0", "size", "salt", "score", "word", "text_hash", "shard")
WORDS = [f"w{i}" for i in range(400)]


def made_docs(spark, rows):
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in EXTRA)
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], schema)


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [(None, None, None, None), (1, None, "en", "web"), (2, "", "en", None), (3, " \n\t ", None, "web"), (4, prose(4), "en", "web"), (4, prose(4), "en", "web"), (5, prose(5, 40_000), "en", "web")]


def test_counts_of_quality_rules(spark):
    looped = "a b c d e f a b c d e f g\nsame line\nsame line\n#* $x |"
    rows = {r.doc_id: r for r in quality.judge_quality(made_docs(spark, [*ODD, (6, looped, "en", "web")])).collect()}
    r = rows[6]
    # Found twice: "a b c d e" and "b c d e f", so twelve words stand in repeated windows.
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (20, 34, 4, 1, 12)
    assert r.base_failed and not r.kept
    assert all(rows[i].base_failed and rows[i].n_words == 0 for i in (None, 1, 2, 3))
    assert not rows[4].base_failed and rows[5].n_words == 40_000
    assert quality.judge_quality(made_docs(spark, [])).count() == 0


def test_outliers_are_told_from_their_group(spark):
    plain = [(i, prose(i, 80), "en", "web") for i in range(400)]
    strange = [(1000 + i, " ".join(w * 12 + "#$%" for w in prose(i, 80).split()), "en", "web") for i in range(5)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(made_docs(spark, plain + strange)).collect()}
    assert not any(kept[i] for i in range(1000, 1005))
    assert sum(kept[i] for i in range(400)) > 380


def test_rare_groups_are_judged_by_wider_ones(spark):
    strange = lambda i: " ".join(w + "#$%" for w in prose(i, 80).split())
    plain = [(i, prose(i, 80), "en", "web") for i in range(300)] + [(i, prose(i, 80), "de", f"s{i % 3}") for i in range(300, 330)]
    rare = [(1000, strange(1), "de", "s1"), (1001, strange(2), None, None), (1002, strange(3), "en", "small"), (1003, prose(4, 80), None, "web")]
    rows = {r.doc_id: r for r in quality.judge_quality(made_docs(spark, plain + rare)).collect()}
    assert len(rows) == len(plain + rare) and all(r.distance is not None for r in rows.values())
    assert [rows[i].kept for i in range(1000, 1004)] == [False, False, False, True]
    assert sum(rows[i].kept for i in range(330)) > 310


def test_longest_url_rule_wins(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "http://A.Example.COM/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/a": ("x.net", "/es/a", "net/es/", "block"),
        "http://x.net/ES/a#/fr/": ("x.net", "/ES/a", None, "allow"),
        "http://net": ("net", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h", "p") for i, u in enumerate(cases)], "page_id long, url string, host string, path string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert found == dict(enumerate(cases.values()))
    assert urls.judge_urls(pages.limit(0)).count() == 0


@pytest.mark.parametrize("shards", [1, 7, 8])
def test_shards_hold_equal_counts(spark, shards):
    rows = [*ODD, *[(i, "same text", "en", "web") for i in range(10, 400)], *[(None, "same text", None, None)] * 200]
    found = sharding.assign_shards(made_docs(spark, rows), shards).collect()
    counts = Counter(r.shard for r in found)
    assert len(found) == len(rows) and set(counts) == set(range(shards)) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(shards) for i in range(counts[s])]
    sizes = Counter((r.doc_id, r["size"], r.text_crc32) for r in found)
    assert sizes == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sharding.assign_shards(made_docs(spark, []), shards).count() == 0


def test_benchmark_copies_are_found(spark):
    item = prose(77, 30)
    edited = item.split()
    edited[7], edited[19] = "other", "words"
    rows = [*ODD, (20, f"{prose(1)} {item} {prose(2)}", "en", "web"), (21, f"{prose(3)} {' '.join(edited)}", "en", "web"), (22, " ".join(item.split()[:8]) + " " + prose(9), "en", "web")]
    benchmark = spark.createDataFrame([(1, item, "s"), (1, item, "s"), (2, None, "s"), (None, item, "s"), (3, "", "s"), (4, "too short", "s")], "item_id long, text string, score string")
    found = contamination.contaminated(made_docs(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(20, 1), (21, 1)]
    assert {r.doc_id: r.score for r in found}[20] == 1
    assert contamination.contaminated(made_docs(spark, rows), benchmark.limit(0)).count() == 0
    assert contamination.contaminated(made_docs(spark, []), benchmark).count() == 0


def test_much_copied_edits_are_found_beside_a_whole_copy(spark):
    item = prose(78, 40)
    edited = " ".join("other" if i % 8 == 7 else w for i, w in enumerate(item.split()))
    rows = [(1, f"{prose(1)} {item}", "en", "web"), *[(i, f"{prose(i)} {edited} {prose(-i)}", "en", "web") for i in range(2, 16)]]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.score for r in contamination.contaminated(made_docs(spark, rows), benchmark).collect()}
    assert set(found) == set(range(1, 16)) and found[1] == 1 and all(0.7 < found[i] < 0.85 for i in range(2, 16))


def plain_alignment(item: list[str], words: list[str]) -> float:
    """Smith-Waterman over the whole text, cell by cell."""
    above, best = [0] * (len(words) + 1), 0
    for a in item:
        now = [0]
        for j, b in enumerate(words):
            now.append(max(0, above[j] + (1 if a == b else -1), above[j + 1] - 1, now[j] - 1))
        above, best = now, max(best, *now)
    return best / len(item)


def test_edited_copies_match_alignment_of_all_pairs(spark):
    items = {i: prose(500 + i, 20 + 3 * i).split() for i in range(8)}
    rows = []
    for doc_id in range(96):
        rng = random.Random(doc_id)
        copy = list(items[doc_id % 8])
        if doc_id % 3 == 0:  # evenly spread
            copy = ["other" if i % (4 + doc_id % 2) == 3 else w for i, w in enumerate(copy)]
        elif doc_id % 3 == 1:
            copy = ["other" if rng.random() < 0.25 else w for w in copy]
        else:
            copy = [x for w in copy for x in ([w, "added"] if rng.random() < 0.2 else [] if rng.random() < 0.1 else [w])]
        rows.append((doc_id, f"{prose(-doc_id)} {' '.join(copy)} {prose(doc_id)}", "en", "web"))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(made_docs(spark, rows), benchmark).collect()}
    expected = {(d, i) for d, text, *_ in rows for i, words in items.items() if plain_alignment(words, text.split()) >= 0.5}
    assert len(expected) > 60 and found <= expected and len(found) >= 0.95 * len(expected)


def test_stock_phrases_seed_no_pairs(spark):
    stock = prose(900, 14)
    benchmark = spark.createDataFrame([(i, f"{stock} {prose(1000 + i, 10)}") for i in range(150)], "item_id long, text string")
    # "apart from it" is in no item, so the first document shares nothing but the phrase.
    rows = [(1, f"{prose(1)} {stock} apart from it {prose(2)}", "en", "web"), (2, f"{prose(3)} {stock} {prose(1007, 10)} {prose(4)}", "en", "web")]
    found = contamination.contaminated(made_docs(spark, rows), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in found] == [(2, 7, 1)]


def test_scores_of_documents_not_learnt_from(spark):
    good = [(i, prose(i, 150), "en", "web") for i in range(150)]
    bad = [(i, " ".join(["BUY now!!! $$$"] * 50), "en", "web") for i in range(150, 300)]
    labels = spark.createDataFrame([(i, int(i < 150), "s") for i in range(300)] + [(None, 1, "s"), (3, None, "s")], "doc_id long, quality int, text string")
    docs = made_docs(spark, [*good, *bad])
    model = passage_quality.fit_quality(docs, labels)
    held_out = [r for r in passage_quality.score_quality(docs, model).collect() if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in held_out) and len(held_out) > 30
    assert all(r.predicted == (r.doc_id < 150) for r in held_out)
    odd = passage_quality.score_quality(made_docs(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert passage_quality.score_quality(made_docs(spark, []), model).count() == 0


def test_random_letters_are_no_good_text(spark):
    """Made-up texts: words of syllables are good, symbols are bad; words of random letters were never labelled."""
    syllables = ["ta", "ren", "mo", "sil", "ver", "ing", "con", "the", "lo", "ma"]

    def words(seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(200))

    rows = [(i, words(i) if i < 150 else f"{words(i)[:200]} {'$#*| ' * 40}", "en", "web") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    model = passage_quality.fit_quality(made_docs(spark, rows), labels)
    fresh = [words(1000 + i) for i in range(20)]
    unread = [passage_quality.scramble(t.encode()).decode() for t in fresh]
    asked = made_docs(spark, [(i, t, None, None) for i, t in enumerate([*fresh, *unread])])
    scores = {r.doc_id: r.score for r in passage_quality.score_quality(asked, model).collect()}
    assert min(scores[i] for i in range(20)) > 0.7 and max(scores[i] for i in range(20, 40)) < 0.3


def test_without_labels_every_text_scores_one_half(spark):
    model = passage_quality.fit_quality(made_docs(spark, ODD), spark.createDataFrame([(None, 1), (4, None)], "doc_id long, quality int"))
    assert {r.score for r in passage_quality.score_quality(made_docs(spark, ODD), model).collect()} == {0.5}
