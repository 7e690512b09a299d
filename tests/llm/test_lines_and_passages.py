"""Line and passage removal against plain all-pairs versions on small made texts."""

from __future__ import annotations

import random

from tagcast.llm import lines, sentences

SCHEMA = "doc_id long, text string, n_chars long, gone string, pieces int, name string"


def made_lines() -> list[tuple]:
    """Invented documents of lines that repeat, differ in a word or two, or stand alone."""
    rng = random.Random(11)
    vocabulary = ["of", "the", "and", "in"] + ["".join(rng.choices("abcdé", k=4)) for _ in range(300)]
    base = [rng.sample(vocabulary, rng.randint(5, 30)) for _ in range(12)]
    docs = []
    for doc_id in range(60):
        own = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            own.append(" ".join(words))
        own.insert(rng.randint(0, len(own)), rng.choice(["", "short line", "* * *", "  "]))
        docs.append((doc_id, "\n".join(own), 7, "g", 1, "n"))
    return [*docs, (100, None, None, None, None, None), (101, "", 0, "", 0, ""), (101, "", 0, "", 0, "")]


def plain_lines(rows: list[tuple], similarity: float) -> dict[int, str | None]:
    seen: list[set[str]] = []
    out: dict[int, str | None] = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            own = set(words)
            if own:
                if not any(len(own & s) >= similarity * len(own | s) - 1e-9 for s in seen):
                    kept.append(line)
                seen.append(own)
            else:
                kept.append(line)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def test_similar_lines_match_all_pairs(spark):
    rows = made_lines()
    found = lines.without_similar_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "n_chars", "gone", "pieces", "name"]
    got = found.collect()
    assert len(got) == len(rows)
    expected = plain_lines(rows, 0.8)
    assert {r.doc_id: r.text for r in got} == expected
    assert expected != {r[0]: r[1] for r in rows}
    short = [(1, "Contents\na b c d\n\nx y z", 0, "", 0, ""), (2, "\nContents\nb a c d e\nx y\nc b a d", 0, "", 0, "")]
    assert {r.doc_id: r.text for r in lines.without_similar_lines(spark.createDataFrame(short, SCHEMA)).collect()} == {1: short[0][1], 2: "\nx y"}
    assert lines.without_similar_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sentences_join_to_the_text(spark):
    texts = ["One. Two!  Three\nfour five? six", "a " * 50 + "end", " lead\n\n\nx", "é. ü", "x" * 100_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", sentences.split_sentences("text").alias("s"))
    for r in df.collect():
        assert "".join(r.s) == r.text
        assert all(len(s.split()) <= 16 for s in r.s)


def test_later_copies_of_a_passage_go(spark):
    passage = "The first part is here. It goes on for some words! And it ends with a third sentence. "
    rows = [
        (3, "Later text. " + passage + "Own end of three.", 1, "", 0, ""),
        (1, passage + "Own end of one.", 1, "", 0, ""),
        (2, "The first part is here. Not the rest of it.", 1, "", 0, ""),
        (None, None, None, None, None, None),
        (5, "", 0, "", 0, ""),
        (6, "word " * 96 + "stop. " + "other. ", 1, "", 0, ""),
    ]
    got = {r.doc_id: r.text for r in sentences.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == "Later text. Own end of three."
    assert got[1] == rows[1][1] and got[2] == rows[2][1] and got[None] is None and got[5] == ""
    assert len(got[6].split()) < 98
    assert sentences.without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_passages_that_begin_in_mid_sentence_go(spark):
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = words(200)
    rows = [(i, f"{words(20 + i)} {passage} {words(30)}", 0, "", 0, "") for i in range(16)]
    got = {r.doc_id: r.text.split() for r in sentences.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert " ".join(got[0]) == rows[0][1]
    for i in range(1, 16):
        assert got[i][: 20 + i] == rows[i][1].split()[: 20 + i] and got[i][-30:] == rows[i][1].split()[-30:]
        assert len(got[i]) < 50 + i + 40
