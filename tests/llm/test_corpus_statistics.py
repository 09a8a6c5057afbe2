"""Phrases, repeated passages and source differences against brute-force versions.

All texts below are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tutorstar.llm import phrases, source_audit, substring_dedup
from tutorstar.sources.tables import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, copy string, n_words string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up(words, docs=160, longest=60, seed=5):
    """Rows with random texts, copies of them, empty and null values, and one long text."""
    rnd = random.Random(seed)
    texts = [rnd.choice(["", " ", "\t"]).join(rnd.choice(words) + rnd.choice([" ", " ", " ", ", ", ".\n", "\t"])
                                               for _ in range(rnd.randrange(longest))) for _ in range(docs)]
    texts += [None, "", " ", texts[3], texts[3], texts[7].upper(), " ".join(rnd.choice(words) for _ in range(30_000))]
    return [(i, t, rnd.choice(["en", "de", None]), rnd.choice(["s1", "s2", "s3", None]), "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up(["a", "b", "The", "the", "é", "漢字", "x-y", "'tis", "o o"])


def counted_phrases(rows, least, top, max_words=5):
    found, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= counts[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, at + 1, p.decode(), -a, left, right, totals[lang], -score)
                   for at, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def test_collocations_equal_counting_all_phrases(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    for least, top in ((3, 40), (20, 2000)):
        assert sorted(map(tuple, phrases.collocations(df, least=least, top=top).collect())) == counted_phrases(rows, least, top)
    assert phrases.collocations(df.limit(0)).count() == 0
    assert phrases.collocations(df, least=10**9).count() == 0


def test_phrases_are_the_same_in_many_shards(spark, rows, monkeypatch):
    import numpy as np
    packed = np.random.default_rng(1).integers(0, 1 << 64, 1000, np.uint64, endpoint=False)
    assert (phrases.restored(phrases.permuted(packed)) == packed).all()
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, phrases.collocations(df.repartition(7), least=20).collect())) == counted_phrases(rows, 20, 2000)


def test_phrases_of_very_common_words_are_counted_over_many_slots(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "SLOT_WINDOWS", 500)
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, phrases.collocations(df, least=20).collect())) == counted_phrases(rows, 20, 2000)


def test_windows_hold_no_more_when_more_phrases_are_frequent(spark):
    # Each text repeats one phrase of its own, so with three times the copies all phrases become frequent.
    def held(copies):
        texts = spark.createDataFrame([("en", f"a{i} b{i} c{i} d{i} e{i}") for i in range(40)] * copies, "lang string, text string")
        words = phrases.word_shards(texts.coalesce(1))
        known = words.where("codes is null").select("lang", "phrase", (F.col("at") + 1).cast("long").alias("id"))
        numbered = phrases._with_numbers(words, phrases._frequent_places(words, known, ["lang", "phrase"]))
        return sum(len(r.uses) // 4 for r in phrases.phrase_windows(numbered, 5, 3, 0).collect())
    assert held(1) == held(3) == 160


def stored(spark, purpose):
    """Tables of a step that are still in the shared folder."""
    return set(Path(shared_dir(spark).removeprefix("file:")).glob(f"*-{purpose}-*"))


def test_phrase_shards_of_finished_levels_take_no_space(spark, rows):
    before = stored(spark, "phrase-shards") | stored(spark, "word-shards")
    phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=20)
    assert len((stored(spark, "phrase-shards") | stored(spark, "word-shards")) - before) == 1


def test_shards_keep_their_entries_in_rows_of_their_own(spark, rows):
    # Rows made up of lists would have a reader hold the entries of many shards at once.
    texts = spark.createDataFrame([(r[2] or "und", r[1] or "") for r in rows], "lang string, text string")
    assert not [f.name for f in phrases.word_shards(texts).schema if f.dataType.typeName() == "array"]


def test_frequent_entries_of_shards_are_found_in_turns(spark, rows):
    # One lookup of all entries would take the disk for all of them at once.
    texts = spark.createDataFrame([(r[2] or "und", r[1] or "") for r in rows], "lang string, text string")
    entries = phrases.word_shards(texts).where("codes is null")
    known = entries.select("lang", "phrase").distinct().withColumn("id", F.lit(7).cast("long"))
    turns = [{(r.shard, r.found >> 32) for r in t.collect()} for t in phrases._frequent_places(phrases.word_shards(texts), known, ["lang", "phrase"])]
    assert all(turns) and len(turns) > 1
    assert sum(map(len, turns)) == entries.count() and set.union(*turns) == {(r.shard, r.at) for r in entries.collect()}


def without_repeats(rows, window):
    words = {i: re.findall("[^\x20\x09-\x0d]+", text or "") for i, text, *_ in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    result = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at:at + window])] < i:
                gone.update(range(at, at + window))
        result[i] = (" ".join(w for at, w in enumerate(own) if at not in gone), len(own), len(gone))
    return result


@pytest.mark.parametrize("window", [1, 2, 3, 6, 13])
def test_repeated_passages_equal_comparing_all_windows(spark, window):
    rows = made_up(["a", "b"], docs=60) + made_up([f"w{i}" for i in range(3000)], docs=60, seed=8)
    passage = " ".join(f"p{i}" for i in range(70))
    rows += [(0, f"{t} {passage} {t}", None, None, "x", "y") for t in ("one", "two three", "four")]
    rows = [(i, *row[1:]) for i, row in enumerate(rows)]
    random.Random(2).shuffle(rows)
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), window)
    assert got.columns == ["doc_id", "text", "lang", "source", "copy", "n_words", "n_removed"]
    assert {r.doc_id: (r.text or "", r.n_words, r.n_removed) for r in got.collect()} == without_repeats(rows, window)


def test_repeated_passages_of_odd_rows(spark):
    text = " ".join(f"p{i}" for i in range(20))
    rows = [(None, text), (None, text), (5, text), (5, text), (5, "other " + text), (9, text + " new"), (9, None), (10, "")]
    df = spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], SCHEMA)
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in substring_dedup.drop_repeated_passages(df).collect()), key=str)
    # A repeated id is one document, and rows without an id are left alone.
    assert got == sorted([(None, 20, 0), (None, 20, 0), (5, 20, 0), (5, 20, 0), (5, 21, 0), (9, 21, 20), (9, 0, 0), (10, 0, 0)], key=str)
    assert substring_dedup.drop_repeated_passages(df.limit(0)).count() == 0


def test_no_step_shuffles_the_windows_twice(spark, monkeypatch):
    staged, read = substring_dedup.replace_staged, []

    def spy(df, purpose, *used):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        read.append((purpose, len(re.findall(r"Relation \[doc_id#\w+,version#\w+,at#", plan))))
        return staged(df, purpose, *used)

    monkeypatch.setattr(substring_dedup, "replace_staged", spy)
    substring_dedup.drop_repeated_passages(spark.createDataFrame(made_up(["a", "b"], docs=9), SCHEMA))
    assert max(times for _, times in read) == 1


def test_no_turn_compares_most_of_the_windows(spark, monkeypatch):
    staged, sizes = substring_dedup.replace_staged, []

    def spy(df, purpose, *used):
        table = staged(df, purpose, *used)
        if purpose == "first-windows":
            sizes.append(table.count())
        return table

    monkeypatch.setattr(substring_dedup, "replace_staged", spy)
    passage = " ".join(f"p{i}" for i in range(600))
    substring_dedup.drop_repeated_passages(spark.createDataFrame([(i, f"{passage} {i}", *"abcd") for i in range(3)], SCHEMA))
    assert sum(sizes) == 588 and max(sizes) < 294


def compared_sources(rows, least, top):
    docs, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        sources[lang or ""].add(source or "")
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = {name: shares(uses[lang, name]) for name in names}, shares(sum((uses[lang, name] for name in names), Counter()))
        for name in names:
            pairs = sorted((-sum(abs(own[name][t] - own[other][t]) for t in kept), other) for other in names - {name})
            terms = sorted((whole[t] - own[name][t], t.encode()) for t in kept if uses[lang, name][t] and own[name][t] > whole[t])[:top]
            result += [(lang, name, "pair", other, -value, at + 1) for at, (value, other) in enumerate(pairs)]
            result += [(lang, name, "term", term.decode(), -value, at + 1) for at, (value, term) in enumerate(terms)]
    return sorted(result)


def test_source_divergence_equals_comparing_all_terms(spark):
    rows = made_up(["a", "b", "The", "the", "(the)", "the-the", "é", "漢字", "x-y", "'tis", "12", "Rare"] + [f"w{c}{d}" for c in "abcdefgh" for d in "xyz"], docs=300, longest=9)
    df = spark.createDataFrame(rows, SCHEMA)
    for least, top in ((5, 50), (30, 3), (10**6, 50)):
        assert sorted(map(tuple, source_audit.divergence(df, least, top).collect())) == compared_sources(rows, least, top)
    assert source_audit.divergence(df.limit(0)).count() == 0


def test_chunk_counts_make_room_once_terms_are_counted(spark):
    before = stored(spark, "chunk-counts")
    source_audit.divergence(spark.createDataFrame(made_up(["a", "b"], docs=9), SCHEMA), 2)
    assert stored(spark, "chunk-counts") == before


def test_counted_chunks_are_held_in_little_memory():
    tally = source_audit._Tally(1 << 33)
    tally.add(("en", "s1"), b"one two three two")
    assert sum(column.nbytes for column in tally.parts[0]) <= 3 * 16
    assert [batch.to_pylist() for batch in tally.batches(2)] == [[
        {"lang": "en", "chunk": chunk, "docs": 1, "few": [1 << 33], "sources": [{"source": "s1", "uses": uses}]}
        for chunk, uses in (("one", 1), ("two", 2), ("three", 1))]]
