"""The text operations against brute-force versions, exact round trips and held-out labels.

All texts, addresses, numbers and questions below are made up for the tests.
"""

import hashlib
import os
import re
import zlib
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tutorstar.llm import (components, decontamination, exact_dedup, language_id, license_scan, line_dedup, personal_data, pieces,
                           queries, sharding, simhash, url_filter)

SCHEMA = "doc_id long, text string, lang string, kept string, name string"
ODD_TEXTS = [None, "", " ", "One two three", "ONE two three", "one  two\tthree", "Ünicode É 漢字 \U0001F600", "a" * 9000, "word " * 5000,
             "One two three"]


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operations use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", "own", "x") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD_TEXTS + ["no id", "no id", "twice", "twice"], [*range(len(ODD_TEXTS)), None, None, 90, 90])


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_base_matches_equal_plain_regular_expressions(spark):
    texts = ["mail a.b@x-y.example.org, or c@d or e@f.g%h@i.j", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 12.3.4", "+1 (555) 010-9999 x +12 3",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "+4111111111111111 é 10.0.0.1\n10.0.0.2", "9" * 6000 + "." + "1" * 5000]
    formats = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in found.split(".")),
                "card": 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    for text in texts:
        expected = [(m.start(), k, m.end()) for k, f in formats.items() for m in re.finditer(f, text) if valid(k, m[0])]
        got = [(a, k, b) for k, a, b, certain in personal_data.find_identifiers(text) if certain]
        assert sorted(got) == sorted(expected), text[:80]


def test_patterns_discover_unseen_identifiers(spark, odd):
    texts = [f"Please call +1 555 010 {i:04d} today" for i in range(6)] + ["please call 555-0199 now", "the 555-0198 is a lot number"]
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(table(spark, texts + ["the end of the day"] * 9)).collect()}
    assert [(s.kind, s.certain, s.start, s.stop) for s in rows[6]] == [("phone", False, 12, 20)]
    assert rows[7] == [] and len(rows) == 17
    assert personal_data.find_personal_data(odd).count() == odd.count()
    assert personal_data.find_personal_data(odd.limit(0)).count() == 0


def test_every_edit_of_one_word_is_found(spark):
    for size in (5, 6, 9, 30):
        line = [f"word{i}" for i in range(size)]
        edits = [line[:i] + new + line[i + old:] for i in range(size) for old, new in ((0, ["new"]), (1, []), (1, ["other"]))]
        far = [["x", *line[1:-1], "y"], [line[0].upper(), *line[2:]], [*line[1:], line[0]]]
        texts = [" ".join(line)] + [" ".join(e) for e in edits if len(e) >= 5]
        rows = line_dedup.drop_repeated_lines(table(spark, texts), least_chars=5).orderBy("doc_id").collect()
        assert [r.dropped_lines for r in rows] == [0] + [1] * (len(texts) - 1), size
        rows = line_dedup.drop_repeated_lines(table(spark, [" ".join(line)] + [" ".join(f) for f in far]), least_chars=5).collect()
        assert {r.dropped_lines for r in rows} == {0}, size


def test_line_dedup_equals_comparing_all_lines(spark):
    base = "first part here, second part here, third part here, fourth part here, fifth part here"
    texts = [f"{base}\nshort\nAn ordinary line of text stands here", f"short\n{base}\nnew words that nobody wrote before",
             base.replace("third part", "other words"), base.replace("third part here, ", ""), base.replace("first", "1st").replace("fifth", "5th"),
             "An ordinary line of text stands here\n" + base + ", sixth part here", None, ""]

    def parts(line):
        return re.split(r"[.,;:!?|]+ +", line)

    def neighbourhood(line):
        p = parts(line)
        return {tuple(p)} | ({tuple(p[:i] + p[i + 1:]) for i in range(len(p))} if len(p) >= 5 else set())

    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            own = neighbourhood(line) if len(line) >= 20 else set()
            if not any(own & other for other in seen):
                kept.append(line)
            seen.append(own)
        expected[i] = None if text is None else "\n".join(kept)
    got = line_dedup.drop_repeated_lines(table(spark, texts))
    assert {r.doc_id: r.text for r in got.collect()} == expected
    assert got.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ") + ["dropped_lines"]


def kept_lines(spark, lines):
    return [i for i, r in enumerate(line_dedup.drop_repeated_lines(table(spark, lines)).orderBy("doc_id").collect()) if not r.dropped_lines]


def test_lines_of_few_parts_are_copies_but_for_a_word(spark):
    line = "the small boat went down the long river to the old harbour"
    lines = [line, line.replace("river", "canal"), line.replace("small ", ""), "then " + line, line.replace("boat", "ship").replace("old", "new"),
             "Indeed, " + line, "a line of other words that stands for itself"]
    assert kept_lines(spark, lines) == [0, 4, 6]


def test_lines_that_differ_in_a_long_part_stay(spark):
    own = [" ".join(f"{name}{i}" for i in range(100)) for name in ("red", "blue")]
    lines = [f"One here, two here, three here, four here, {words}" for words in own]
    assert kept_lines(spark, [*lines, lines[1].replace("blue50", "green"), lines[1].replace("two here", "2 here")]) == [0, 1]


def test_order_and_number_of_parts_count(spark):
    numbers = "0.0, 1.0, 0.0, 1.0, 0.0, 1.0, 0.0, 1.0, 0.0, 7.0"
    refrain = "la la, one, la la, two, la la, three, la la"
    lines = [numbers, numbers.replace("1.0", "2.0"), refrain, "la la, three, la la, two, la la, one, la la", numbers.replace("7.0", "8.0")]
    assert kept_lines(spark, lines) == [0, 1, 2, 3]


def test_line_dedup_keeps_odd_rows(odd):
    got = line_dedup.drop_repeated_lines(odd)
    assert got.count() == odd.count()
    assert line_dedup.drop_repeated_lines(odd.limit(0)).count() == 0
    assert {r.text for r in got.where("doc_id is null or doc_id = 90").collect()} == {"no id", "twice"}


def test_reworded_questions_are_leaks(spark, odd):
    question = "Yesterday Anna bought 12 apples for 3 dollars and Anna gave 12 apples to her brother at home"
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "too short"), (None, question)], "item_id long, text string")
    changed = question.replace("Anna", "Berta").replace("12", "40").replace("3", "7")
    texts = [f"Some words before. {question} and after.", f"intro: {changed}", changed.replace("40 apples to", "55 apples to").replace("and Berta", "and Carl"),
             "Yesterday was a day like any other for all of us", None, ""]
    got = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 1), (1, 1)]
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_questions_are_found_among_their_variants(spark):
    repeating = "In the shop Tom had 3 red apples and Ann had 5 red apples so how many were there"
    plain = "Yesterday the farmer sold 12 brown eggs for 3 dollars and kept 7 white eggs at home for the family dinner that was held on the same day"
    benchmark = spark.createDataFrame([(1, repeating), (2, plain)], "item_id long, text string")
    variant = plain.replace("12", "40").replace("3", "8").replace("7", "9")
    texts = [repeating, f"{plain}. {variant}. {variant.replace('40', '41')}", f"{variant}. {plain.replace('kept 7', 'then kept 7')}",
             repeating.replace("Tom had 3 red apples", "Tom had many old debts")]
    got = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.contained == 1, r.consistent) for r in got) == [(0, 1, True, 1), (1, 2, True, 1), (2, 2, True, 1)]


def test_question_templates_do_not_depend_on_what_precedes(spark):
    questions = ["What is the boiling point of water?", "Tom has an older sister. Anna has a younger brother. Berta has no siblings."]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    renamed = questions[1].replace("Tom", "Carl").replace("Anna", "Dora").replace("Berta", "Emil")
    texts = ["Exercise\n" + questions[0], "exercise: " + questions[0], f'Task "{renamed}"', "This is the boiling point of oil"]
    got = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.contained) for r in got) == [(0, 0, 1), (1, 0, 1), (2, 1, 1)]


def test_exact_groups_equal_brute_force(spark, odd):
    long = "Block of text. " * 1500
    texts = ODD_TEXTS + [long, long.upper(), long[:-1] + "!", long + long, long + long, "É", "é"]
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(table(spark, texts), block_bytes=512).collect()}
    for i, text in enumerate(texts):
        group = [j for j, other in enumerate(texts) if lower(other) == lower(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
        assert got[i].text_sha256 == hashlib.sha256(lower(text).encode()).hexdigest()
    rows = exact_dedup.duplicate_groups(odd).where("doc_id is null or doc_id = 90").collect()
    assert sorted((r.doc_id or 0, r.group_size, r.kept) for r in rows) == [(0, 2, True)] * 2 + [(90, 2, True)] * 2
    assert exact_dedup.duplicate_groups(odd.limit(0)).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark, odd, tmp_path):
    docs = table(spark, [f"text {i}" for i in range(1003)])
    first = {(r.shard, r.slot): r.record.doc_id for r in sharding.shuffled(docs, bucket_bytes=10_000).collect()}
    again = {(r.shard, r.slot): r.record.doc_id for r in sharding.shuffled(docs.repartition(7), bucket_bytes=10_000).collect()}
    assert first == again and sorted(first.values()) == list(range(1003))
    sizes = [sum(s == shard for s, _ in first) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 1 and set(first) == {(s, i) for s in range(8) for i in range(sizes[s])}
    assert [first[0, i] for i in range(sizes[0])] != sorted(first[0, i] for i in range(sizes[0]))
    sharding.write_shards(odd, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards")).select("record.*")
    assert sorted(map(str, back.collect())) == sorted(map(str, odd.collect()))
    assert sharding.shuffled(odd.limit(0)).count() == 0


def test_equal_rows_are_spread_over_buckets(spark):
    for docs in (table(spark, [f"text {i}" for i in range(3000)], [None] * 3000), table(spark, ["same"] * 12_000, [7] * 12_000)):
        rows = sharding.shuffled(docs, bucket_bytes=20_000)
        assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 0.6 * docs.count()
        assert rows.select("shard", "slot").distinct().count() == rows.count() == docs.count()


def test_pieces_restore_every_text(spark, odd):
    docs = odd.union(table(spark, ["  two  spaces ", "own ▁ mark", "\n\t", " " * 300], [201, 202, 203, 204]))
    encoded = pieces.encode(docs, queries.piece_model())
    back = pieces.decode(encoded, queries.piece_model())
    assert sorted((str(r.doc_id), str(r.text)) for r in back.collect()) == sorted((str(r.doc_id), str(r.text)) for r in docs.collect())
    ids = {r.doc_id: r.piece_ids for r in encoded.collect()}
    assert ids[0] is None and ids[1] == []
    assert ids == {r.doc_id: r.piece_ids for r in pieces.encode(docs.repartition(5), queries.piece_model()).collect()}


def test_pieces_are_drawn_by_their_weight():
    vocabulary = {"pieces": ["▁", "a", "b", "ab", "▁a"] + [f"<0x{i:02X}>" for i in range(256)], "byte_ids": range(5, 261)}
    import numpy as np
    weights = np.log([0.3, 0.2, 0.1, 0.3, 0.1] + [1e-9] * 256)
    lattice = pieces.Lattice(vocabulary | {"byte_ids": np.arange(5, 261), "scores": weights, "normal": np.arange(261) < 5}, 1.0)
    ids, sizes = lattice.sample(["ab"] * 30_000, np.arange(30_000, dtype=np.uint64))
    drawn = [tuple(x) for x in np.split(ids, np.cumsum(sizes)[:-1])]
    ways = {(0, 1, 2): 0.3 * 0.2 * 0.1, (0, 3): 0.3 * 0.3, (4, 2): 0.1 * 0.1}
    for way, weight in ways.items():
        assert abs(drawn.count(way) / len(drawn) - weight / sum(ways.values())) < 0.01


def test_language_of_held_out_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language_id.fit(docs.where(~held_out), texts_per_language=100)
    found = docs.where(held_out).join(language_id.identify(docs, models), "doc_id")
    right, kept, total = found.selectExpr("avg(int(lang = lang_pred))", "avg(int(accepted))", "count(*)").first()
    assert total > 200 and right > 0.98 and kept > 0.99
    texts = [None, "", "123 !?", "Нам нужно больше таких длинных предложений на другом языке", "the"]
    got = {r.doc_id: r for r in language_id.identify(table(spark, texts), models).collect()}
    assert [got[i].lang_pred == "und" for i in range(5)] == [True, True, True, False, False]
    assert [got[i].accepted for i in range(5)] == [False, False, False, False, True]
    assert language_id.identify(odd, models).count() == odd.count()


def test_texts_in_unlearned_languages_are_rejected(spark):
    # Texts of a few letters are never rejected.
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).where("length(text) >= 40")
    models = language_id.fit(docs.where("lang <> 'es'"))
    kept = language_id.keep_identified(docs, models).groupBy("lang").count()
    kept, total = ({r["lang"]: r["count"] for r in x.collect()} for x in (kept, docs.groupBy("lang").count()))
    assert kept.pop("es", 0) == 0 < total.pop("es")
    assert all(kept[lang] > 0.99 * n for lang, n in total.items())


def test_language_models_give_probabilities(spark):
    import numpy as np
    import pandas as pd
    grams = [("aa", "  ab", 3), ("aa", " aba", 2), ("aa", "aba ", 1), ("bb", "  ba", 4), ("bb", " bab", 1)]
    models = language_id.LanguageModels(pd.DataFrame(grams, columns=["lang", "gram", "n"]))
    for context in ([0, 0, 0], [0, 2, 3], [3, 2, 3]):
        every = np.array([context + [symbol] for symbol in range(4)], np.uint16)
        assert np.allclose(np.exp(models._log_p(every)).sum(axis=0), 1, atol=1e-5)


def brute_fingerprint(text, width=3):
    words = lower(text).encode().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_equal_comparing_all_pairs(spark, odd):
    base = [f"w{i}" for i in range(300)]
    texts = ODD_TEXTS + [" ".join(base[:i] + ["x"] + base[i + 1:]) for i in range(0, 300, 5)]
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).withColumn("hex", simhash.as_hex(F.col("fingerprint"))).collect()}
    assert [got[i].hex for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert simhash.near_duplicates(odd).count() == odd.count()
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_components_of_long_paths_and_hubs(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    hub = [(500, i) for i in range(501, 560)] + [(7, 530), (7, 7)]
    roots = {r.node: r.root for r in components.connected_components(spark.createDataFrame(path + hub, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(500, 560)}


def test_licenses_are_found_in_place(spark, odd):
    notice = license_scan.NOTICES["GPL-3.0"][1]
    filler = " ".join(f"filler{i}" for i in range(500))
    texts = ["É. Released under the MIT License. " + filler, f"{filler} {notice.upper()} {filler}", notice.replace("free software", "great software"),
             filler + " permission is hereby granted", "licensed under the", None, ""]
    got = {r.doc_id: [(x.license, texts[r.doc_id][x.start:x.stop]) for x in r.licenses]
           for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert got[0] == [("MIT", "Released under the MIT License")]
    assert got[1] == [("GPL-3.0", notice.upper())]
    assert [name for name, _ in got[2]] == ["GPL-3.0"] and not any(got[i] for i in range(3, 7))
    assert license_scan.scan_licenses(odd).count() == odd.count()


def test_every_license_is_told_from_its_kin():
    known = license_scan.known_licenses()
    templates = license_scan.Templates(known, 0.8)
    filler = " ".join(f"filler{i}" for i in range(300))
    for name, texts in known.items():
        for text in texts:
            found = {license for _, _, license, _ in templates.matches([f"{filler} {text} {filler}"])[0]}
            assert found == {name}, text[:80]
    assert {"MPL-2.0", "ISC", "CC-BY-4.0", "Unlicense", "GPL-2.0", "AGPL-3.0", "LGPL-2.1", "BSD-2-Clause"} <= set(known)


def test_urls_are_judged_by_rule_then_by_terms(spark):
    urls = {"https://Sub.Example.org/es/1?x": ("sub.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org": ("example.org", "", None, "allow"), "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
            "http://casino.example.net/": ("casino.example.net", "/", None, "block"),
            "http://casinos.example.net/": ("casinos.example.net", "/", None, "allow"),
            "http://free.example.net/free": ("free.example.net", "/free", None, "allow"),
            "http://free-bets.example.net/#win": ("free-bets.example.net", "/", None, "block"),
            "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, queries.SITE_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())


def test_shard_digests_and_whole_pipeline(spark):
    import corpus_pipeline
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    for r in queries.shuffled_shards(spark, folder).collect():
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
    kept = corpus_pipeline.run(spark, folder)
    assert 0.7 * len(texts) < kept.count() < len(texts)


def test_pipeline_stages_take_odd_documents(spark):
    import corpus_pipeline
    folder = data_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for source in (docs, docs.limit(0)):
        left = source
        for _, apply in corpus_pipeline.STAGES[:-1]:
            left = apply(spark, left, folder)
            assert left.dtypes == docs.dtypes
        assert corpus_pipeline.STAGES[-1][1](spark, left, folder).count() == left.count() <= source.count()
