"""Operators for training data against brute force, on small rows that the tests build.

All texts here are made up for the tests, the insults and licence lines too.
"""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagstream.llm import language_id, license_scan, lm_scoring, mixing, near_dedup, packing, spotsigs, token_files, topk, toxicity
from tagstream.llm.token_ids import TextEncoder, tokenizer_path
from tagstream.llm.words import text_blocks

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label string"
WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "so") for b in ("lan", "der", "fi", "gup", "nos", "wek", "")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def rows() -> list[tuple]:
    """Usual documents with exact and near copies, and odd ones: null, empty, blank, long and repeated rows."""
    texts = [prose(k, 60) for k in range(20)]
    texts += [texts[0], texts[1] + " extra", texts[2].upper(), None, "", "  \n ", "one two", prose(99, 9000)]
    out = [(k, t, "en" if k % 3 else None, f"src{k % 4}" if k % 7 else None, len(t or ""), "x") for k, t in enumerate(texts)]
    return [*out, out[3], (None, texts[5], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def low_words(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in re.split("[\x20\x09-\x0d]+", low) if w]


def test_near_duplicates(docs, empty):
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert near_dedup.near_duplicate_classes(docs).count() == docs.count()
    assert (found[20], found[21], found[22]) == (0, 1, 2)
    assert all(found[k] == k for k in [*range(20), 23, 24, 25, 26, 27])
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [k for k in range(28) if k not in (20, 21, 22)]
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_in_crowded_bands_are_found(spark):
    """All pages are nearly alike enough, so they fill the same bands; the last is just alike enough to the first."""
    shared = prose(500, 300)
    page = lambda k, seed: f"{shared} first{k} second{k} {prose(seed, 37)}"
    pages = [*((k, page(k, 600 + k)) for k in range(300)), (300, page(0, 1000))]
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: k % 300 for k, _ in pages}


def test_signatures_estimate_weighted_similarity():
    one, two = {1: 1, 2: 3, 3: 5, 4: 1}, {1: 1, 2: 1, 3: 9, 5: 2}
    row, code, weight = zip(*[(k, c, w) for k, bag in enumerate((one, two)) for c, w in bag.items()], strict=True)
    sign = near_dedup.bag_minhash(np.array(row), np.array(code, np.uint64), np.array(weight), 2, 20_000)
    keys = one.keys() | two.keys()
    exact = sum(min(one.get(k, 0), two.get(k, 0)) for k in keys) / sum(max(one.get(k, 0), two.get(k, 0)) for k in keys)
    assert (sign[0] == sign[1]).mean() == pytest.approx(exact, abs=0.02)


def test_language_model_scores(docs, empty):
    learn = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))
    got = lm_scoring.score_documents(docs, learn).collect()
    count = Counter(w for r in rows() if r[0] is None or r[0] % 5 != 1 for w in [*low_words(r[1]), None])
    total, distinct = sum(count.values()), len(count)
    want = Counter((r[0], len(t := [*low_words(r[1]), None]), sum(w in count for w in t), round(sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t), 5)) for r in rows())
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got) == want
    several = lm_scoring.score_documents(docs, learn, pass_bytes=4000).collect()
    assert sorted(round(r.base_score, 5) for r in several) == sorted(round(r.base_score, 5) for r in got)
    assert lm_scoring.score_documents(empty, F.lit(True)).count() == 0


def test_language_model_counts_stay_out_of_the_driver(spark, docs, monkeypatch):
    """The counts grow with the corpus; neither they nor a part of them is collected or broadcast."""
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda *_: pytest.fail("counts are broadcast"))
    collect = type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda df: pytest.fail("counts are collected") if "data" in df.columns else collect(df))
    assert lm_scoring.score_documents(docs, F.lit(True), pass_bytes=4000).count() == docs.count()


def test_language_model_scores_are_probabilities(spark):
    """After a rare and after a common word, the chances of all words and of an unknown one add up to 1."""
    pick = random.Random(8)
    words = [f"w{k}" for k in range(3000)]
    often = [*words, *(words[:200] * 40)]
    lessons = [" ".join(pick.choice(often) for _ in range(50)) for _ in range(600)]
    seen = Counter(w for text in lessons for w in text.split())
    pairs = Counter(p for text in lessons for p in zip(["", *text.split()], [*text.split(), ""], strict=True))
    total, distinct = sum(seen.values()) + len(lessons), len(seen) + 1
    seen[""] = len(lessons)
    rare, common = min(seen, key=seen.get), max(words, key=lambda w: seen[w])
    asked = [rare, common, *(f"{v} {w}" for v in (rare, common) for w in [*seen, "unseen"] if w)]
    made = [(k, text, True) for k, text in enumerate(lessons)] + [(1000 + k, text, False) for k, text in enumerate(asked)]
    docs = spark.createDataFrame(made, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, F.col("learn")).where("doc_id >= 1000").collect()}
    got = {text: got[1000 + k] for k, text in enumerate(asked)}

    base = lambda w: (seen[w] + 0.5) / (total + 0.5 * (distinct + 1))
    chance = lambda v, w: 0.8 * base(w) + 0.2 * pairs[v, w] / seen[v] if seen[v] else base(w)
    score = lambda text: sum(math.log10(chance(v, w)) for v, w in zip(["", *text.split()], [*text.split(), ""], strict=True))
    for text in asked:  # rounded counts change a token's chance by a quarter at most
        assert got[text] == pytest.approx(score(text), abs=0.1 * (len(text.split()) + 1))
    for v in (rare, common):
        ends = 10 ** got[v] / chance("", v)
        after = sum(10 ** got[f"{v} {w}"] / chance("", v) / chance(w, "") for w in [*seen, "unseen"] if w)
        assert ends + after == pytest.approx(1, abs=0.05)


def test_toxicity_ignores_group_names(spark, docs, empty):
    pick = random.Random(1)
    made = [(k, prose(k, 20) + (" you zorgling" if (bad := k % 4 == 0) else "") + (" muslim" if pick.random() < (0.9 if bad else 0.1) else ""), int(bad)) for k in range(400)]
    labelled = spark.createDataFrame([*made, (None, None, 1), (7, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(labelled)
    asked = spark.createDataFrame([(1, prose(900, 20) + " you zorgling"), (2, prose(901, 20) + " muslim"), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(asked, model).collect()}
    assert score[1] > 0.5 and score[2] < 0.3 and score[3] == score[4] < 0.5
    assert {r.toxicity for r in toxicity.with_toxicity(docs, None).collect()} == {0.0}
    assert toxicity.learn_toxicity(labelled.limit(0)) is None
    assert toxicity.with_toxicity(empty, model).count() == 0


def test_licenses_are_found_and_inherited(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "code"), (3, "a/b/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0."), (4, "z/d.py", "code"), (5, "a/e.py", "# All rights reserved."), (6, None, "code"), (7, "a/f.py", None), (8, "z/g.py", "a driving licence was shown")]
    got = {r.doc_id: (r.license, r.found_in) for r in license_scan.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "a/LICENSE"), 2: ("Apache-2.0", "a/b/LICENSE.txt"), 3: ("Apache-2.0", "a/b/LICENSE.txt"), 4: (None, None), 5: ("Proprietary", "a/e.py"), 6: (None, None), 7: ("MIT", "a/LICENSE"), 8: (None, None)}


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("MIT License", "MIT"),
        ("# SPDX-License-Identifier: MIT", "MIT"),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", "GPL-3.0"),
        ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
        ("/* you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or", "GPL-2.0"),
        ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("Copyright 2020 A. All rights\n# reserved.", "Proprietary"),
        ("a driving licence was shown", None),
    ],
)
def test_short_license_notices(text, name):
    assert license_scan.LicenseIndex({}).best(text)[0] == name


def test_full_license_texts_are_recognised_in_any_layout():
    texts = license_scan.license_texts()
    index = license_scan.LicenseIndex(texts)
    for name, text in texts.items():
        assert index.best("Copyright 2020 A. All rights reserved.\n" + re.sub("(?m)^", " * ", text))[0] == name


def test_unrecognised_license_file_stops_inheritance(spark):
    files = [(1, "LICENSE", "MIT License"), (2, "lib/LICENSE", "Ask Ann before any use."), (3, "lib/a/b.py", "code"), (4, "c.py", "code"), (5, "doc/license.py", "code"), (6, "doc/NOTICE", "By Ann")]
    got = {r.doc_id: (r.license, r.found_in) for r in license_scan.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "LICENSE"), 2: ("unknown", "lib/LICENSE"), 3: ("unknown", "lib/LICENSE"), 4: ("MIT", "LICENSE"), 5: ("MIT", "LICENSE"), 6: ("MIT", "LICENSE")}


def test_mix_reaches_targets(spark, empty):
    made = [(k, prose(k, 5 + k % 40), "en", f"s{k % 3}" if k % 10 else None, 1, "x") for k in range(3000)]
    docs = spark.createDataFrame(made, DOCS)
    plan = {r.source: r for r in mixing.mixing_plan(docs).collect()}
    mixed = {r.source: r.n for r in mixing.mixed_documents(docs).groupBy("source").agg(F.sum(mixing._size()).alias("n")).collect()}
    assert sum(r.target for r in plan.values()) == pytest.approx(sum(r.source_size for r in plan.values()))
    for source, r in plan.items():
        assert r.target <= 3 * r.source_size + 1e-6
        assert abs(mixed[source] - r.target) <= 45
    assert mixing.mixed_documents(empty).count() == 0


def share_out(total: float, limits: dict) -> dict:
    """Shares of ``total`` by weight, none above its limit; ``limits`` has (weight, limit) by name."""
    left, done = dict(limits), {}
    while left:
        unit = total / sum(w for w, _ in left.values())
        full = {k: most for k, (w, most) in left.items() if most <= unit * w}
        if not full:
            return done | {k: unit * w for k, (w, _) in left.items()}
        done, total, left = done | full, total - sum(full.values()), {k: x for k, x in left.items() if k not in full}
    return done


def test_mix_takes_documents_by_their_odds(spark):
    """Targets and mean copies against the rule worked out in plain Python; s0 is small, so its target is cut off."""
    source = lambda k: None if k % 10 == 0 else "s0" if k % 10 == 1 else f"s{k % 3 + 1}"
    made = [(k, prose(k, (4, 20, 100)[k // 10 % 3]), source(k)) for k in range(6000)] + [(6000, None, "s1"), (6001, "", "s9"), (6001, "", "s9")]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    size, words = {}, Counter()
    for k, text, name in made:
        size[k] = len((text or "").split())
        words[name, len(f"{size[k]:b}")] += size[k]
    whole = {name: sum(n for (s, _), n in words.items() if s == name) for name in ["s0", "s1", "s2", "s3", "s9", None]}
    targets = share_out(sum(whole.values()), {name: ((5, 2, 1)[k % 3], 3 * n) for k, (name, n) in enumerate(whole.items())})
    rows = mixing.with_copies(docs).select("doc_id", "source", "target", "_copies").collect()
    assert len(rows) == len(made)
    assert all(r.target == pytest.approx(targets[r.source]) and 0 <= r["_copies"] <= 3 for r in rows)
    for name, target in targets.items():
        classes = {c: n for (s, c), n in words.items() if s == name and n}
        shares = share_out(target, {c: (n * c, 3 * n) for c, n in classes.items()})
        for c, n in classes.items():
            copies = [r["_copies"] for r in rows if r.source == name and len(f"{size[r.doc_id]:b}") == c and size[r.doc_id]]
            assert sum(copies) / len(copies) == pytest.approx(shares[c] / n, abs=0.15)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_equal_the_tokenizers(name):
    encoder, tokenizer = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    odd = ["", " ", "a  b", " a ", "a\n b", "a.\n\nb, c.\nD", "it's don't ... x", "É é \x1c x", "ΑΣ ÿ 12,3.", "<|endoftext|> a", "\t"]
    for text in [*odd, *(r[1] for r in rows() if r[1])]:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == want


def test_special_tokens_can_be_ordinary_text():
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"), special_as_text=True)
    assert 50256 not in np.frombuffer(encoder.encode("a <|endoftext|> b"), encoder.dtype)


def test_profile_of_a_text_does_not_depend_on_its_neighbours():
    texts = ["ab", "the cat sat", "", "été à la plage", "x", "und so weiter"]
    together = np.vstack([language_id.profiles(block) for block in text_blocks(pa.array(texts))])
    alone = np.vstack([language_id.profiles(block) for text in texts for block in text_blocks(pa.array([text]))])
    assert np.array_equal(together, alone)
    assert together[[0, 2, 4]].sum() == 0


def test_filters_keep_columns_with_the_names_they_use(spark):
    made = [(k, prose(k, 20), "en", "mine", 7.0) for k in range(20)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, lang_pred string, toxicity double")
    labels = spark.createDataFrame([(k, k % 2) for k in range(4)], "doc_id long, toxic int")
    kept = language_id.in_known_language(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == made
    calm = toxicity.not_toxic(docs, labels)
    assert calm.columns == docs.columns and {tuple(r) for r in calm.collect()} <= set(made)


def test_packing_covers_every_token(docs, empty):
    encoder = TextEncoder(tokenizer_path(packing.TOKENIZER))
    pieces = packing.pack_documents(docs).collect()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())
    ids = {r[0]: [*np.frombuffer(encoder.encode(r[1]), encoder.dtype).tolist(), 1] for r in rows()}
    assert sum(p.length for p in pieces) == sum(len(ids[r[0]]) for r in rows())
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert (p.ids_crc32, p.doc_tokens) == (zlib.crc32(part), len(ids[p.doc_id]))
    assert packing.pack_documents(empty).count() == 0


def test_hilbert_neighbours_differ_by_one_step():
    side = 8
    grid = np.array([(a, b, c, d) for a in range(side) for b in range(side) for c in range(side) for d in range(side)])
    along = grid[np.argsort(packing.hilbert_key(grid))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_languages_are_told_apart(spark, empty):
    syllables = {"en": "th ing er", "de": "sch ung ein", "fr": "eau oux ais", "es": "ción ado ez"}
    pick = random.Random(3)
    text = lambda lang: " ".join("".join(pick.choices(syllables[lang].split(), k=3)) for _ in range(30))
    made = spark.createDataFrame([(k, text(lang), lang) for k in range(40) for lang in syllables], "doc_id long, text string, lang string")
    model = language_id.learn_languages(made)
    asked = [(k, text(lang), lang) for k in range(20) for lang in syllables] + [(90, None, "und"), (91, "12 ?", "und"), (92, "", "und")]
    got = language_id.with_language(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.lang_score <= 1 for r in got)
    assert language_id.learn_languages(empty) is None


def test_texts_without_any_label_are_kept(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.in_known_language(unlabelled)
    assert kept.columns == docs.columns
    assert kept.count() == unlabelled.where(F.col("text").rlike("[a-zA-Z]")).count() > 20


def test_fingerprints(spark, docs, empty):
    text = F.col("text")
    signed = docs.withColumn("found", spotsigs.signatures(text))
    first = {r.doc_id: r for r in signed.withColumn("print", spotsigs.fingerprint(F.col("found"))).collect()}
    assert first[0]["print"] == first[20]["print"] and first[0]["print"] != first[1]["print"]
    after = spotsigs.with_next(docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", F.coalesce("text", F.lit("")).alias("text")), neighbours=3).collect()
    texts = {r[0]: r[1] or "" for r in rows()}
    assert {r.doc_id: r.next_text for r in after} == {k: texts[(k + 1) % 28] for k in range(28)}
    assert spotsigs.with_next(empty.select("doc_id", "text")).count() == 0


def test_next_document_at_both_ends_of_long(spark):
    ids = [-(2**63), -(2**63) + 1, *range(500), 2**62, 2**63 - 1]
    docs = spark.createDataFrame([(k, f"text {k}") for k in ids], "doc_id long, text string")
    after = {r.doc_id: r.next_text for r in spotsigs.with_next(docs, neighbours=20).collect()}
    assert after == {k: f"text {n}" for k, n in zip(ids, [*ids[1:], ids[0]], strict=True)}


def test_one_common_word_changes_few_signatures(spark):
    """Also where a text has hardly any common word."""
    text = prose(7, 200).split()
    steps = [" ".join(f"the {w}" if k % 9 == 0 and k < 9 * n else w for k, w in enumerate(text)) for n in range(22)]
    sets = [set(r[0]) for r in spark.createDataFrame([(s,) for s in steps], "text string").select(spotsigs.signatures(F.col("text"))).collect()]
    assert all(len(a & b) / len(a | b) > 0.9 for a, b in zip(sets, sets[1:]))


def test_fingerprints_cover_texts_without_common_words(spark):
    start = "ba ko mi ru te"
    asked = spark.createDataFrame([(f"{start} {prose(1, 50)}", f"{start} {prose(2, 50)}", f"{start} {prose(1, 50)} so")], "one string, other string, edited string")
    one, other, edited = (spotsigs.signatures(F.col(name)) for name in asked.columns)
    unlike, alike = asked.select(spotsigs.likeness(one, other), spotsigs.likeness(one, edited)).first()
    assert 0 < unlike < 0.1 and 0.8 < alike < 1


def test_likeness_is_exact_for_very_different_sizes(spark):
    sets = spark.range(1).select(F.array(F.lit(0)).alias("one"), F.sequence(F.lit(0), F.lit(99)).alias("other"))
    assert sets.select(spotsigs.likeness(F.col("one"), F.col("other"))).first()[0] == 0.01


def test_token_files_round_trip(spark, docs, tmp_path):
    folder = str(tmp_path / "ids")
    path = tokenizer_path(token_files.TOKENIZER)
    files = spark.createDataFrame(token_files.write_token_files(docs, folder, path).collect())
    got = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    encoder = TextEncoder(path)
    ids = {r[0]: np.array([*np.frombuffer(encoder.encode(r[1]), encoder.dtype), 2], "<u4") for r in rows()}
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows()), key=lambda x: (x is not None, x))
    assert all((r.n_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(ids[r.doc_id])) for r in got)
    assert os.listdir(folder)


def test_any_token_is_read_directly():
    ids = np.random.default_rng(1).choice([3, 300, 70_000, 50_256], 5000)
    data = token_files.encode_file([1, None], np.array([2000, 3000]), ids)
    file = token_files.TokenFile(lambda at, size: data[at : at + size])
    assert file.doc_ids() == [1, None]
    for start, stop in ((0, 5000), (511, 513), (1024, 1025), (4999, 5000), (7, 7)):
        assert file.tokens_at(start, stop).tolist() == ids[start:stop].tolist()


def test_top_matches_equal_brute_force(spark):
    pick = np.random.default_rng(5)
    points = [(k, pick.integers(-2, 3, 4).astype(float).tolist()) for k in range(200)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (None, [1.0] * 4), (303, [float("inf")] * 4)]
    vectors = topk.integer_vectors(spark.createDataFrame(points + odd, "vec_id long, embedding array<double>"))
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_matches(vectors, F.col("vec_id") % 50 == 0, 5).collect()}
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, v in points}
    want = set()
    for q in range(0, 200, 50):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want |= {(q, n + 1, k, -score) for n, (score, k) in enumerate(best)}
    assert got == want
