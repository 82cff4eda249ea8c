"""Corpus operators against plain versions of the same computation, on small made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnscore.llm import (byte_bpe, chat, licenses, packing, quality_classifier, quality_rules, simhash, token_counts,
                          warc, weighted_sampling)
from txnscore.llm.components import connected_components

# Made up for these tests: odd white space, marks, scripts, control strings, long runs and repeats.
TEXTS = [None, "", " \n\t ", "one", "The cat sat. The cat sat.\nThe cat sat.\nNew line", "ΣΑΣ İstanbul don't we'LL",
         "a<|endoftext|>b  c\x1cd　e", "日本語 テスト🙂 12345 ½", "a" * 3000, "word " * 2000,
         "## $$ | x | y |\r\n\r\nx", "The cat sat. The cat sat.\nThe cat sat.\nNew line", "a\\b </s>[INST] <|end|>"]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "en", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_tokens string")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(texts):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    got = token_counts.count_tokens(texts, "doc_id", "text", path).collect()
    assert {r.doc_id: r.n_tokens for r in got} == want
    assert {r.doc_id: r.n_bytes for r in got} == {i: len((t or "").encode()) for i, t in enumerate(TEXTS)}


def test_byte_bpe_equals_the_library_and_decodes_back(texts):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        encoder = byte_bpe.PrefixEncoder(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(texts, "doc_id", "text", path), path).collect()
    assert {r.doc_id: r.token_ids for r in rows} == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert all(bytes(r.decoded).decode() == (TEXTS[r.doc_id] or "") for r in rows)
    # Appending to a piece, or changing its end, keeps the entries before the change.
    table = encoder.extend(b"internationalisation", [])
    longer = encoder.extend(b"internationalisations", list(table))
    edited = encoder.extend(b"internationalism", table[:15])
    assert longer == encoder.extend(b"internationalisations", [])
    assert edited == encoder.extend(b"internationalism", [])


def test_byte_bpe_decodes_missing_ids_and_forgets_long_texts(spark, monkeypatch):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    rows = spark.createDataFrame([(1, None), (2, []), (3, [0, 256, 0]), (4, None)], "id int, token_ids array<int>")
    with open(path, "rb") as f:
        encoder = byte_bpe.PrefixEncoder(f.read())
    want = encoder.tokens[0] + encoder.tokens[256] + encoder.tokens[0]
    assert {r.id: bytes(r.decoded) for r in byte_bpe.decode_ids(rows, path).collect()} == {1: b"", 2: b"", 3: want, 4: b""}
    # Made up: many long texts without blanks, and more words than may be remembered.
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 1 << 18)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    for i in range(20):
        texts = [f"{i}x" * 500 + f" word{i}{k}, again{k}." for k in range(200)]
        assert [np.frombuffer(p, np.int32).tolist() for p in encoder.encode(texts)] == [library.encode_ordinary(t) for t in texts]
        assert max(map(len, encoder.known), default=0) <= 64 and encoder.known.held <= 1 << 18


def test_byte_bpe_remembers_a_word_once_whatever_follows_it():
    with open(tokenizer("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        encoder = byte_bpe.PrefixEncoder(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    # Made up: a word before different marks, then words that meet digits, marks and odd white space.
    texts = [" Überzwölf, Überzwölf. Überzwölf! Überzwölf? Überzwölf\n",
             "it's,it's\n\nit 've\n've a1,b2 слово,слово.\tλόγος\xa0λόγος; e\u0301e\u0301, _x_ ×÷, \n x\n\n"]
    packed = encoder.encode(texts[:1])
    assert sum("Überzwölf" in text for text in encoder.known) == 1
    packed += encoder.encode(texts[1:])
    assert [np.frombuffer(p, np.int32).tolist() for p in packed] == [library.encode_ordinary(t) for t in texts]


def test_quality_measures_equal_a_plain_count(texts):
    def plain(text: str) -> tuple[int, ...]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(covered))

    got = quality_rules.measure(texts, "doc_id", "text", "lang").collect()
    assert {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: plain(t or "") for i, t in enumerate(TEXTS)}


def test_cutoffs_keep_their_promise_and_need_enough_labels(spark):
    plain, marked = "good words " * 5, "bad *** words ### "
    varied = F.concat_ws(" ", *[F.hex(F.xxhash64("id", F.lit(i))) for i in range(60)])
    docs = spark.range(3_000).select("id", F.concat(varied, F.when(F.col("id") % 10 == 0, F.lit(marked * 30))
                                                    .otherwise(F.lit(plain))).alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("id", (F.col("id") % 10 != 0).alias("good"))
    measured = quality_rules.measure(docs, "id", "text", "lang").withColumn("n_repeat_words", F.lit(0))
    cutoffs = quality_rules.choose_cutoffs(measured, labels)
    judged = quality_rules.judge(measured, cutoffs).join(labels, "id").groupBy("good", "kept").count().collect()
    assert {(r.good, r.kept) for r in judged} == {(True, True), (False, False)}
    assert quality_rules.choose_cutoffs(measured, labels.limit(200)).count() == 0


def test_every_language_gets_cutoffs_from_few_labels(spark):
    # Made up: in each of four languages, 300 good texts and 30 with many symbols.
    words = F.concat_ws(" ", *[F.hex(F.xxhash64("id", F.lit(i))) for i in range(60)])
    docs = spark.range(1_320).select("id", F.when(F.col("id") % 11 == 0, F.replace(words, F.lit("A"), F.lit("#")))
                                     .otherwise(words).alias("text"), (F.col("id") % 4).cast("string").alias("lang"))
    labels = docs.select("id", (F.col("id") % 11 != 0).alias("good"))
    judged = quality_rules.apply_rules(docs, labels, "id", "text", "lang").join(labels, "id")
    assert judged.where(F.col("kept") != F.col("good")).count() == 0
    # Labels that say nothing about the text prove no cutoff that rejects many good ones.
    noise = docs.select("id", (F.xxhash64("id") % 2 == 0).alias("good"))
    judged = quality_rules.apply_rules(docs, noise, "id", "text", "lang").join(noise, "id")
    assert judged.where("good AND NOT kept").count() <= 0.02 * judged.where("good").count()


def test_binomial_probability_is_exact(spark):
    from math import comb

    want = sum(comb(400, i) * 0.01 ** i * 0.99 ** (400 - i) for i in range(3))
    got = spark.range(1).select(quality_rules.binomial_at_most(
        F.lit(2).cast("bigint"), F.lit(400).cast("bigint"), 0.01)).first()[0]
    assert got == pytest.approx(want)


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = [(i, " ".join(rng.choice(vocabulary, 200))) for i in range(40)]
    rows += [(100 + i, f"{text} tail") for i, text in rows[:20]] + [(200, None), (201, " "), (202, rows[0][1].upper())]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "id bigint, text string"), "id", "text").collect()
    prints = {i: simhash.fingerprint(t or "", 3) for i, t in rows}
    assert {r.id: r.simhash for r in found} == prints
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3:
                    component[a] = component[b] = min(component[a], component[b])
    assert {r.id: r.component_id for r in found} == component


def test_split_tiles_find_every_link(spark):
    rng = np.random.default_rng(6)
    base = int(rng.integers(1 << 62))
    prints = sorted({base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (150, 2))})
    rows = spark.createDataFrame(list(enumerate(prints)), "id bigint, simhash bigint")
    for tile_rows in (7, 4096):
        roots = connected_components(simhash.link_fingerprints(rows, tile_rows=tile_rows))
        linked = {r.node for r in roots.collect() if r.component == 0}
        reached, edge = {0}, [0]
        while edge:
            a = edge.pop()
            near = {i for i, p in enumerate(prints) if (p ^ prints[a]).bit_count() <= 3} - reached
            reached |= near
            edge += near
        assert linked == reached - {0}


def test_components_of_chains_loops_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 200), (200, 100), (7, 7)] + [(300 + i, 300) for i in range(1, 40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, 200: 100, **{300 + i: 300 for i in range(1, 40)}}


def test_fingerprints_estimate_weighted_jaccard(spark):
    a = ", ".join(f"phrase number {i}" for i in range(300))
    b = ", ".join(f"phrase number {i}" for i in range(150, 450))
    rows = spark.createDataFrame([(1, a), (2, b), (3, a), (4, None), (5, " ")], "id int, text string")
    got = {r.id: r.fingerprint for r in weighted_sampling.fingerprint_texts(rows, ["id"], "text", 200).collect()}
    assert got[1] == got[3] and got[4] == got[5] == "0" * 1200
    pair = spark.createDataFrame([(got[1], got[2])], "a string, b string")
    assert pair.select(weighted_sampling.likeness(F.col("a"), F.col("b"), 200)).first()[0] == pytest.approx(1 / 3, abs=0.12)


def test_fingerprints_weigh_repeated_phrases(spark):
    # Made up: the same lines, said once, four times and with every other line said four times.
    lines = [f"line{i} says word{i}" for i in range(80)]
    texts = [" ".join(lines), " ".join(line for line in lines for _ in range(4)),
             " ".join(line for i, line in enumerate(lines) for _ in range(4 if i % 2 else 1))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    prints = {r.id: r.fingerprint for r in weighted_sampling.fingerprint_texts(rows, ["id"], "text", 400).collect()}

    def phrases(text):
        words = text.split()
        return Counter(zip(words, words[1:], words[2:]))

    for a, b in ((0, 1), (0, 2), (1, 2)):
        one, two = phrases(texts[a]), phrases(texts[b])
        truth = sum((one & two).values()) / sum((one | two).values())
        pair = spark.createDataFrame([(prints[a], prints[b])], "a string, b string")
        assert pair.select(weighted_sampling.likeness(F.col("a"), F.col("b"), 400)).first()[0] == pytest.approx(truth, abs=0.1)


def test_fingerprints_survive_one_edit_in_any_script(spark):
    # Made up: texts without punctuation or blanks, each with one change in the middle.
    han = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(300))
    words = " ".join(f"слово{i}" for i in range(200))
    marked = " ".join(f"w{i} ###" for i in range(150))
    rows = [(i, v, f"{t[:len(t) // 2]}{'文' * v}{t[len(t) // 2:]}") for i, t in enumerate((han, words, marked)) for v in (0, 1)]
    prints = weighted_sampling.fingerprint_texts(
        spark.createDataFrame(rows, "id int, edited int, text string"), ["id", "edited"], "text")
    pairs = prints.groupBy("id").agg(*[F.max(F.when(F.col("edited") == v, F.col("fingerprint"))).alias(f"f{v}") for v in (0, 1)])
    near = pairs.select(weighted_sampling.likeness(F.col("f0"), F.col("f1"))).collect()
    assert len(near) == 3 and min(r[0] for r in near) > 0.8


def test_fingerprints_tell_near_copies_apart(spark):
    # Made up: 200 texts and copies whose last ten words differ, with a similarity of 0.9.
    words = lambda i, v: " ".join(f"t{i}w{k}" if k < 182 else f"t{i}v{v}w{k}" for k in range(192))
    rows = [(i, v, words(i, v)) for i in range(200) for v in (0, 1)]
    prints = weighted_sampling.fingerprint_texts(
        spark.createDataFrame(rows, "id int, edited int, text string"), ["id", "edited"], "text")
    pairs = prints.groupBy("id").agg(*[F.max(F.when(F.col("edited") == v, F.col("fingerprint"))).alias(f"f{v}") for v in (0, 1)])
    assert pairs.where(weighted_sampling.likeness(F.col("f0"), F.col("f1")) < 0.8).count() <= 6


def test_archives_read_back(spark, scratch_dir):
    rows = [(3, "http://a", "same"), (1, "http://b", "same"), (2, None, None), (4, "http://c\r\n", ""),
            (5, "http://d", "é" * 200_000), (None, "http://e", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = f"file://{scratch_dir}/archives"
    warc.write_archives(warc.mark_revisits(pages, "page_id", "url", "html"), folder, "2024-01-01T00:00:00Z")
    got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert all(r.valid for r in got.values())
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("response", None), "3": ("revisit", "1"), "2": ("response", None), "4": ("revisit", "2"),
        "5": ("response", None), None: ("response", None)}
    assert bytes(got["5"].payload).decode() == "é" * 200_000 and got["3"].payload_bytes == 4


def test_chats_read_back_from_examples(spark):
    # Invented turns whose texts look like control tokens.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|>\\ x"), (1, 2, None, None),
             (1, 3, "assistant", ""), (1, 4, "user", "tail"), (2, 0, "us\ner", "no reply"), (None, None, "assistant", "y")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    examples = chat.format_conversations(frame)
    assert examples.groupBy("conv_id").count().where("conv_id = 1").first()["count"] == 3
    longest = max((r.text for r in examples.where("conv_id = 1").collect()), key=len)
    assert chat.parse_turns(longest) == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert "</s>" not in longest and "[INST]" not in longest
    got = {r.conv_id: r for r in chat.summarise_conversations(examples).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (5, len("<|end|>\\ x"), 1, 0)
    assert got[None].loss_chars == 1


def test_licences(spark):
    rows = [(1, "Text.\nLicensed under the Apache License, Version 2.0.\nMore"), (2, None), (3, "no licence here"),
            (4, f"{licenses.SENTENCES['mit-grant']}:\n\n{licenses.SENTENCES['mit-inclusion']}.\nAll rights reserved.")]
    got = licenses.find_licences(spark.createDataFrame(rows, "id int, text string"), "id", "text").collect()
    assert {r.id: r.licences for r in got} == {1: ["Apache-2.0"], 2: [], 3: [], 4: ["MIT", "All-rights-reserved"]}


def test_licences_in_wrapped_texts():
    matcher = licenses.LicenceMatcher(licenses.SENTENCES, licenses.RULES)
    found = lambda text: matcher.licences(matcher.identifiers(text))
    assert found("This work is licensed under the\nGNU General Public License, version\n3.") == ["GPL-3.0-only"]
    assert found("Copyright 2020 A\nAll rights reserved\nMore") == ["All-rights-reserved"]
    assert found("   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n") == ["Apache-2.0"]
    assert found("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU "
                 "Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of "
                 "the License, or (at your option) any later version.") == ["LGPL-2.1-or-later"]
    assert found("This Source Code Form is subject to the terms of the\nMozilla Public License, v. 2.0.") == ["MPL-2.0"]
    assert found("This work is licensed under a\nCreative Commons Attribution-ShareAlike 4.0\nInternational "
                 "License.") == ["CC-BY-SA-4.0"]
    # Every sentence is found again when it is wrapped before each of its words.
    for name, sentence in licenses.SENTENCES.items():
        assert matcher.identifiers(sentence.replace(" ", "\n")) == [name]


def test_a_named_holder_keeps_the_third_clause():
    matcher = licenses.LicenceMatcher(licenses.SENTENCES, licenses.RULES)
    clauses = [licenses.SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    found = lambda parts: matcher.licences(matcher.identifiers("\n\n".join(f"{p}." for p in parts)))
    # An invented company stands where the template says "the copyright holder".
    named = clauses[3].replace("the copyright holder", "Example Data\nSystems, Inc.", 1)
    assert named != clauses[3]
    assert found(clauses) == found([*clauses[:3], named]) == ["BSD-3-Clause"]
    assert found(clauses[:3]) == ["BSD-2-Clause"]


def test_grades_of_held_out_texts(spark):
    rng = np.random.default_rng(7)
    # Made up: grade 0 texts hold a marker word, grade 1 texts many marks.
    def text(grade: int) -> str:
        words = [f"w{i}" for i in rng.integers(0, 3000, 80)]
        return " ".join([*words, "vile"] if grade == 0 else [w + "!!" for w in words] if grade == 1 else words)

    rows = [(i, text(i % 3), i % 3) for i in range(900)]
    docs = spark.createDataFrame(rows, "id bigint, text string, grade int")
    model = quality_classifier.train(docs, docs.where("id < 600").select("id", "grade"), "id", "text", 3)
    graded = quality_classifier.grade_texts(docs, model, "id", "text", 2).join(docs, "id").where("id >= 600")
    right = graded.where(F.col("selected") == (F.col("grade") == 2)).count()
    assert right >= 290
    empty = docs.limit(0)
    assert quality_classifier.grade_texts(docs, quality_classifier.train(
        docs, empty.select("id", "grade"), "id", "text", 3), "id", "text", 2).count() == 900


def test_bucket_limits_are_optimal():
    from itertools import combinations

    rng = np.random.default_rng(8)
    for _ in range(30):
        lengths = sorted({int(x) for x in rng.integers(1, 60, 9)})
        counts = [int(x) for x in rng.integers(1, 50, len(lengths))]

        def padded(limits) -> int:
            return sum(c * min(b for b in limits if b >= x) for x, c in zip(lengths, counts, strict=True))

        best = min(padded([*some, lengths[-1]]) for some in combinations(lengths[:-1], min(2, len(lengths) - 1)))
        assert padded(packing.best_limits(lengths, counts, 3)) == best


def test_batches_fill_their_budget(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 3 > 0, (F.col("id") * 7919) % 900).alias("n"))
    packed = packing.pack(rows, "id", "n", buckets=4, tokens_per_batch=4096)
    batches = packed.groupBy("padded_length", "batch").agg(F.count("id").alias("n"), F.max("length").alias("longest"))
    assert packed.count() == 40_000
    assert batches.where("n * padded_length > 4096 OR longest > padded_length").count() == 0
    # All batches of a bucket but one are full.
    short = batches.where("n < floor(4096 / padded_length)").groupBy("padded_length").count()
    assert short.where("count > 1").count() == 0
    assert packing.pack(rows.limit(0), "id", "n").count() == 0
