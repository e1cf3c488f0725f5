"""Document operators against plain Python on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents
from wayline.llm import byte_model, license_notices, licenses, line_runs, packing, pieces, quality, set_join
from wayline.llm.hashing import PUNCTUATION, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str) -> str:
    return text.encode().lower().decode()


def test_text_statistics(docs):
    for row in quality.apply_quality_rules(docs, min_words=5).collect():
        words = WORD.findall(row.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 5 or 2 * len(repeated) > len(words))


def test_common_lines_go_and_depleted_texts_are_rejected(spark):
    rows = [(i, f"menu of the site\nown words {i} and more of them") for i in range(6)]
    rows += [(9, "menu of the site\nshort"), (10, "no menu here at all")]
    docs = spark.createDataFrame([(*r, "h") for r in rows], "doc_id long, text string, source string")
    found = quality.apply_quality_rules(docs, min_words=1, max_texts=3).collect()
    clean = {r.doc_id: r.clean_text for r in found}
    assert sum("menu of the site" in text for text in clean.values()) == 1
    assert clean[10] == "no menu here at all"
    rejected = {r.doc_id for r in found if not r.kept}
    assert rejected <= {9}
    assert (clean[9] == "short") == (rejected == {9})


def test_ordinary_lines_of_large_hosts_stay(spark):
    """In one host of 400 texts, 30 % share a menu, 5 % a sentence, and all a heading."""
    rows = []
    for i in range(400):
        lines = ["References", f"text {i} has a line of its own"]
        lines += ["menu of the whole site"] * (i % 10 < 3) + ["this is an ordinary sentence"] * (i % 20 == 5)
        rows.append((i, "\n".join(lines), "h"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality.apply_quality_rules(docs, min_words=1, max_texts=3, max_texts_percent=10).collect()
    count = Counter(line for r in found for line in r.clean_text.split("\n"))
    assert count["References"] == 400
    assert count["this is an ordinary sentence"] == 20
    assert count["menu of the whole site"] == 1


def test_line_dedup(docs):
    rows = docs.collect()
    smallest = -1

    def key(line: str) -> str:
        return lowered(line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for row in rows:
        for line in (row.text or "").split("\n"):
            holders[key(line)].add(smallest if row.doc_id is None else row.doc_id)
    expected = Counter()
    for row in rows:
        lines = (row.text or "").split("\n")
        own = smallest if row.doc_id is None else row.doc_id
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or own == max(holders[key(x)])]
        expected[row.doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    found = line_runs.drop_repeated_lines(docs, batches=5)
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.collect()) == expected


def test_pieces_round_trip(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = docs.select("text", pieces.encode(F.col("text"), model).alias("ids"))
    for row in encoded.withColumn("back", pieces.decode(F.col("ids"), model)).collect():
        assert row.ids == processor.encode(row.text or "")
        assert row.back == processor.decode(row.ids)
    both = docs.select("text", pieces.round_trip(F.col("text"), model).alias("pieces")).select("text", "pieces.*")
    for row in both.toDF("source", "ids", "back").collect():
        assert row.ids == processor.encode(row.source or "")
        assert row.back == processor.decode(row.ids)


def test_packing_holds_every_token_once(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    packed = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), size=256).collect()
    expected = Counter()
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        for i in range(0, len(ids), 256):
            expected[row.doc_id, i, len(ids[i : i + 256]), zlib.crc32(ids[i : i + 256]), len(ids)] += 1
    assert Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in packed) == expected
    sequences = defaultdict(list)
    for p in packed:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


def test_long_white_space_keeps_its_tokens(spark):
    """A run of a million line feeds ends a made-up text."""
    folder = os.environ["TOKENIZER_DIR"]
    text = "a  b \n\n c" + "\n" * 1_000_000
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    packed = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    assert {p.doc_tokens for p in packed} == {len(tokenizer.encode(text, add_special_tokens=False).ids) + 1}


@pytest.mark.parametrize("counts", [{}, {1: 5000}, {256: 3, 200: 7, 57: 2, 56: 9}, {129: 10}])
def test_packing_plan_places_each_rank_once(counts):
    slots = packing.plan_packs(counts, 256)
    ranks = Counter((s.length, r) for s in slots for r in range(s.rank_from, s.rank_to))
    assert ranks == Counter((length, r) for length, n in counts.items() for r in range(n))
    if counts == {1: 5000}:
        assert max(s.sequence_from + s.rank_to - s.rank_from for s in slots) == 20


def linked_groups(rows: list, size: int, percent: int) -> Counter:
    """(key, set size, smallest key of the group, linked sets) of every row, from all pairs of sets."""
    sets = []
    for row in rows:
        words = tuple((row.text or "").encode().lower().split())
        sets.append({words[i : i + size] for i in range(max(1, len(words) - size + 1))} if words else set())
    groups = list(range(len(rows)))
    links = defaultdict(set)
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= percent * len(one | other):
                groups = [groups[j] if g == groups[i] else g for g in groups]
                if one != other:
                    links[frozenset(one)].add(frozenset(other))
                    links[frozenset(other)].add(frozenset(one))
    expected = Counter()
    for i, row in enumerate(rows):
        ids = [r.doc_id for r, g in zip(rows, groups) if g == groups[i] and r.doc_id is not None]
        smallest = (min(ids) if ids else None) if sets[i] else row.doc_id
        expected[row.doc_id, len(sets[i]), smallest, len(links[frozenset(sets[i])])] += 1
    return expected


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_jaccard_groups(docs, size, percent):
    found = set_join.jaccard_groups(docs, size=size, percent=percent).collect()
    found = Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in found)
    assert found == linked_groups(docs.collect(), size, percent)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (1, 80)])
def test_jaccard_groups_of_short_texts_near_the_threshold(spark, monkeypatch, size, percent):
    monkeypatch.setattr(set_join, "BLOCK_SETS", 2)
    rng = random.Random(size)
    texts = []
    for base in range(60):
        words = [f"w{base}x{i}" for i in range(rng.randint(12, 50))]
        texts.append(" ".join(words))
        for _ in range(4):
            start, end = rng.randint(0, 3), len(words) - rng.randint(0, 3)
            texts.append(" ".join([*words[start:end], *(f"new{rng.random()}" for _ in range(rng.randint(0, 3)))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = set_join.jaccard_groups(docs, size=size, percent=percent).collect()
    found = Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in found)
    assert found == linked_groups(docs.collect(), size, percent)


def test_further_links_merge_groups(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6)], "id long, component long")
    links = spark.createDataFrame([(2, 4), (4, 5)], "src long, dst long")
    merged = {r.id: r.component for r in set_join._merged(groups, links).collect()}
    assert merged == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6}


def test_language_scores(docs):
    found = byte_model.score_documents(docs, depth=3).collect()
    rows = docs.collect()
    counts = Counter()
    for row in rows:
        if zlib.crc32(str("" if row.doc_id is None else row.doc_id).encode()) % 10:
            counts.update([*(row.text or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for row in rows:
        tokens = [*(row.text or "").encode().lower().split(), None]
        score = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        expected[row.doc_id, len(tokens), sum(counts[t] > 0 for t in tokens), round(float(score), 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert all(r.train_tokens == total and np.isfinite(r.score) and r.score < 0 for r in found)


def test_licenses(spark):
    texts = ["Some prose. Released under THE MIT *License*. More prose.", "Released under the terms of my license.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.m for r in docs.select("doc_id", licenses.find_licenses(F.col("text")).alias("m")).collect()}
    assert [(m.license, m.first_word, m.last_word, m.containment) for m in found[0]] == [("MIT", 2, 6, 1.0)]
    assert not found[1] and not found[2] and not found[3]


def test_versions_of_licenses_are_told_apart():
    notices = license_notices.usual_notices()
    index = licenses.NoticeIndex(notices, 0.8)
    texts = [text for texts in notices.values() for text in texts]
    found = [
        [match["license"] for match in matches]
        for words, counts in word_hashes(pa.array(texts), PUNCTUATION)
        for matches in index.find(words, counts)
    ]
    assert found == [[name] for name, texts in notices.items() for _ in texts]
    both = "This work is licensed under the GNU General Public License, version 2. " * 2 + "Licensed under CC BY-SA 3.0."
    ((words, counts),) = word_hashes(pa.array([both]), PUNCTUATION)
    assert [m["license"] for m in index.find(words, counts)[0]] == ["GPL-2.0", "GPL-2.0", "CC-BY-SA-3.0"]


def test_empty_tables(nothing):
    folder = os.environ["TOKENIZER_DIR"]
    assert quality.apply_quality_rules(nothing).count() == 0
    assert line_runs.drop_repeated_lines(nothing).count() == 0
    assert packing.pack_documents(nothing, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
    assert set_join.jaccard_groups(nothing).count() == 0
    assert byte_model.score_documents(nothing).count() == 0
