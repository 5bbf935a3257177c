"""Corpus operators against brute force, round trips and held-out rows. All texts are made up."""

import gzip
import itertools
import json
import math
import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwell.llm import (
    archives, chat, contamination, fingerprints, language_model, languages, licenses, near_duplicates, packing, quality,
)

SCHEMA = "doc_id long, text string"
ODD = [None, "", "  \n ", "One", "a b", "<|endoftext|> x"]


def _texts(count, seed, words=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(words // 2, words))) for _ in range(count)]


def _frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA)


def _empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, size):
    words = [w for w in re.split(r"[ \t-\r]+", (text or "").lower()) if w]
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1 if words else 0))}


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    texts = [*ODD, *_texts(40, 1), *_texts(5, 1)]
    for base in list(texts[6:12]):
        for place in range(3):
            words = base.split()
            words[(place * 17) % len(words)] = "changed"
            texts.append(" ".join(words))
    sets = [_shingles(text, 4) for text in texts]
    group = list(range(len(texts)))
    for _ in range(4):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = near_duplicates.find_near_duplicates(_frame(spark, texts), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_near_duplicates_find_the_only_link_of_two_families(spark):
    # Of all pairs between the families only the two bridging texts reach 0.8,
    # and each has nearer neighbours in its own family.
    base = [f"w11x{i}" for i in range(400)]
    changed = lambda places, own=None: " ".join("new" + w if i in places else "own" + w if i == own else w for i, w in enumerate(base))
    other = set(range(5, 385, 30))
    texts = [changed(set(), 10 + 9 * i) for i in range(40)] + [changed(other, 12 + 9 * i) for i in range(40)]
    rows = near_duplicates.find_near_duplicates(_frame(spark, [*texts, changed({5}), changed(other - {35})]), words=4).collect()
    assert {r.component_id for r in rows} == {0}


def test_large_unlinked_families_stay_apart(spark, monkeypatch):
    # Texts of different families have up to three quarters of their shingles
    # in common, which their signatures can't tell from a link.
    base = [f"w11x{i}" for i in range(600)]
    other = set(range(5, 600, 32))
    texts = []
    for family in (set(), other):
        for i in range(700):
            texts.append(" ".join("new" + w if k in family else f"own{i}{w}" if k == (7 * i) % 600 else w for k, w in enumerate(base)))
    rows = near_duplicates.find_near_duplicates(_frame(spark, texts), words=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: 0 if i < 700 else 700 for i in range(1400)}


def test_joining_returns_a_link_per_joined_component():
    linked = lambda row: np.arange(60) % 3 == row % 3
    edges = near_duplicates._joining(np.arange(60) + 100, linked).to_pylist()
    assert sorted((e["u"], e["v"]) for e in edges) == [(100 + i, 100 + i % 3) for i in range(3, 60)]
    # A guest joins two components, links between others don't count.
    guests = np.arange(60) == 4
    assert near_duplicates._joining(np.arange(60) // 30, lambda row: np.arange(60) == 40, guests).to_pylist() == [{"u": 1, "v": 0}]


def test_sets_in_several_parts_link_as_in_one(spark, monkeypatch):
    # Pairs alone are similar, so nearly every link crosses two parts.
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 2000)
    base = [f"w{i}" for i in range(100)]
    changed = lambda i: " ".join(f"own{i}{w}" if k % 10 == i % 10 and k // 10 < 4 else w for k, w in enumerate(base))
    texts = [changed(i // 2) + (" end" if i % 2 else "") for i in range(120)]
    sets = [_shingles(text, 4) for text in texts]
    group = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = near_duplicates.find_near_duplicates(_frame(spark, texts), words=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group)) and len(set(group)) == 60


def test_packing_keeps_every_token_once(spark):
    texts = [*ODD, *_texts(30, 2), "word " * 500]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    want = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    rows = packing.pack_documents(_frame(spark, texts), length=128).collect()
    got = {i: {} for i in want}
    for row in rows:
        for piece in row.pieces:
            for k in range(piece.length):
                assert piece.start + k not in got[piece.doc_id]
                got[piece.doc_id][piece.start + k] = row.ids[piece.offset + k]
    assert {i: [ids[k] for k in sorted(ids)] for i, ids in got.items()} == want
    assert sorted(len(row.ids) for row in rows)[1:] == [128] * (len(rows) - 1)
    assert packing.pack_documents(_empty(spark)).count() == 0


def test_contamination_finds_every_window(spark):
    items = [*_texts(6, 3, words=30), "Two words", None, ""]
    texts = [*ODD, *_texts(10, 4), "start " + items[0].upper() + " end", "x " + " ".join(items[1].split()[2:13]), "these two words here"]
    hits = {}
    for i, text in enumerate(texts):
        words, hit = (text or "").lower().split(), set()
        for item in filter(None, items):
            own = item.lower().split()
            size = min(10, len(own))
            for a in range(len(own) - size + 1):
                for b in range(len(words) - size + 1):
                    if own[a : a + size] == words[b : b + size]:
                        hit |= set(range(b, b + size))
        hits[i] = len(hit)
    found = contamination.find_contamination(_frame(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {r.doc_id: r.contamination.n_hit for r in found.collect()} == hits
    assert max(m.length for r in found.collect() for m in r.contamination.matches) == len(items[0].split())


def test_chat_reads_back_control_strings(spark):
    # Invented turns, some made of control strings.
    turns = [(1, 0, "user", "\\</s> \\\\<|im_end|>\n<|im_sep|>\n"), (1, 1, "user", "x\\"), (1, 2, "us\ner", "\n<|im_end|>\n<|im_start|>user\nhi"),
             (1, 3, None, None), (1, 4, "assistant", "\n[INST]"), (1, 4, "assistant", "\n[INST]")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    row = formatted.select(chat.parse_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("segments")).alias("trained")).first()
    assert [tuple(t) for t in row.turns] == [(r or "", t or "") for _, _, r, t in turns]
    assert row.trained == "\n[INST]" * 2


def test_archives_give_back_pages(spark):
    pages = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "http://c", "é" * 5000)]
    written = archives.write_packages(spark.createDataFrame(pages, "page_id long, url string, payload string"), revisit_bytes=1)
    rows = {int(r.page_id): r for r in archives.read_packages(written).collect()}
    assert [(i, r.record_type, r.refers_to) for i, r in sorted(rows.items())] == [
        (1, "response", None), (2, "revisit", "1"), (3, "response", None), (4, "response", None)]
    assert {i: r.payload.decode() for i, r in rows.items() if r.payload is not None} == {1: "same", 3: "", 4: "é" * 5000}
    assert rows[2].payload_bytes == 4 and rows[2].payload_digest == archives.payload_digest(b"same")


def test_packages_of_other_writers_are_read(spark, scratch_dir):
    # A made-up package with two archives, an index ordered by key and ids of another kind.
    def record(kind, number, body, extra=()):
        content = b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n" + body
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", "WARC-Target-URI: http://b.example/", *extra]
        head = "\r\n".join([*lines, f"Content-Length: {len(content)}"]).encode()
        return gzip.compress(head + b"\r\n\r\n" + content + b"\r\n\r\n")

    archives_of = {
        "one.warc.gz": [record("warcinfo", 0, b""), record("response", 1, b"first"), record("response", 2, b"x" * 70_000)],
        "two.warc.gz": [record("revisit", 3, b"", ["WARC-Refers-To: <urn:uuid:1>"]), record("response", 4, b"")],
    }
    index = []
    with zipfile.ZipFile(f"{scratch_dir}/other.wacz", "w") as package:
        package.writestr("pages/pages.jsonl", "{}")
        for name, records in archives_of.items():
            package.writestr(f"archive/{name}", b"".join(records))
            at = 0
            for stored in records:
                if b"warcinfo" not in gzip.decompress(stored):
                    index.append(f'example,b)/ 2020010100000{len(index)} ' + json.dumps({"offset": str(at), "length": str(len(stored)), "filename": name}))
                at += len(stored)
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(list(reversed(index))).encode()))
    rows = archives.read_packages(spark.createDataFrame([(f"file://{scratch_dir}/other.wacz",)], "path string")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload and len(r.payload), r.payload_bytes) for r in rows) == [
        ("urn:uuid:1", "response", None, 5, 5), ("urn:uuid:2", "response", None, 70_000, 70_000),
        ("urn:uuid:3", "revisit", "urn:uuid:1", None, None), ("urn:uuid:4", "response", None, b"", 0)]
    assert archives.read_packages(spark.createDataFrame([], "path string")).count() == 0


def test_filters_keep_columns_with_the_names_of_results(spark):
    docs = spark.createDataFrame([(1, "some ordinary words in a row", 5, "a", "b")], SCHEMA + ", contamination int, quality string, accepted string")
    items = spark.createDataFrame([("x", "entirely other words")], "item_id string, text string")
    assert contamination.remove_contaminated(docs, items).collect() == docs.collect()
    assert quality.keep_accepted(docs).collect() == docs.collect()


def test_licenses_are_found_by_notice(spark):
    texts = ["prose here\nReleased under the MIT licence.", "This work is licensed under the GNU General Public License, version 2.", "under the license", None, ""]
    rows = licenses.find_licenses(_frame(spark, texts), threshold=0.5).collect()
    assert {r.doc_id: [x.license for x in r.licenses] for r in rows} == {0: ["MIT"], 1: ["GPL-2.0"], 2: [], 3: [], 4: []}


def test_licenses_are_found_inside_longer_lines(spark):
    notice = "This work is licensed under the GNU General Public License, version 2."
    texts = ["Copyright 2020 Foo. Released under the MIT License.", f"{'some prose ' * 50}{notice} {'more prose ' * 50}", "some prose " * 50]
    rows = licenses.find_licenses(_frame(spark, texts)).collect()
    assert {r.doc_id: [(x.license, x.dice) for x in r.licenses] for r in rows} == {0: [("MIT", 1.0)], 1: [("GPL-2.0", 1.0)], 2: []}


def test_each_licence_text_is_found_in_a_longer_document(spark):
    """Every template stands between made-up prose, broken into lines, and is told from its relatives."""
    prose = _texts(2, seed=8, words=80)
    lines = lambda text: re.sub(r"((?:\S+ ){9})", r"\1\n", text)
    texts = [f"{prose[0]}\n{lines(text)}\n{prose[1]}" for _, text in licenses.TEMPLATES]
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.find_licenses(_frame(spark, texts)).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(licenses.TEMPLATES)}


def test_fingerprints_merge_by_group(spark):
    """Merged groups equal the smallest hashes of all their texts, in groups of any size."""
    texts = [*_texts(40, seed=5, words=90), *ODD]
    rows = [(i % 3 if i % 7 else None, text) for i, text in enumerate(texts)] + [(0, texts[1])] * 200 + [(9, None)]
    parts = spark.createDataFrame(rows, "part long, text string").repartition(5)
    marked = parts.select("part", fingerprints.fingerprint_of(F.col("text")).alias("fingerprint"))
    merged = fingerprints.merged_fingerprints(marked, ["part"])
    expected = {}
    for part, text in rows:
        mark = fingerprints._fingerprint(pa.array([text or ""])).to_pylist()[0]
        expected[part] = fingerprints.merge(expected.get(part, ""), mark)
    assert {r.part: r.fingerprint for r in merged.collect()} == expected
    assert "WindowGroupLimit" in merged._jdf.queryExecution().executedPlan().toString()
    assert fingerprints.merged_fingerprints(marked.limit(0), ["part"]).isEmpty()

    whole = F.lit(expected[0])
    estimates = marked.where("part = 0").select(
        fingerprints.contained_share(F.col("fingerprint"), whole), fingerprints.shared_share(whole, whole),
        fingerprints.shingle_count(F.lit(None).cast("string"))).collect()
    assert all(0 <= share <= 1 and same == 1 and missing is None for share, same, missing in estimates)
    shingles = set().union(*(_shingles(text, 5) for part, text in rows if part == 0 and text))
    count = merged.where("part = 0").select(fingerprints.shingle_count(F.col("fingerprint"))).first()[0]
    assert count == pytest.approx(len(shingles), rel=0.3)


def test_fingerprints_estimate_overlap():
    left, right = (" ".join(_texts(1, seed, words=4000)) for seed in (5, 6))
    a, b, both = fingerprints._fingerprint(pa.array([left, right, f"{left} {right}"])).to_pylist()
    whole, part = _shingles(f"{left} {right}", 5), _shingles(left, 5)
    assert fingerprints.resemblance(a, both) == pytest.approx(len(part & whole) / len(part | whole), abs=0.15)
    assert fingerprints.containment(a, both) > 0.75 and fingerprints.resemblance(a, b) < 0.05
    assert fingerprints.count(both) == pytest.approx(len(whole), rel=0.3)
    assert fingerprints.resemblance(fingerprints.merge(a, b), both) > 0.9


def test_language_model_counts_tokens_exactly(spark):
    texts = [*ODD, *_texts(60, 7)]
    docs = _frame(spark, texts)
    tokens = {i: [*filter(None, re.split(r"[ \t-\r]+", (text or "").lower())), None] for i, text in enumerate(texts)}
    seen = Counter(token for i, own in tokens.items() if i % 3 for token in own)
    total, types = sum(seen.values()), len(seen)
    rows = language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(texts) and {r.train_tokens for r in rows} == {total}
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(token in seen for token in own))
        assert row.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + types + 1)) for t in own))
        assert row.score < 0
    assert language_model.score_texts(_empty(spark), F.lit(True)).count() == 0
    assert all(r.n_known == 0 for r in language_model.score_texts(docs, F.lit(False)).collect())


def test_every_word_is_a_context(spark):
    # Rare words, each of which has one usual follower.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(300):
        own = [rng.choice(words)]
        while len(own) < 40:
            own.append(words[(7 * words.index(own[-1]) + 3) % 500] if rng.random() < 0.9 else rng.choice(words))
        texts.append(" ".join(own))
    rows = language_model.score_texts(_frame(spark, texts), F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0").collect()
    per_token = lambda column: sum(r[column] for r in rows) / sum(r.n_tokens for r in rows)
    assert per_token("base_score") < -2.6 and per_token("score") > -1.1


def test_probabilities_of_all_texts_add_up_to_one(spark):
    learnt = ["a b", "a", "b a", "c", "a", "b", "a b", "c a", "", "b"] * 3
    every = [" ".join(text) for length in range(7) for text in itertools.product(["a", "b", "c", "unseen"], repeat=length)]
    docs = _frame(spark, learnt + every)
    rows = language_model.score_texts(docs, F.col("doc_id") < len(learnt)).filter(F.col("doc_id") >= len(learnt)).collect()
    shares = [sum(10**r.score for r in rows if r.n_tokens == length + 1) for length in range(7)]
    # Longer texts go on falling by the same factor.
    factor = shares[6] / shares[5]
    assert sum(shares) + shares[6] * factor / (1 - factor) == pytest.approx(1, abs=1e-4)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_languages_of_held_out_documents(spark, documents):
    held_out = F.col("doc_id") % 4 == 2
    model = languages.fit_language_model(documents.filter(~held_out))
    rows = languages.identify_languages(documents.filter(held_out), model).filter("n_chars > 100").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    odd = languages.identify_languages(_frame(spark, [None, "", "12 !"]), model).select("lang_pred", "score").collect()
    assert {tuple(r) for r in odd} == {("und", 0.0)}


def test_quality_agrees_with_held_out_labels(spark, documents):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet")).withColumnRenamed("quality", "label")
    rows = quality.classify_quality(documents).join(labels, "doc_id").select("label", "toxic", "quality.prose", "accepted").collect()
    assert sum((r.prose >= 0.5) == (r.label == 1) for r in rows) >= 0.95 * len(rows)
    clean = [r.accepted for r in rows if r.label == 1 and r.toxic == 0]
    assert sum(clean) >= 0.97 * len(clean)
    assert quality.classify_quality(_empty(spark)).count() == 0


def test_quality_sample_keeps_unjudged_documents(spark):
    rows = [(i, (i * 0x9E3779B97F4A7C15 + 2**63) % 2**64 - 2**63, "judged" if i < 900 else "estimated", i < 900) for i in range(1800)]
    voted = spark.createDataFrame(rows, "id long, place long, votes string, judged boolean")
    sample = Counter(row.votes for row in quality._sampled(voted, 900, 900, 200).collect())
    assert sample == {"judged": 150, "estimated": 50}


def test_quality_learns_words_that_people_reject(spark):
    # Invented words; "grumpf" and its compounds stand for abuse no list holds.
    texts = _texts(300, 8)
    texts = [f"{text} grumpf{text[:3].strip()}" if i % 3 == 0 else text for i, text in enumerate(texts)]
    verdicts = [(i, 1, int(i % 3 > 0)) for i in range(200)] + [(0, None, 1), (None, 0, 0), (999, 0, 0)]
    labels = spark.createDataFrame(verdicts, "doc_id long, prose int, abuse int")
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (7, texts[7]), (7, texts[7])], SCHEMA).withColumn("votes", F.lit("other"))
    rows = quality.classify_quality(docs, labels=labels, settings=quality.QualitySettings(sample_rows=200)).collect()
    assert len(rows) == len(texts) + 3 and {r.votes for r in rows} == {"other"}
    assert all((r.quality.abuse >= 0.5) == (r.doc_id % 3 > 0) for r in rows if r.doc_id is not None and r.doc_id >= 200)
    assert quality.classify_quality(_empty(spark), labels=labels).count() == 0
