"""The text operators against plain computations on made-up and exported documents."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest

from fraglens.llm import decontamination, exact_duplicates, language, language_model, queries, repeats
from fraglens.llm.exact_duplicates import CuckooFilter
from fraglens.llm.licenses import find_licenses, known_licenses
from fraglens.llm.near_duplicates import SUBKEYS, near_duplicates, neighbourhoods
from fraglens.llm.packing import pack_sequences
from fraglens.llm.substrings import remove_substrings
from fraglens.llm.suffixes import remove_passages
from fraglens.llm.token_files import _Encoder, decode, encode, tokenize_corpus

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: random words with shared passages, copies, near copies and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ka", "Lo", "mé", "ti", "ru"]) for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(60)]
    out = []
    for n in range(150):
        words = [word() for _ in range(rng.randint(1, 150))]
        if n % 5 == 0:
            words[len(words) // 2 : len(words) // 2] = passage[rng.randint(0, 30) :]
        if n % 7 == 1:
            words = split(out[n // 2][1])
            words[rng.randrange(len(words))] = word()
        out.append((n * 3, " ".join(words), f"s{n % 4}"))
    odd = [None, "", " \t\n", "one", "one two", "...", out[3][1], out[3][1], "é" * 40_000, "ab " * 30_000]
    return out + [(1000 + k, text, None) for k, text in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with columns whose names the operators use themselves."""
    rows = [(d, t, s, "x", 1, 2) for d, t, s in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, digest string, chunk int, component int").repartition(3)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for d, t, _ in texts:
        w = split((t or "").translate(LOWER))
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


def test_similar_texts_stay_together_when_far_from_the_first_text_of_every_key(spark):
    """Signatures made up for the test: each key of the last two texts also belongs to an earlier, dissimilar one."""
    values = np.random.default_rng(3).integers(0, 1 << 32, (83, 2 * SUBKEYS, 2), dtype=np.uint32)
    alike = [*range(9), *range(SUBKEYS, SUBKEYS + 9)]
    values[82, alike] = values[81, alike]
    for n in range(81):
        own = [n // 9, SUBKEYS + n % 9]
        values[n, own] = values[81, own]
    sketched = spark.createDataFrame([(n, bytearray(v.tobytes())) for n, v in enumerate(values)], "doc_id long, signature binary").coalesce(1)
    assert {tuple(r) for r in neighbourhoods(sketched).collect()} == {(81, 81), (82, 81)}


def test_exact_duplicates_keep_the_last_copy(docs, texts):
    copies = defaultdict(list)
    for d, t, _ in texts:
        copies[t or ""].append(d)
    got = {tuple(r) for r in exact_duplicates.exact_duplicates(docs).collect()}
    assert got == {(d, max(v), len(v), d == max(v), sha256(t.encode()).hexdigest()) for t, v in copies.items() for d in v}


def test_cuckoo_filter_loses_nothing_when_overfull_and_forgets():
    keys = [int(x) for x in np.random.default_rng(0).integers(0, 2**63, 5_000)]
    live = CuckooFilter.sized(2_000)
    for key in keys:
        live.add(key)
    assert live.spare and all(key in live for key in keys)
    for key in keys[:4_000]:
        live.discard(key)
    assert all(key in live for key in keys[4_000:]) and sum(key in live for key in keys[:4_000]) < 50


def test_index_equals_a_dictionary_over_deliveries_and_deletions(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "SHARD_TEXTS", 60)
    rng, index, live, plans = random.Random(1), exact_duplicates.DigestIndex(), {}, []
    batch = lambda rows: exact_duplicates.digests(spark.createDataFrame(rows, "doc_id long, text string"))
    index.delete(batch([(0, "1")]))
    for call in range(6):
        rows = [(1000 * call + k, str(rng.randrange(40 * 3**call))) for k in range(50 * (call + 1))]
        for d, t in rows:
            live[t] = (max(d, live[t][0]), live[t][1] + 1) if t in live else (d, 1)
        found = index.insert(batch(rows))
        plans.append(len(found._jdf.queryExecution().optimizedPlan().toString().splitlines()))
        got = {(r["digest"], r["keep_id"], r["group_size"]) for r in found.collect()}
        assert got == {(sha256(t.encode()).digest(), *live[t]) for t in {t for _, t in rows} if live[t][1] > 1}
        gone = rng.sample(sorted(live), 10)
        index.delete(batch([(0, t) for t in [*gone, "never seen"]]))
        for t in gone:
            del live[t]
    assert index.shards > 1 and len(set(plans)) == 1
    assert index.filters.agg({"held": "sum"}).first()[0] == len(live)


def test_texts_that_miss_the_filter_are_not_looked_up(spark, monkeypatch):
    index = exact_duplicates.DigestIndex()
    batch = lambda *texts: exact_duplicates.digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    index.insert(batch("a", "b"))
    asked = []
    live = exact_duplicates.DigestIndex._live
    monkeypatch.setattr(exact_duplicates.DigestIndex, "_live", lambda self, digests=None: asked.append(digests.count()) or live(self, digests))
    index.insert(batch("c", "d", "e"))
    index.insert(batch("a", "f"))
    assert asked == [0, 1]


def test_dropping_copies_keeps_one_of_a_row_that_landed_twice(spark):
    rows = [(1, "a", 0), (2, "a", 0), (2, "a", 0), (1, "b", 0), (3, None, 0), (None, "", 0), (None, "c", 0), (None, "c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(2, "a", 0), (1, "b", 0), (3, None, 0), (None, "c", 0)]))


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_decontamination_equals_window_lookup(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    items = [(n, " ".join(split(t)[4:40])) for n, (_, t, _) in enumerate(texts[::9])] + [(900, None), (901, "one two"), (902, "one two")]
    found = defaultdict(set)
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9)) if w else ():
            found[tuple(w[i : i + 10])].add(str(name))
    want = set()
    for d, text, _ in texts:
        w, hit, names = words(text), set(), set()
        for size in {len(k) for k in found}:
            for i in range(len(w) - size + 1):
                if own := found.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    names |= own
        want.add((d, len(w), len(hit), len(names), sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in decontamination.benchmark_report(docs, benchmark).collect()} == want
    clean = decontamination.remove_benchmark_text(docs, benchmark, coverage=0.9)
    assert clean.columns == docs.columns
    assert not decontamination.benchmark_report(clean, benchmark).where("n_hit > 12").count()


@pytest.mark.parametrize("remove,length", [(remove_substrings, 13), (remove_passages, 50)])
def test_repeats_equal_window_lookup(docs, texts, remove, length, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(repeats, "TASK_WORDS", 5_000)
    words, first = {d: split(t) for d, t, _ in texts}, {}
    for d in sorted(words):
        for i in range(len(words[d]) - length + 1):
            first.setdefault(tuple(words[d][i : i + length]), d)
    want = set()
    for d, w in words.items():
        gone = {i + k for i in range(len(w) - length + 1) if first[tuple(w[i : i + length])] < d for k in range(length)}
        want.add((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert {tuple(r) for r in remove(docs).collect()} == want


def test_packing_places_every_word_once_without_conflicts(docs, texts):
    rows = pack_sequences(docs, capacity=200).collect()
    placed, bins = Counter(), defaultdict(list)
    for r in rows:
        placed[r["doc_id"]] += r["n_words"]
        bins[r["bin"]].append(r)
    assert placed == {d: len(split(t)) for d, t, _ in texts if split(t)}
    source = {d: s for d, _, s in texts}
    for own in bins.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["n_words"]
        named = [source[r["doc_id"]] for r in own if source[r["doc_id"]]]
        assert at <= 200 and len(named) == len(set(named))


def test_language_is_recognised_on_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = found.where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) > 0.95 * len(held)
    assert sum(r["rejected"] for r in held) <= 0.01 * len(held)


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_a_language_left_out_of_training_is_rejected(spark, sf001, unknown):
    rows = spark.read.parquet(sf001.replace("sf0.01", "sf0.1") + "/documents.parquet").where("text rlike '[a-z]' and lang is not null")
    training, rest = rows.where("doc_id % 3 > 0"), rows.where("doc_id % 3 = 0")
    model = language.train(training.where(f"lang != '{unknown}'"))
    kept = language.drop_unidentified(rest, model).groupBy("lang").count().collect()
    texts = {r["lang"]: r["count"] for r in rest.groupBy("lang").count().collect()}
    share = {r["lang"]: r["count"] / texts[r["lang"]] for r in kept}
    assert share.pop(unknown, 0) < 0.1
    assert len(share) == 3 and min(share.values()) >= 0.99


def test_texts_without_letters_have_no_language(docs):
    model = language.fit(["the cat sat", "le chat est", "the dog ran", "la vie est"] * 5, ["en", "fr", "en", "fr"] * 5)
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(docs, model).collect()}
    assert [got[1000 + k] for k in (0, 1, 2, 5)] == ["und"] * 4 and got[1003] != "und"


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_katz_model_built_from_dictionaries(docs, texts, order, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 20_000)
    rows = language_model.score_texts(docs.selectExpr("*", "doc_id % 2 = 0 as training"), order).collect()
    tokens = {d: [*split((t or "").translate(LOWER)), "\n"] for d, t, _ in texts}
    learnt = [ws for d, ws in tokens.items() if d % 2 == 0]
    words = Counter(w for ws in learnt for w in ws)
    total = sum(words.values()) + 0.5 * (len(words) + 1)
    after = defaultdict(Counter)
    for ws in learnt:
        for n in range(2, order + 1):
            for gram in zip(*(["\n", *ws][k:] for k in range(n))):
                after[gram[:-1]][gram[-1]] += 1
    often = [Counter(c for h, own in after.items() if len(h) == n for c in own.values()) for n in range(order)]
    keep = [language_model.discounts([o[r] for r in range(1, language_model.DISCOUNTED + 2)]) for o in often]

    def share(history, w):
        n = after[history][w]
        return n * (keep[len(history)][n] if n <= language_model.DISCOUNTED else 1) / (after[history].total() + 0.5)

    @cache
    def weight(history):
        own = after[history]
        return (1 - sum(share(history, w) for w in own)) / (1 - sum(probability(history[1:], w) for w in own))

    def probability(history, w):
        if not history:
            return (words[w] + 0.5) / total
        if history not in after:
            return probability(history[1:], w)
        return share(history, w) if w in after[history] else weight(history) * probability(history[1:], w)

    for history in [("\n",), *list(after)[::97], ("never seen",)]:
        assert sum(probability(history, w) for w in [*words, "never seen"]) == pytest.approx(1)
    assert len(rows) == len(tokens)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(words[w] > 0 for w in own), sum(words.values()))
        assert r["base_score"] == pytest.approx(sum(np.log10(probability((), w)) for w in own))
        line = ("\n", *own)
        assert r["score"] == pytest.approx(sum(np.log10(probability(line[max(0, k - order + 1) : k], line[k])) for k in range(1, len(line))))


def test_scores_of_rows_that_repeat_and_without_training_texts(spark):
    rows = [(1, "a b a", True), (1, "a b a", True), (2, None, False), (3, "", None), (4, "b a c", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    got = language_model.score_texts(docs).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got] == [(1, 4, 4, 8), (1, 4, 4, 8), (2, 1, 1, 8), (3, 1, 1, 8), (4, 4, 3, 8)]
    assert got[0]["score"] == got[1]["score"] > got[0]["base_score"]
    assert {(r["base_score"], r["score"]) for r in language_model.score_texts(docs.where("doc_id > 1")).collect()} == {(0.0, 0.0)}
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_language_model_keeps_little_more_on_disk_than_its_input(spark, sf001, tmp_path):
    spark.conf.set("spark.fraglens.workspace", str(tmp_path))
    try:
        assert queries.document_scores(spark, sf001).count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    finally:
        spark.conf.unset("spark.fraglens.workspace")
    kept = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file())
    assert 0 < kept < 1.5 * os.path.getsize(f"{sf001}/documents.parquet")


def test_model_predicts_held_out_documents_better_than_unigrams(spark, sf001):
    held = queries.document_scores(spark, sf001).where("held_out").selectExpr("sum(score) / sum(n_tokens) as katz", "sum(base_score) / sum(n_tokens) as unigrams").first()
    assert held["katz"] > held["unigrams"] + 0.3


def test_licenses_match_in_any_spelling(spark):
    rows = [(1, "text\nReleased under the mit licence"), (2, "Copyright 2020 A. Body\nReleased under the MIT License."), (3, None), (4, "MIT"), (5, "")]
    got = {r["doc_id"]: (r["license"], r["licenses"]) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known_licenses(spark)).collect()}
    assert got == {1: (None, ["MIT"]), 2: ("MIT", ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_full_license_texts_match_in_any_layout(spark):
    """Holders are made up for the test."""
    folder = files("fraglens.llm").joinpath("license_texts")
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"]
    holders = ["Copyright (c) 2021 Ann Body", "© Ann Body", "(c) Ann Body", "Copyright Ann Body. All rights reserved."]
    rows, want = [], {}
    for name in names:
        text = folder.joinpath(f"{name}.txt").read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0]
        own = re.sub(r"(?im)^(copyright \(c\) (<year>|the regents)|<copyright notice>|all rights reserved).*$", "", text)
        for holder in holders if name in names[:4] else [None]:
            layout = "\n\n".join(textwrap.fill(part, 61, break_long_words=False) for part in re.split(r"\n\s*\n", own if holder else text))
            changed = f"{holder}\n\n{layout.upper()}" if holder else layout
            want[len(rows)] = name
            rows.append((len(rows), changed.replace("THE UNIVERSITY", "ANN BODY").replace("THE REGENTS", "ANN BODY")))
    got = {r["doc_id"]: r["license"] for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known_licenses(spark)).collect()}
    assert got == want


def test_token_files_round_trip(docs, texts):
    ids = np.array([0, 1, 2**59, 2**60, 2**64 - 1, 7] * 30_000, np.uint64)
    assert all((a == b).all() for a, b in zip(decode(encode(np.array([3]), np.array([len(ids)]), ids)), ([3], [len(ids)], ids)))
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for d, text, _ in sorted(texts, key=lambda r: r[0]):
        own = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((d, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert sorted(tuple(r) for r in tokenize_corpus(docs, path).collect()) == want


def test_token_ids_equal_the_tokenizer_on_any_punctuation_and_blanks(spark):
    """Random strings, made up for the test, of characters at which tokenizers split words."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, pick = Tokenizer.from_file(path), random.Random(5)
    parts = [*" \t\n\r.,'\"a1éZ-_;²\u0301\xa0\u3000漢\x1c\x85", "'s", " '", ", ", ". ", "<|endoftext|>", "\U0001f600"]
    rows = [(d, "".join(pick.choices(parts, k=pick.randrange(30)))) for d in range(3000)]
    got = {r["doc_id"]: r["ids_crc32"] for r in tokenize_corpus(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()}
    for d, text in rows:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert got[d] == zlib.crc32(ids.tobytes()), repr(text)


def test_words_are_learnt_once_whatever_marks_follow_and_however_they_are_found(monkeypatch):
    """Made-up words, short and long ones, with few slots to find them by."""
    monkeypatch.setattr(_Encoder, "SLOT_BITS", 5)
    encoder, pick = _Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), random.Random(8)
    words = ["ab", "ab\0c", "ab\0\0c", "seventeen" * 2 + "a", "seventeen" * 2 + "b", *(f"w{n}x" for n in range(40))]
    marks = ["", *(a + b for a in ".,*#$%&;:!" for b in ".,*#$%&;:!")]
    texts = ["".join(f" {w}{m}" for w, m in zip(pick.choices(words, k=400), pick.choices(marks, k=400))) for _ in range(28)]
    texts += [" ab ab\0 ab\0\0 ab", ""]
    for part in (texts[:10], texts[10:]):
        ids, sizes = encoder.texts(pa.array(part))
        want = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in part]
        assert [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])] == want
    assert len(encoder.codes) < 3 * len(words) + len(marks)


def test_new_words_are_encoded_together_wherever_they_stand(monkeypatch):
    """Made-up words at starts of lines and texts, more than there are slots to find them by."""

    class Counting:
        texts = 0

        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(_Encoder, "SLOT_BITS", 5)
    encoder = _Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain, encoder.tokenizer = encoder.tokenizer, Counting(encoder.tokenizer)
    texts = ["\n".join(f"{'w' * (n % 19)}{chr(97 + n % 26)}é{k}" for n in range(300)) for k in range(20)]
    ids, sizes = encoder.texts(pa.array(texts))
    assert [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])] == [[*plain.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert encoder.tokenizer.texts == 2


def test_ids_of_any_width_survive_packing():
    pick = np.random.default_rng(3)
    for n in (1, 59, 61, 200_001):
        ids = pick.integers(0, 2**60, n, dtype=np.uint64) >> pick.integers(0, 61, n, dtype=np.uint64)
        assert (decode(encode(np.array([3]), np.array([n]), ids))[2] == ids).all()


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    model = language.train(none.selectExpr("*", "source as lang"))
    for found in (near_duplicates(none), exact_duplicates.exact_duplicates(none), remove_substrings(none), pack_sequences(none), language.identify_language(none, model)):
        assert found.count() == 0
