"""Source differences, fill-in-the-middle texts and SimHash groups against plain computations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from fraglens.llm import decontamination, fill_in_middle, simhash, source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, row int, at string, term int, component int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: a few hundred words of two languages, near copies, markers, repeated and odd rows."""
    rng = random.Random(11)
    words = [rng.choice("KLMr") + rng.choice(["a", "é", "ou"]) + rng.choice(["n", "s", "T", "日", ""]) for _ in range(60)]
    out = []
    for n in range(240):
        text = " ".join(rng.choices(words[n % 3 * 10 :], k=rng.randint(1, 90)))
        if n % 6 == 1 and n > 6:
            text = out[n - 6][1] + rng.choice(["", " x", ", x y"])
        out.append((n * 7, text, ["xx", "yy"][n % 2], f"s{n * n % 5}"))
    odd = [None, "", " \n", "one", "two Words", "a <P> b", "<M>", "é" * 9000, "ab cd " * 9000, out[3][1], "...", "𝒳𝒴 z", "<", "<P", ">P>"]
    out += [(5000 + k, t, None if k % 2 else "xx", None if k % 3 else "s1") for k, t in enumerate(odd)]
    return [*out, out[0], out[0], (9000, "only one source", "zz", "s9")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], SCHEMA).repartition(3)


def test_source_differences_equal_dense_sums(docs, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", 50)
    used, texts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        groups.add((lang or "", source or ""))
        used[lang or "", source or ""].update(found)
        texts[lang or ""].update(set(found))
    f = lambda p, q: (p - q) ** 2 // (p + q)
    want = set()
    for lang in {g[0] for g in groups}:
        terms = [t for t, n in texts[lang].items() if n >= 10]
        sources = sorted(s for g, s in groups if g == lang)
        count = {s: {t: used[lang, s][t] for t in terms} for s in sources}
        count[None] = {t: sum(count[s][t] for s in sources) for t in terms}
        p = {s: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(terms)) for t, n in c.items()} for s, c in count.items()}
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in terms), o) for o in sources if o != s]
            above = [(-f(p[s][t], p[None][t]), t) for t in terms if count[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", pairs), ("term", sorted(above, key=lambda x: (x[0], x[1].encode()))[:10])):
                want |= {(lang, s, part, item, -v, k) for k, (v, item) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())), 1)}
    got = [tuple(r) for r in source_divergence.source_divergence(docs).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {r[2] for r in got} == {"pair", "term"}


def _arranged(doc_id: int, text: str) -> tuple[str, int | None, int | None, str]:
    h = [int(sha256(f"1:{doc_id}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middles_move_to_the_end_and_back(docs, rows):
    digest = lambda text: sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text, *_ in rows:
        form, prefix, middle, output = _arranged(doc_id, text or "")
        want.append((doc_id, len(text or ""), form, prefix or 0, middle or 0, digest(output), digest(text or "")))
    pieces = fill_in_middle.arranged(docs)
    got = [tuple(r) for r in fill_in_middle.restored(pieces).fillna(0, ["prefix_chars", "middle_chars"]).collect()]
    assert sorted(got) == sorted(want)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    outputs = [(r["doc_id"], r["form"], r["output"]) for r in fill_in_middle.fill_in_middle(docs).collect()]
    assert sorted(outputs) == sorted((d, form, out) for d, t, *_ in rows for form, _, _, out in [_arranged(d, t or "")])


def test_damaged_output_does_not_restore(spark):
    """The digest of the rebuilt text depends on the output's pieces."""
    pieces = fill_in_middle.arranged(spark.createDataFrame([(k, "some words to move") for k in range(20)], "doc_id long, text string"))
    found = fill_in_middle.restored(pieces.withColumn("piece", pieces["piece"].substr(1, 5))).collect()
    assert any(r["restored_sha256"] != sha256(b"some words to move").hexdigest() for r in found)


def _fingerprint(text: str | None) -> int:
    w = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    h = [xxh64_intdigest(" ".join(w[k : k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def _components(prints: dict[int, int]) -> dict[int, int]:
    group = {d: d for d in prints}
    for a in sorted(prints):
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


def test_fingerprints_do_not_depend_on_runs(rows, monkeypatch):
    monkeypatch.setattr(simhash, "RUN_BYTES", 5)
    for _, text, *_ in rows:
        assert simhash.fingerprint((text or "").encode()) == _fingerprint(text)


def test_fingerprint_groups_equal_all_pairs(docs, rows, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_ENTRIES", 1000)
    prints = {d: _fingerprint(t) for d, t, *_ in rows}
    group = _components(prints)
    got = [tuple(r) for r in simhash.similar_fingerprints(docs).collect()]
    assert sorted(got) == sorted((d, f"{prints[d]:016x}", group[d]) for d, *_ in rows)
    assert 1 < len(set(group.values())) < len(set(prints.values()))


def test_every_pair_within_three_bits_is_linked(spark):
    """Fingerprints made up for the test: chains of one to three flipped bits, far from each other."""
    rng = random.Random(2)
    prints = {}
    for family in range(40):
        value = rng.getrandbits(64)
        for step in range(12):
            prints[family * 100 + step] = value
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
    signed = [(d, p - (1 << 64) if p >> 63 else p) for d, p in prints.items()]
    classes = spark.createDataFrame(signed, "first_id long, fingerprint long")
    got = {r["node"]: r["component"] for r in simhash.connected_fingerprints(classes).collect()}
    assert got == {d: c for d, c in _components(prints).items() if d in got} and len(got) == len(prints)


def test_wide_cells_give_the_same_links(monkeypatch):
    """One cell made up for the test, searched pair by pair and breadth first."""
    rng = random.Random(4)
    prints = [sum(1 << b for b in rng.sample(range(12), 3)) << 8 * (n % 5) for n in range(200)]
    packed = lambda values, kind: [np.array(values, kind).tobytes()]
    table = pa.table({"cells": packed([7] * 200, np.uint64), "prints": packed(prints, np.uint64), "ids": packed(range(200), np.int64)})
    want = {d: c for d, c in _components(dict(enumerate(prints))).items() if d != c}
    for wide in (2, 1000):
        monkeypatch.setattr(simhash, "WIDE_CELL", wide)
        found = simhash._links(table)
        assert dict(zip(found["u"].to_pylist(), found["v"].to_pylist())) == want


@pytest.mark.parametrize("run", [source_divergence.source_divergence, simhash.similar_fingerprints, fill_in_middle.fill_in_middle])
def test_empty_table_gives_empty_table(docs, run):
    assert run(docs.where("doc_id < 0")).count() == 0


def test_one_word_items_remove_only_texts_made_of_them(spark):
    """Benchmark items and documents made up for the test."""
    passage = "ten words in a row that nobody writes by chance"
    texts = ["the cat sat on the mat", "The the", f"he said {passage} again", "no such word", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "the"), ("b", passage)], "item_id string, text string")
    kept = decontamination.remove_benchmark_text(docs, benchmark, coverage=0)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4]
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark_text(docs, benchmark, coverage=0.9).collect()}
    assert cut == {0: texts[0], 2: "he said  again", 3: texts[3], 4: None}
