"""Fill-in-the-middle, source divergence and licence scans against brute force on small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tickerlake.llm import fill_in_middle as fim
from tickerlake.llm import licence_scan as ls
from tickerlake.llm import source_divergence as sd

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def random_text(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(["a", "é", "日", "🙂", " ", "\n", "\t", "　", "\x1c", "<", "bc"], k=length))


def cut_by_hand(doc_id, text, seed=42):
    """(n, form, prefix_chars, middle_chars, output) by a plain reading of the rules."""
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_units_and_restored(spark):
    rng = random.Random(5)
    texts = [random_text(rng, n) for n in [0, 1, 2, 3, 255, 256, 257, 5000] for _ in range(12)]
    texts += [None, " ", "\n\n", "word", "a <P> b", "x<M>", "ab " * 30_000, "<P", "é" * 700, *texts[-3:]]
    rows = [*enumerate(texts), (None, texts[50]), (3, texts[60]), (-7, texts[61])]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], "doc_id long, text string, output string, n int").coalesce(2)
    cut = fim.fill_in_middle(docs)
    found = cut.withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple(str(x) for x in row)
    assert sorted((tuple(r) for r in found), key=key) == sorted(((k, *cut_by_hand(k, t), t or "") for k, t in rows), key=key)
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert fim.fill_in_middle(docs.limit(0)).isEmpty()


def test_tree_of_blocks_finds_every_unit():
    import numpy as np

    rng = np.random.default_rng(1)
    for size in (0, 1, 255, 256, 5000):
        ends, begins = rng.random(size) < 0.1, rng.random(size) < 0.7
        counts = fim.BlockCounts(ends, begins)
        at = np.arange(size + 1)
        assert counts.before(at).tolist() == [[int(x[:k].sum()) for k in at] for x in (ends, begins)]
        assert counts.end_of(np.arange(ends.sum()) + 1).tolist() == (np.flatnonzero(ends) + 1).tolist()


TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})


def divergence_by_hand(rows, least_docs=3, top=200):
    counts, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(CAPITALS) for t in TERMS.findall(text or "")]
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        sources[lang].add(source)
    result = set()
    for lang, own in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        usual = shares(sum((counts[lang, s] for s in own), Counter()))
        p = {s: shares(counts[lang, s]) for s in own}
        for s in own:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in own if o != s]
            terms = [((p[s][t] - usual[t]) ** 2 // usual[t], t) for t in kept if counts[lang, s][t] and p[s][t] > usual[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                result |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ordered)}
    return result


def test_divergence_equals_plain_counting(spark, monkeypatch):
    rng = random.Random(2)
    known = ["a", "Ab", "ab", "é", "straße", "eightlet", "ninelette", "sixteen" + "x" * 9, "seventeen" + "x" * 8, "y" * 40, "日本", "ÉÀ"]
    known += ["y" * 39 + "z", "eightleu", "z" * 70]
    text = lambda: "".join(rng.choice(known) + rng.choice([" ", "1", "\n", "_", "\0", "@"]) for _ in range(rng.randint(1, 40)))
    rows = [(text(), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s10", None, ""])) for _ in range(120)]
    rows += [(None, "en", "silent"), ("", "xx", "one"), ("rare", "xx", "two"), ("unusual", "yy", "only")] + rows[:5]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(3)
    expected = divergence_by_hand(rows)
    assert {tuple(r) for r in sd.source_divergence(docs).collect()} == expected
    assert {tuple(r) for r in sd.source_divergence(docs, top=2).collect()} == divergence_by_hand(rows, top=2)
    assert sd.source_divergence(docs.limit(0)).isEmpty()


def test_parts_of_long_texts_count_as_one_document(monkeypatch):
    import pyarrow as pa

    rng = random.Random(8)
    texts = [" ".join(rng.choices(["one", "two", "t" * 30, "é"], k=n)) for n in (3, 500, 0, 700, 2)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 5, "source": ["a", "b", "a", "a", "b"], "text": texts})
    counted = lambda: pa.Table.from_batches(sd._count_batches(iter([batch]))).group_by(["lang", "source", "term"]).aggregate(
        [("n", "sum"), ("docs", "sum")]).sort_by([("source", "ascending"), ("term", "ascending")]).to_pylist()
    whole = counted()
    monkeypatch.setattr(sd, "PACKED_BYTES", 100)
    assert counted() == whole


def scanned_by_hand(text):
    """(n_words, n_base, first_word, last_word, base_labels) by comparing every run of words."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
    places = [(k, label) for phrase, label in ls.BASE_NOTICES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_notices_are_found_at_their_words(spark):
    rng = random.Random(4)
    parts = ["GNU General", "Public License", "gnu", "general public license", "Apache", "License", "CC", "BY", "by-NC", "MIT", "license", "é", "licensé", "3"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "-", ", ", "", "\0"]) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", " ", "MIT License", "mit license mit license", "xMIT License", "cc by " * 20_000]
    docs = spark.createDataFrame([(k % 400, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, labels string").coalesce(2)
    rows = ls.scan_licences(docs).collect()
    found = sorted((r.doc_id, r.n_words, r.n_base, str(r.first_word), str(r.last_word), r.base_labels) for r in rows)
    expected = [(k % 400, *scanned_by_hand(t)) for k, t in enumerate(texts)]
    assert found == sorted((k, n, m, str(a), str(b), labels) for k, n, m, a, b, labels in expected)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) for r in rows if r.base_labels)
    assert ls.scan_licences(docs.limit(0)).isEmpty()


def test_expressions_after_tags_add_labels(spark):
    tag = "SPDX-License-Identifier: "
    texts = {"/* " + tag + "(MIT OR GPL-2.0-only) AND CC-BY-4.0 */": ("cc-by,gpl,mit", 0.25), "x\n# " + tag + "GPL-3.0+\nmore": ("gpl", 0.75),
             tag + "GPL-2.0-or-later WITH Classpath-exception-2.0": ("gpl", 0.5), tag + "AND MIT": ("", 0.0), tag: ("", 0.0),
             "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", 1.0), "SPDX License Identifier MIT": ("", 0.0), tag.lower() + "Own-1.0": ("own", 1.0)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.labels, r.score) for r in ls.scan_licences(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_expressions_are_read_like_nested_choices():
    rng = random.Random(6)
    names = list(ls.RESTRICTION)

    def build(depth, binds=0):
        """A random expression with only the brackets it needs, and its value."""
        if not depth:
            name = rng.choice(names)
            return name, ls.one_licence(name)
        operator, own, choose = rng.choice([(" OR ", 1, min), (" and ", 2, max)])
        (a, x), (b, y) = build(rng.randrange(depth), own), build(rng.randrange(depth), own)
        text = a + operator + b
        return f"({text})" if own < binds or rng.random() < 0.2 else text, ls.Licence(x.labels | y.labels, choose(x.restriction, y.restriction))

    for _ in range(500):
        text, value = build(5)
        assert ls.read_expression(text) == value, text
    assert all(ls.read_expression(x) is None for x in ("", "(MIT", "MIT OR", ")", "()", "OR MIT"))
    assert ls.read_expression("MIT, see the file") == ls.one_licence("MIT")
