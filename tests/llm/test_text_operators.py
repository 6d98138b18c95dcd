"""Language, lines, near duplicates, mixing and tokens on small made-up texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlake.llm import byte_bpe, language_id, line_dedup, mixing, odd_sketches
from tickerlake.llm.storage import Workspace

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def test_tokens_equal_those_of_the_rank_file_and_decode_to_the_text(spark, ranks):
    import numpy as np
    import tiktoken

    texts = [None, "", " ", "a  b", "x \n y\n\n z ", "It's 12 o'clock,  émile… 日本語 🙂🙂", "<|endoftext|>", "=" * 300, "nul\0 l\0",
             " ".join(words(1, 3000)), "a  b 　 c", "z" * 5000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks).orderBy("doc_id").collect()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode_ordinary(text or "")
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == (text or "").encode()
        starts = [len(library.decode_bytes(ids[:k]).decode("utf-8", "ignore")) for k in range(len(ids))]
        assert np.frombuffer(row.char_starts, "<u4").tolist() == starts


def test_forgetting_words_changes_no_tokens(ranks, monkeypatch):
    texts = [" ".join(words(k, 50)) for k in range(6)]
    encode = byte_bpe.part_encoder(tuple(ranks.items()), byte_bpe.SPLIT_PATTERN)[0]
    whole = encode(texts)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 10)
    assert [encode([t])[0] for t in texts + texts] == whole + whole


def test_part_of_a_character_decodes_to_the_replacement_character(spark):
    rows = spark.createDataFrame([(b"a\xf0\x9f",), (None,)], "decoded binary")
    assert [r[0] for r in rows.select(byte_bpe.as_text(F.col("decoded"))).collect()] == ["a�", None]


def test_languages_are_told_apart_on_texts_not_learned_from(spark):
    syllables = {"aa": ["ba", "ko", "mi", "tu"], "bb": ["ster", "ung", "ich", "ver"]}
    rng = random.Random(3)
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    learn = spark.createDataFrame([(k, text(x), x, None) for k in range(40) for x in syllables], DOCS)
    model = language_id.learn_languages(learn, language_id.vocabulary_pieces([b" ba", b"ster", b"ung", b"ko"]), rounds=2)
    odd = [(None, None), ("", None), ("12 %", None), ("ba" * 4000, "aa")]
    asked = [(text(x), x) for x in syllables for _ in range(10)] + odd
    found = language_id.identify_languages(spark.createDataFrame(asked, "text string, lang string"), model).collect()
    assert [r.lang_pred for r in found] == [lang or "und" for _, lang in asked]
    assert all(0 <= r.score <= 1 for r in found)


def test_word_probability_sums_all_segmentations():
    import numpy as np

    pieces = (b"a", b"ab", b"b")
    model = language_id.LanguageModel(("x",), pieces, np.array([[0.5], [0.2], [0.3]]))
    assert np.exp(language_id.word_scores([b"ab", b"aab"], model)[:, 0]) == pytest.approx([0.35, 0.5 * 0.35])


def test_a_model_without_languages_determines_nothing(spark):
    empty = spark.createDataFrame([], DOCS)
    model = language_id.learn_languages(empty, language_id.vocabulary_pieces([]))
    assert language_id.identify_languages(spark.createDataFrame([("abc",)], "text string"), model).first().lang_pred == "und"


def test_repeated_and_nearly_repeated_lines_stay_once(spark):
    a, b, c = " ".join(words(1, 60)), " ".join(words(2, 60)), " ".join(words(3, 60))
    near = a.replace(a.split()[30], "changed", 1)
    rows = [(2, f"{b}\n\n{a.upper()} ", "x"), (1, f"{a}\n{c}\n{c}", "x"), (3, near, "x"), (4, None, "x"), (5, "", "x"), (5, "", "x"), (None, b, "x")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines_removed string"))
    got = sorted(((r.doc_id or 0, r.text, r.lines_removed) for r in found.collect()), key=lambda r: r[0])
    assert got == [(0, b, 0), (1, f"{a}\n{c}", 1), (2, "", 2), (3, "", 1), (4, None, 0), (5, "", 0), (5, "", 0)]


def test_lines_equal_those_that_brute_force_keeps(spark):
    rng = random.Random(11)
    bases = [" ".join(words(k, rng.randint(3, 14))) for k in range(30)]

    def varied(line):
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice("xyz ") + line[at + 1:]
        return rng.choice(["", " "]) + line + rng.choice(["", "\r", "\t"])

    texts = [[rng.choice(["", "\r", varied(rng.choice(bases))]) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    sets = lambda line: {line[k:k + 5] for k in range(max(len(line) - 4, 1))}
    kept = [(d, k, sets(line.strip().lower())) for d, own in enumerate(texts) for k, line in enumerate(own) if line.strip()]
    group = list(range(len(kept)))
    for x, (*_, a) in enumerate(kept):
        for y, (*_, b) in enumerate(kept[:x]):
            if len(a & b) >= 0.8 * len(a | b) and group[x] != group[y]:
                old, new = max(group[x], group[y]), min(group[x], group[y])
                group = [new if g == old else g for g in group]
    gone = {kept[x][:2] for x in range(len(kept)) if group[x] != x}
    expected = ["\n".join(line for k, line in enumerate(own) if (d, k) not in gone) for d, own in enumerate(texts)]
    docs = spark.createDataFrame([(d, "\n".join(own)) for d, own in enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == expected


def test_short_lines_that_differ_in_their_last_word_all_stay(spark):
    # The numbers are made up for this test.
    lines = ["Phone 0301234567", "Phone 0301234999", "Order number 20240001", "Order number 20249876", "internationalization", "internationalizing"]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame([(k, t, "x") for k, t in enumerate(lines)], "doc_id long, text string, lang string"))
    assert [r.text for r in found.orderBy("doc_id").collect()] == lines


def test_short_lines_with_one_changed_letter_stay_once(spark):
    rng = random.Random(7)
    lines = [" ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(10)) for _ in range(40)]
    typos = [line[:at] + "z" + line[at + 1:] for line, at in zip(lines, rng.choices(range(59), k=40), strict=True)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame([(k, t, "x") for k, t in enumerate(lines + typos)], DOCS.rsplit(",", 1)[0]))
    assert [r.text for r in found.orderBy("doc_id").collect()] == lines + [""] * 40


def test_bands_find_pairs_at_the_limit():
    assert 1 - (1 - line_dedup.SIMILARITY ** line_dedup.BAND_ROWS) ** line_dedup.BANDS >= 0.9967


def test_lines_that_share_a_tenth_of_their_shingles_rarely_meet():
    assert line_dedup.BANDS * 0.1 ** line_dedup.BAND_ROWS <= 0.0001


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for k in range(12):
        base = words(k, 80)
        texts += [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in rng.choices(range(80), k=4)] + [" ".join(base)] * 2
    texts += ["One two", "one TWO", "one", "", None]
    sets = [odd_sketches_truth(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, s in enumerate(sets):
            least[i] = min([least[i]] + [least[j] for j, o in enumerate(sets) if s and o and 100 * len(s & o) >= 85 * len(s | o)])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in odd_sketches.near_duplicates(docs, bucket_block=4).collect()}
    assert got == {k: (len(sets[k]), least[k], least[k] == k) for k in range(len(texts))}


def test_the_pipeline_drops_documents_that_share_four_fifths(spark):
    base = words(1, 104)
    texts = [" ".join(base), " ".join(base[:30] + ["new"] + base[31:70] + ["new"] + base[71:])]
    own = [odd_sketches_truth(t) for t in texts]
    assert 0.8 <= len(own[0] & own[1]) / len(own[0] | own[1]) < 0.85
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]


def test_less_similar_documents_may_differ_in_more_bits():
    assert odd_sketches.most_differing_bits(80) > odd_sketches.most_differing_bits(85) >= 66


def odd_sketches_truth(text):
    own = (text or "").lower().split()
    return {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def test_a_shortage_goes_to_siblings_first(spark):
    rows = [(k, "w " * 10, lang, source) for k, (lang, source) in enumerate(
        [("a", "s1")] * 10 + [("a", "s2")] * 100 + [("b", "s3")] * 200 + [(None, "s4")] * 5)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix_to_weights(docs, {"language": F.col("lang"), "source": F.col("source")}, {"language": {"a": 1, "b": 1}},
                                  tokens=mixing.white_space_tokens(F.col("text")), budget=1050)
    counts = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    assert counts == {"s1": 10, "s2": 40, "s3": 50, "s4": 5}


def test_small_leaves_repeat_whole_epochs(spark):
    docs = spark.createDataFrame([(k, "w " * 10, "a", "s") for k in range(10)] + [(99, None, None, None)], DOCS)
    found = mixing.mix_to_weights(docs, {"language": F.col("lang")}, {}, tokens=mixing.white_space_tokens(F.col("text")), budget=250, epochs=4)
    assert sorted(r.times for r in found.where("doc_id < 99").collect()) == [2] * 5 + [3] * 5


def test_the_pipeline_keeps_only_what_its_last_stage_wrote(spark, monkeypatch, tmp_path):
    work = Workspace(spark, "stages")
    monkeypatch.setattr(corpus_pipeline, "Workspace", lambda *_: work)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(f"add {k}", lambda spark, docs, folder: docs.selectExpr("doc_id + 1 AS doc_id")) for k in range(3)])
    spark.range(2).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [3, 4]
    assert os.listdir(work.root.removeprefix("file:")) == ["003-add-2"]


@pytest.mark.parametrize("apply", [odd_sketches.near_duplicates, line_dedup.drop_repeated_lines])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(spark.createDataFrame([], DOCS)).count() == 0


def test_unlisted_and_null_branches_share_the_weight_of_the_others(spark):
    docs = spark.createDataFrame([(k, "a b", lang, "x") for k, lang in enumerate(["en", "xx", None] * 200)], "doc_id long, text string, lang string, source string")
    found = mixing.mix_to_weights(docs, {"language": F.col("lang")}, {"language": {"en": 0.8, None: 0.1}},
                                  tokens=mixing.white_space_tokens(F.col("text")), budget=400)
    assert {r.lang: r["count"] for r in found.groupBy("lang").count().collect()} == {"en": 160, "xx": 20, None: 20}
