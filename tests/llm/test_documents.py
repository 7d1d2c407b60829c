"""Line de-duplication, near duplicates, quality, language, token ids and benchmark text, against plain versions."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stopaudit.llm import decontaminate, queries
from stopaudit.llm.bpe import FragmentCoder, code_texts
from stopaudit.llm.components import connected_components
from stopaudit.llm.decontaminate import find_benchmark_text
from stopaudit.llm.language import LanguageParams, fit_language_model, identify_language
from stopaudit.llm.line_dedup import drop_common_lines
from stopaudit.llm.quality import N_FEATURES, LineModel, content_share, document_lines, fit_line_model, judge_quality, line_features, train_lines
from stopaudit.llm.simhash import drop_near_duplicates, near_duplicate_groups

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_of(df, *names):
    return Counter(tuple(r[n] for n in names) for r in df.select(*names).collect())


def plain_line_dedup(texts, least):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    split = [(x or "").split("\n") for x in texts]
    counts = Counter(k for lines in split for k in {key(x) for x in lines} if k)
    return [("\n".join(x for x in lines if counts[key(x)] < least), len(lines), sum(counts[key(x)] >= least for x in lines)) for lines in split]


@pytest.mark.parametrize("least", [1, 2, 3, 5])
def test_common_lines_equal_plain_version(documents, least):
    told = [(r["doc_id"], r["text"]) for r in documents.collect()]
    want = Counter((i, *x) for (i, _), x in zip(told, plain_line_dedup([x for _, x in told], least)))
    assert rows_of(drop_common_lines(documents, least), "doc_id", "text", "n_lines", "n_dropped") == want


def test_common_lines_of_stored_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    told = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()
    want = Counter((r["doc_id"], n, k, hashlib.sha256(x.encode()).hexdigest()) for r, (x, n, k) in zip(told, plain_line_dedup([r["text"] for r in told], 10)))
    assert rows_of(queries.line_dedup(spark, data), "doc_id", "n_lines", "n_dropped", "kept_sha256") == want


def plain_fingerprint(text, shingle):
    words = WORD.findall((text or "").translate(LOWER))
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(told, prints, bits):
    group = list(range(len(told)))
    for i in range(len(told)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = defaultdict(list)
    for g, i in zip(group, told):
        first[g].append(i)
    return [min((x for x in first[g] if x is not None), default=None) for g in group]


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_near_duplicates_equal_all_pairs(documents, bits):
    told = [(r["doc_id"], r["text"]) for r in documents.collect()]
    prints = [plain_fingerprint(x, 3) for _, x in told]
    want = Counter(zip([i for i, _ in told], [p - (1 << 64) if p >> 63 else p for p in prints], plain_groups([i for i, _ in told], prints, bits)))
    assert rows_of(near_duplicate_groups(documents, 3, bits), "doc_id", "print", "component_id") == want


def test_near_duplicates_of_stored_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    told = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data}/documents.parquet").collect()]
    prints = [plain_fingerprint(x, 3) for _, x in told]
    want = Counter(zip([i for i, _ in told], [f"{p:016x}" for p in prints], plain_groups([i for i, _ in told], prints, 2)))
    assert rows_of(queries.simhash_groups(spark, data), "doc_id", "fingerprint", "component_id") == want


def test_one_document_of_each_group_stays(documents):
    groups = near_duplicate_groups(documents)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == groups.select("component_id").distinct().count()


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 301), (301, 300), (300, 301)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert set(roots) == {*range(0, 61), *range(100, 160), 300, 301}
    assert [len({roots[i] for i in x}) for x in (range(0, 61), range(100, 160), (300, 301))] == [1, 1, 1]
    assert len(set(roots.values())) == 3


def plain_quality(text):
    text = text or ""
    words, seen, again = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(grams)
    repeat = len({i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(8)})
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, repeat, len(words) < 20 or 100 * repeat > 30 * len(words)


def test_quality_measures_equal_plain_version(spark, documents, data_root):
    docs = documents.select("doc_id", "text").union(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    judged = judge_quality(docs, LineModel(np.ones(N_FEATURES), np.zeros((2, 2))))
    assert rows_of(judged, "doc_id", *names) == Counter((r["doc_id"], *plain_quality(r["text"])) for r in docs.collect())
    assert judged.filter("kept = base_failed").count() == 0


def test_line_labels_follow_their_neighbours():
    """Feature 0 marks content and 1 boilerplate; a line with neither takes the label around it."""
    documents, labels = [[[0], [0], [2], [0]], [[1], [2], [1], [1]]] * 20, [1, 0] * 20
    model = train_lines(documents, [[y] * len(x) for x, y in zip(documents, labels)], 100)
    assert model.emit[0] > 0.5 > -0.5 > model.emit[1] and model.move[0, 0] > model.move[0, 1] and model.move[1, 1] > model.move[1, 0]


def test_quality_model_tells_labelled_documents_apart(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{data}/{x}.parquet") for x in ("documents", "labels"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    judged = judge_quality(docs, fit_line_model(docs, labels.filter(half == 0))).join(labels.filter(half == 1), "doc_id").filter("not base_failed")
    share = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.4


def test_language_of_held_out_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    found = queries.language_id(spark, data).filter("held_out").join(spark.read.parquet(f"{data}/documents.parquet"), "doc_id")
    assert found.filter("lang_pred = lang").count() > 0.97 * found.count()
    assert found.filter("score < 0 or score > 1").count() == 0


def test_texts_without_letters_are_undetermined(spark, documents):
    train = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "de"), ("x", None), ("12", "de")], "text string, lang string")
    found = identify_language(documents, fit_language_model(train, LanguageParams(landmarks=4)))
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found.collect()}
    assert all(got[i] == ("und", 0.0) for i in (0, 1, 2, 3)) and got[10][0] == "en"
    assert {r["lang_pred"] for r in identify_language(documents, fit_language_model(train.limit(0))).collect()} == {"und"}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_equal_the_whole_text(documents, name):
    vocabulary = queries.vocabulary(name)
    whole = Tokenizer.from_str(vocabulary)
    got = code_texts(documents, vocabulary)
    for r in got.collect():
        ids = whole.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == whole.decode(ids, skip_special_tokens=False)


def test_texts_are_cut_where_no_token_joins_two_bytes():
    coder = FragmentCoder(queries.vocabulary())
    assert coder.code(pa.array(["one two\n two  ", None, "", "one, two.)"])).value_lengths().to_pylist() == [3, 0, 0, 4]
    assert set(coder.known) == {b"one", b" two", b"\n two", b"  ", b",", b".)"}
    parts = FragmentCoder(queries.vocabulary())
    parts.code(pa.array([" xqzj"]))  # no token holds qz or zj
    assert set(parts.parts) == {"xq", "z"}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_marks_beside_words_have_the_ids_of_the_whole_text(name):
    texts = ["it's, don't. I'd; we'LL: U.S.A. a.b,c", "x...,y,,z .a ,b", "e\u0301, E\u0301. n=\u0338, a.\u0301b", "end<|endoftext|>, <|endoftext|>. a<|endoftext|>?!b", ", . a,\n.b", "漢,字. 12,5.3 ab12,c", "a,\u00a0b.\u2003c,\x1c.d"]
    vocabulary = queries.vocabulary(name)
    whole, coder = Tokenizer.from_str(vocabulary), FragmentCoder(vocabulary)
    for text, ids in zip(texts, coder.code(pa.array(texts)).to_pylist()):
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def plain_hits(text, items, size=10):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    words, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
    for item, content in items:
        own = word.findall((content or "").translate(LOWER))
        n = min(size, len(own))
        wanted = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1 if own else 0):
            if tuple(words[i:i + n]) in wanted:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), tuple(sorted(found))


ITEMS = [(1, "Shared line"), (10, "shared, LINE!"), (2, "the mat the cat sat on the mat the cat sat on the"), (3, None), (4, "?!"), (5, "漢字 かな\u0301"), (6, "on the mat the cat sat on the mat the cat sat"), (6, "Shared line")]


@pytest.mark.parametrize("bits", [None, 64])
def test_benchmark_text_equals_plain_version(spark, documents, monkeypatch, bits):
    """With a filter of 64 bits, nearly every run of words is looked up in vain."""
    if bits:
        monkeypatch.setattr(decontaminate, "LEAST_BITS", bits)
        monkeypatch.setattr(decontaminate, "MOST_BITS", bits)
    found = find_benchmark_text(documents, spark.createDataFrame(ITEMS, "item_id bigint, text string"))
    got = Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found.collect())
    assert got == Counter((r["doc_id"], *plain_hits(r["text"], ITEMS)) for r in documents.collect())


def test_large_benchmark(spark):
    """150,000 windows of made-up items; one document has a passage of them, one a passage that is one word too short."""
    items = spark.range(1500).selectExpr("id AS item_id", "array_join(transform(sequence(0, 108), i -> concat('w', id * 109 + i)), ' ') AS text")
    docs = [(i, " ".join(f"w{n}" for n in range(start, start + size))) for i, (start, size) in enumerate([(1090 + 20, 10), (1090 + 50, 9), (1090 + 105, 8), (2180 - 12, 24)])]
    got = find_benchmark_text(spark.createDataFrame(docs, "doc_id bigint, text string"), items).collect()
    assert {r["doc_id"]: (r["n_hit"], r["items"]) for r in got} == {0: (10, ["10"]), 1: (0, []), 2: (0, []), 3: (24, ["19", "20"])}


def test_benchmark_spans_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Before, a shared  LINE; after É."), (2, "clean text"), (3, "shared line")], "doc_id bigint, text string")
    found = find_benchmark_text(docs, spark.createDataFrame(ITEMS, "item_id bigint, text string"), clean=True)
    assert {r["doc_id"]: r["clean"] for r in found.collect()} == {1: "Before, a ; after É.", 2: "clean text", 3: ""}


def test_further_columns_and_empty_tables(spark, clashing):
    labels = spark.createDataFrame([(5, 1)], "doc_id bigint, quality int")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    for docs in (clashing, clashing.limit(0)):
        n = docs.count()
        for found in (drop_common_lines(docs, 2), near_duplicate_groups(docs), judge_quality(docs, fit_line_model(docs, labels)), code_texts(docs, queries.vocabulary()),
                      identify_language(docs, fit_language_model(docs)), find_benchmark_text(docs, items), find_benchmark_text(docs, items.limit(0))):
            assert len(found.collect()) == n
        assert drop_near_duplicates(docs).columns == docs.columns


def test_share_is_that_of_the_best_of_all_label_sequences():
    draw = np.random.default_rng(4)
    text = b"Menu\nHome | About | Contact\nThis is a long line of ordinary prose, with a full stop.\n!!! BUY\nMenu\nAnd one more line of prose."
    lines, again = document_lines(text)
    for _ in range(30):
        model = LineModel(draw.normal(size=N_FEATURES), draw.normal(size=(2, 2)))
        gains = [sum(model.emit[f] for f in line_features(*x)) for x in zip(lines, again)]
        best = max(product((0, 1), repeat=len(lines)), key=lambda y: sum(g for g, c in zip(gains, y) if c) + sum(model.move[a][b] for a, b in zip(y, y[1:])))
        assert content_share(text, model) == pytest.approx(sum(len(x) for x, c in zip(lines, best) if c) / sum(map(len, lines)))


def test_shared_menus_in_good_documents_are_boilerplate(spark):
    """Made-up pages: the same menu stands over different prose; both kinds of page are labelled good."""
    menu = "\n".join(f"{x} | {x} | Home" for x in ("News", "Shop", "Help", "Jobs", "Mail"))
    prose = ["\n".join(f"Line {i} of page {n} tells a story in words that no other page has, and ends here." for i in range(3)) for n in range(60)]
    docs = spark.createDataFrame([(n, f"{menu}\n{x}" if n % 2 else x) for n, x in enumerate(prose)], "doc_id int, text string")
    model = fit_line_model(docs, docs.selectExpr("doc_id", "1 AS quality"))
    new = "\n".join(f"{x} | {x} | Home" for x in ("Maps", "Blog", "Team", "Work", "Text")) + "\nOne more line that tells a story in words that no other page has, and ends here."
    assert 0.3 < content_share(new.encode(), model) < 0.7 and content_share(prose[0].encode(), model) == 1


def test_copies_of_good_documents_are_content(spark):
    # Made up: one page of prose copied thirty times, and as many bad pages of short marks.
    prose = "\n".join(f"The {w} of the old mill were counted again in the spring, and nothing was missing." for w in ("stones", "wheels", "doors"))
    rows = [(i, prose, 1) for i in range(30)] + [(i, f"{i} |\n# {i} $\n>> {i}", 0) for i in range(30, 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = fit_line_model(docs.drop("quality"), docs.drop("text"))
    assert content_share(prose.encode(), model) == 1 and content_share(b"7 |\n# 7 $\n>> 7", model) == 0


def test_texts_without_letters_teach_no_language(spark):
    docs = spark.createDataFrame([(1, "123", "en"), (2, "?!", "de")], "doc_id int, text string, lang string")
    assert {r["lang_pred"] for r in identify_language(docs, fit_language_model(docs)).collect()} == {"und"}
