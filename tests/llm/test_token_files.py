"""Token files against the plain encoding of each text, and the perfect hash on many kinds of keys."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stopaudit.llm import queries
from stopaudit.llm.token_files import KeyIndex, PerfectHash, read_token_files, write_token_files

TEXTS = {5: "One two", 3: "", -9: None, 7: "word " * 40_000, 2**62: "漢字 é <|endoftext|>", 0: "One two"}


@pytest.mark.parametrize("keys", [np.arange(-500, 5000), np.array([7]), np.array([], np.int64), np.random.default_rng(1).integers(-2**63, 2**63 - 1, 30_000)])
def test_every_key_has_a_place_of_its_own(keys):
    assert sorted(PerfectHash.of(keys).places(keys).tolist()) == list(range(len(keys)))
    sizes = np.arange(len(keys)) % 7
    known, starts, found = KeyIndex.loaded(KeyIndex.of(keys, sizes).saved(np.dtype("<u2")))[0].find(keys)
    assert known.all() and found.tolist() == sizes.tolist() and starts.tolist() == (np.cumsum(sizes) - sizes).tolist()
    assert not KeyIndex.of(keys, sizes).find(np.array([2**62 + 1, 6001]))[0].any()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_are_found_by_key(spark, tmp_path, name):
    """Further columns do not matter; keys without a document give no row, one that is asked for twice gives two."""
    docs = spark.createDataFrame([(k, x, 1, 2) for k, x in TEXTS.items()], "doc_id bigint, text string, key int, file int")
    files = write_token_files(docs, queries.vocabulary(name), str(tmp_path / "ids"), 2, docs_per_file=2)
    whole, order, start = Tokenizer.from_str(queries.vocabulary(name)), {r["file"]: r for r in files.collect()}, {}
    got = read_token_files(spark.createDataFrame([(k,) for k in (*TEXTS, 5, 4, None)], "id bigint"), files).collect()
    assert sorted(r["key"] for r in got) == sorted([*TEXTS, 5])
    for r in sorted(got, key=lambda r: r["key"]):
        ids = whole.encode(TEXTS[r["key"]] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r["payload"], "<u4").tolist() == ids and r["n_ids"] == len(ids)
        assert order[r["file"]]["first_key"] <= r["key"] <= order[r["file"]]["last_key"]
        assert start.setdefault(r["file"], 0) == r["start"] or r["key"] == 5
        start[r["file"]] = r["start"] + len(ids)


def test_documents_without_key_or_with_the_same(spark, tmp_path):
    rows = [(None, "a b c"), (1, "z"), (1, "a"), (1, "a"), (2, "q")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    files = write_token_files(docs, queries.vocabulary(), str(tmp_path / "ids"), 2)
    assert files.groupBy().sum("n_docs", "n_ids").first()[:] == (5, 12)
    first = np.array([*Tokenizer.from_str(queries.vocabulary()).encode("a").ids, 2], "<u4").tobytes()
    assert {r["key"]: r["payload"] for r in read_token_files(docs.select("doc_id").distinct(), files).collect()}[1] == first
    none = write_token_files(docs.limit(0), queries.vocabulary(), str(tmp_path / "none"), 2)
    assert none.count() == 0 and read_token_files(docs.select("doc_id"), none).count() == 0


def test_query_tells_place_size_and_checksum(spark, tmp_path):
    spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    whole, start = Tokenizer.from_str(queries.vocabulary()), 0
    for r in queries.token_files(spark, str(tmp_path)).orderBy("doc_id").collect():
        ids = np.array([*whole.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert r[:] == (r["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
