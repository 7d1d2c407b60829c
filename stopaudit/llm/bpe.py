"""Encode texts into token ids and decode them, with a given byte-pair vocabulary."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stopaudit.llm.text import pieces, small_batches

WHITE, MARKS = b" \t\n\x0b\x0c\r", b",.;:!?"
#: Letters of English and most of western Europe: one byte, or two of which the first is C3.
LATIN = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
#: Fragments remembered in a task, and the length up to which one is.
REMEMBERED, SHORT = 1 << 19, 64


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def joined_pairs(tokens: list[str]) -> np.ndarray:
    """Which letters of a byte-level vocabulary follow each other in some token, as a table by both letters' code points."""
    pairs = np.zeros((512, 512), bool)
    for token in tokens:
        codes = [min(ord(c), 511) for c in token]
        pairs[codes[:-1], codes[1:]] = True
    return pairs


def certain_cuts(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between which two bytes a text can always be cut, as tables by both.

    A cut lies before white space, which belongs to the word after it, or between a letter and a mark, as there the
    vocabulary's own splitting ends a word too, and only where no token joins the bytes. The second table has the cuts after letters of two bytes.
    """
    code = np.array([ord(c) for _, c in sorted(byte_letters().items())])
    apart = ~joined[np.ix_(code, code)]
    one, two = np.zeros((2, 256, 256), bool)
    white, marks = list(WHITE), list(MARKS)
    one[:, white] = apart[:, white]
    one[white] = False
    for c in LATIN:
        (one if c < "\x80" else two)[c.encode()[-1], marks] = apart[c.encode()[-1], marks]
    return one, two


class FragmentCoder:
    """Codes texts fragment by fragment with a vocabulary in the format of the ``tokenizers`` library.

    A merge can never reach over a pair of bytes that no token holds, so these pairs, which are read off the vocabulary, are
    certain cuts: what lies between them has the same ids alone as in the text. Texts are cut where such a pair also ends a
    word for the vocabulary's own splitting (see ``certain_cuts``). Words of Latin letters are cut further, at every such pair inside
    them. The ids of the first ``REMEMBERED`` short fragments are kept, which are mostly the frequent ones.
    """

    def __init__(self, vocabulary: str):
        told = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.names = pa.array(map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())), pa.string()) if told["decoder"] is None else None
        suffix = told["model"]["end_of_word_suffix"] or ""
        self.joined = joined_pairs([x.removesuffix(suffix) for x in told["model"]["vocab"]] + [x["content"] for x in told["added_tokens"]])
        self.one, self.two = certain_cuts(self.joined)
        self.spelling = self.spelled_letters()
        told["model"]["end_of_word_suffix"] = None
        self.last = self.tokenizer.model
        self.inner = Tokenizer.from_str(json.dumps(told)).model if suffix else self.last
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, list[int]] = {}

    def spelled_letters(self) -> dict[int, str]:
        """How a blank and each Latin letter are written in tokens; empty if words aren't spelled letter by letter."""
        def words(text: str) -> list[str]:
            text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
            return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        table = {ord(c): "".join(words(c)) for c in " " + LATIN}
        return table if words(" " + LATIN + LATIN[::-1]) == [(" " + LATIN + LATIN[::-1]).translate(table)] else {}

    def learn_words(self, fragments: list[bytes]) -> None:
        """Encode words of Latin letters, each with at most one blank before it, part by part between certain cuts."""
        words = [x.decode().translate(self.spelling) for x in fragments]
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-16-le"), np.uint16)
        cuts = np.append(~self.joined[codes[:-1], codes[1:]], True)
        ends = np.cumsum([len(x) for x in words])
        cuts[ends - 1] = True
        cuts, start, at = (np.flatnonzero(cuts) + 1).tolist(), 0, 0
        for x, end in zip(fragments, ends.tolist()):
            before = []
            while (cut := cuts[at]) < end:
                part = text[start:cut]
                if part not in self.parts:
                    self.parts[part] = [t.id for t in self.inner.tokenize(part)]
                before += self.parts[part]
                start, at = cut, at + 1
            self.known[x] = array("i", before + [t.id for t in self.last.tokenize(text[start:end])]).tobytes()
            start, at = end, at + 1
        if len(self.parts) > REMEMBERED:
            self.parts.clear()

    def learn(self, fragments: list[bytes]) -> None:
        """Encode fragments in one text, and give each the ids that end in it."""
        texts = [x.decode() for x in fragments]
        coded = self.tokenizer.encode("".join(texts), add_special_tokens=False)
        ids, ends = np.array(coded.ids, np.int32), np.array([end for _, end in coded.offsets], np.int64)
        owners = np.searchsorted(np.cumsum([len(x) for x in texts]), ends)
        bounds = np.searchsorted(owners, np.arange(len(texts) + 1)).tolist()
        for i, x in enumerate(fragments):
            self.known[x] = ids[bounds[i]:bounds[i + 1]].tobytes()

    def fragments(self, texts: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """The fragments of all texts in order, and where each text's begin."""
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = self.one[data[:-1], data[1:]]
        cuts[2:-1] |= self.two[data[1:-1], data[2:]] & (data[:-2] == 0xC3)
        cuts[ends - ends[0]] = True
        cuts = np.flatnonzero(cuts)
        return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]), np.searchsorted(cuts, ends - ends[0])

    def code(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null counts as empty."""
        fragments, starts = self.fragments(pc.fill_null(texts.cast(pa.large_binary()), b""))
        coded = fragments.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [x for x in distinct if x not in self.known]
        if words := [x for x in new if self.spelling and WORD.fullmatch(x)]:
            self.learn_words(words)
        others = [x for x in new if x not in self.known]
        for x in [x for x in others if x[0] not in WHITE]:  # the first of a text or a mark: not certain to be apart from any other
            self.learn([x])
        led = [x for x in others if x[0] in WHITE]
        for start in range(0, len(led), 4096):
            self.learn(led[start:start + 4096])
        found = [self.known[x] for x in distinct]
        full = len(self.known) > REMEMBERED
        for x in new:
            if full or len(x) > SHORT:
                del self.known[x]
        ids = pa.array(found, pa.large_binary())
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[:len(found) + 1] // 4
        each = coded.indices.to_numpy()
        sizes = np.diff(bounds)[each]
        ends = np.cumsum(np.append(0, sizes))
        values = np.frombuffer(ids.buffers()[2] or b"", np.int32)[np.repeat(bounds[each] - ends[:-1], sizes) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[starts], pa.int32()), pa.array(values))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; a vocabulary without a decoder has its tokens side by side, with blanks between."""
        if self.names is None:
            return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


@lru_cache(maxsize=1)
def shared_coder(vocabulary: str) -> FragmentCoder:
    """The coder that all tasks of a Python process use, so that they share what it remembers."""
    return FragmentCoder(vocabulary)


def code_texts(docs: DataFrame, vocabulary: str, decode: bool = True) -> DataFrame:
    """Add ``ids`` (array of int) and, if wanted, ``decoded`` (string) of each whole ``text`` to ``docs``.

    ``vocabulary`` is the content of a vocabulary file, whose size does not depend on the documents. No
    special tokens are added; those written in a text get their ids, and decoding keeps them. Added columns
    replace input columns of those names. A null text counts as empty and has no ids.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    added = ["ids", "decoded"][:1 + decode]

    @F.arrow_udf("struct<ids: array<int>, decoded: string>" if decode else "struct<ids: array<int>>")
    def coded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = shared_coder(shared.value)
        for part in pieces(texts):
            ids = coder.code(part)
            yield pa.StructArray.from_arrays([ids, coder.decode(ids)][:len(added)], added)

    rows = docs.select(F.struct("*").alias("doc")).select("doc", coded.asNondeterministic()("doc.text").alias("found"))
    return rows.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in added], "found.*")
