"""Packing: exact token round trip and tight windows, on texts made up for the test."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tilefactor.llm.packing import RANKS, WordTokenizer, added_tokens, best_fit_decreasing, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["", "one", " two  three   four ", "it's we'll\n\n  x\t y \n z  ", "naïve Émile ½ 12 345,6 ...",
         "a b  c\u0085 d \x1c e", "日本語 の テキスト 🙂🙂", " " * 50 + "x", "<|endoftext|> plain",
         "a <|endoftext|> b", "x<|endoftext|><|endoftext|>  y <|endoftext|", "end <|endoftext|>",
         "word " * 3000]


def reference_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_word_tokenizer_gives_the_tokenizers_ids():
    path = os.path.join(FOLDER, RANKS)
    with open(path, "rb") as file:
        encode = WordTokenizer(file.read(), added_tokens(path))
    for text in TEXTS + TEXTS:
        assert np.frombuffer(encode(text), "<u4").tolist() == reference_ids(text), text


@pytest.mark.parametrize("window", [16, 100, 2048])
def test_best_fit_takes_the_tightest_window(window):
    lengths = np.sort(np.random.default_rng(1).integers(1, window + 1, 400))[::-1]
    rooms, expected = [], []
    for length in lengths:
        fits = [room for room in rooms if room >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else window) - length)
    numbers, offsets = best_fit_decreasing(lengths, window)
    filled = np.bincount(numbers, weights=lengths).astype(int)
    assert sorted(window - filled) == sorted(rooms)
    for n in range(len(filled)):
        at = numbers == n
        assert offsets[at].tolist() == np.concatenate([[0], np.cumsum(lengths[at])[:-1]]).tolist()


def test_every_token_is_in_one_piece(spark):
    rows = [(k, text) for k, text in enumerate(TEXTS)] + [(99, None), (0, ""), (None, "no id")]
    frame = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, start int")
    pieces = pack_documents(frame, os.path.join(FOLDER, RANKS)).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, p.length, p.ids_crc32, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    expected = defaultdict(list)
    for doc, text in rows:
        ids = np.array([*reference_ids(text or ""), 1], "<u4")
        expected[doc] += [(s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes()), len(ids))
                          for s in range(0, len(ids), 2048)]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_an_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"),
                          os.path.join(FOLDER, RANKS)).count() == 0
