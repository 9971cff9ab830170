"""Token counts and packing agree with the tokenizers library and with plain rules."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from ordermart.llm.packing import WordTokens, best_fit_decreasing, pack_documents, word_tokenizer
from ordermart.llm.token_counts import TokenCounter, count_tokens

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(count: int) -> list[str]:
    """Made-up texts of letters, digits, marks, blanks, controls, wide characters and special strings."""
    draw = random.Random(5)
    parts = ["the", "The", " ", "  ", "\n", " \n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "'s", "'ll", "'", "don't", "123", "½",
             "é", "é", "ß", "İ", "Σ", "日本語", "😀", "👩‍👩‍👧", "aaaaaaa", "!!!", "...", "<|endoftext|>", "<|startoftext|>", "-", "%%%", "x" * 50, "end. ", "Word, ", "ÉT.", "<|ENDOFTEXT|>", "\x01", " \x01 "]
    return ["", " ", "\n", *("".join(draw.choice(parts) for _ in range(draw.randrange(1, 30))) for _ in range(count))]


def test_counts_equal_the_library():
    texts = odd_texts(3000)
    expected = [len(e.ids) for e in Tokenizer.from_file(BYTE_BPE).encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(BYTE_BPE).count(texts) == expected


def test_word_ids_equal_the_library():
    texts = odd_texts(3000)
    expected = [e.ids for e in Tokenizer.from_file(word_tokenizer()).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in WordTokens(word_tokenizer()).encode(texts)] == expected


def test_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "a b", 9), (3, "a b", 9), (None, "a", 9)], "doc_id long, text string, n_tokens int")
    rows = sorted(map(tuple, count_tokens(docs, BYTE_BPE, limit=1).collect()), key=str)
    assert rows == sorted([(1, 0, 0, False), (2, 0, 0, False), (3, 3, 2, True), (3, 3, 2, True), (None, 1, 1, False)], key=str)
    assert count_tokens(docs.limit(0), BYTE_BPE).count() == 0


def test_best_fit_decreasing_takes_the_tightest_bin():
    draw = np.random.default_rng(3)
    for capacity in (1, 7, 64, 100):
        lengths = draw.integers(1, capacity + 1, 300)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        rooms: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            fits = [r for r in rooms if r >= lengths[i]]
            room = min(fits) if fits else capacity
            assert capacity - offsets[i] == room
            if fits:
                rooms.remove(room)
            rooms.append(room - lengths[i])
        assert len(set(bins)) == len(rooms)


def test_packing_keeps_every_token_once(spark):
    texts = odd_texts(200) + ["word " * 500, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = pack_documents(docs, word_tokenizer(), length=64).toPandas()
    library = Tokenizer.from_file(word_tokenizer())
    for doc_id, pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = np.array(library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1], dtype="<u4")
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(ids[i : i + 64].tobytes()) for i in range(0, len(ids), 64)]
        assert pieces["start"].tolist() == list(range(0, len(ids), 64))
    assert packed["doc_id"].nunique() == len(texts)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 64
    assert pack_documents(docs.limit(0), word_tokenizer()).count() == 0


def test_rows_without_ids_are_packed_in_several_groups(spark):
    docs = spark.range(40_000).selectExpr("cast(null as long) as doc_id", "'a b' as text")
    groups = pack_documents(docs, word_tokenizer()).selectExpr("sequence_id div 4294967296 as pack").groupBy("pack").count().toPandas()
    assert groups["count"].sum() == 40_000 and groups["count"].max() < 16_384
