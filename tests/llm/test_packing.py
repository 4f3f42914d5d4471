"""Packed pieces put back together must give each text's ids, and sequences must be full."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from hiyari.llm.packing import PieceTokenizer, exact_fillings, pack_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fillings_are_exact_and_within_the_counts():
    rng = random.Random(0)
    for _ in range(20):
        counts = {rng.randint(1, 63): rng.randint(1, 50) for _ in range(12)}
        used = dict.fromkeys(counts, 0)
        for filling, times in exact_fillings(counts, 64):
            assert times > 0 and sum(n * k for n, k in filling.items()) == 64
            for n, k in filling.items():
                used[n] += k * times
        assert all(used[n] <= counts[n] for n in counts)


@pytest.mark.parametrize("size", [16, 256])
def test_round_trip(spark, size):
    rng = random.Random(size)
    parts = ["river", "Ünder", "it's", "2024", "...", "漢字", "\n", "\t", "  ", "   ", " ", "　", "<|endoftext|>", "a" * 40, "?!", ""]
    texts = [rng.choice([" ", " ", "", "\n "]).join(rng.choice(parts) for _ in range(rng.randint(0, 120))) for _ in range(120)]
    texts += [None, "", " ", "  x", "x  ", "\n x \n", "word " * 900] + ["same length"] * 60
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, ids int").repartition(5)
    rows = pack_texts(docs, PATH, size).collect()
    tokenizer = Tokenizer.from_file(PATH)
    by_text, by_sequence = {}, {}
    for r in rows:
        by_text.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_text[i], key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces[:-1]]).tolist()
        assert [x for r in pieces for x in np.frombuffer(r.ids, "<u4")] == want, repr(text)
        assert {r.doc_tokens for r in pieces} == {len(want)}
    short = []
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        short += [end] if end != size else []
    assert len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)


def test_empty_table(spark):
    assert pack_texts(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


class CountingTokenizer:
    """Notes how many strings are encoded."""

    def __init__(self, tokenizer):
        self.tokenizer, self.strings = tokenizer, 0

    def encode_batch_fast(self, texts, **settings):
        self.strings += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **settings)


def test_new_pieces_are_encoded_together():
    texts = [" ".join(f"word{i}x{k}" for k in range(400)) for i in range(3)]
    pieces = PieceTokenizer(PATH)
    plain, pieces.tokenizer = pieces.tokenizer, CountingTokenizer(pieces.tokenizer)
    found = pieces.encode(pa.array(texts))
    assert [x[:-1].tolist() for x in found] == [plain.encode(text).ids for text in texts]
    assert pieces.tokenizer.strings <= 1200 // 10


def test_a_tokenizer_that_changes_texts_first(tmp_path):
    plain = Tokenizer.from_file(PATH)
    plain.normalizer = normalizers.NFKC()
    plain.save(str(tmp_path / "nfkc.json"))
    texts = ["the \ufb01rst \u2167 words", "\uff21 b \ufb01 c", "plain words"]
    found = PieceTokenizer(str(tmp_path / "nfkc.json")).encode(pa.array(texts))
    assert [x[:-1].tolist() for x in found] == [plain.encode(text).ids for text in texts]
