"""Token ids against the tiktoken library, and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from civicflow.llm.byte_bpe import TEXT_BYTES, Vocabulary, decode, encode, encode_column, read_ranks

PUBLISHED_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PUBLISHED_PATTERN, mergeable_ranks=Vocabulary(ranks).ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    alphabet = "''aábcdevl  \n\t\r\x1c\x1f\x85  'sx19٣漢字🙂👩‍💻%$#!"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += ["", " ", "don't we'll", "<|endoftext|>", "a" * 5000, "ab" * 3000 + "!" * 700, " " * 900 + "x", "0123456789" * 80]
    return texts + ["the cat sat on the mat " * 200, "Überraschungsmoment " * 3, "".join(map(chr, range(1, 0x500)))]


def test_ids_equal_the_library(spark, ranks, library):
    texts = odd_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i long, text string")
    got = df.withColumn("ids", encode("text", ranks)).withColumn("back", decode("ids", ranks)).orderBy("i").collect()
    assert [r.ids for r in got] == [library.encode_ordinary(t) for t in texts] + [[]]
    assert [bytes(r.back).decode() for r in got] == [*texts, ""]


def test_workers_forget_pieces_without_changing_ids(ranks, library, monkeypatch):
    monkeypatch.setattr("civicflow.llm.byte_bpe.REMEMBERED", 5)
    vocab = Vocabulary(ranks)
    for text in odd_texts()[:50]:
        ids, counts = vocab.encode(pa.array([text]))
        assert ids.tolist() == library.encode_ordinary(text) and counts.tolist() == [len(ids)]


def test_a_column_is_encoded_in_small_parts():
    class Recorder:
        sizes = []

        def encode(self, column):
            self.sizes.append(sum(len(t.as_py()) for t in column))
            return np.zeros(0, np.int32), np.zeros(len(column), np.int64)

    out = encode_column(pa.array(["x" * 1000] * 5000), Recorder())
    assert len(out) == 5000 and sum(Recorder.sizes) == 5_000_000
    assert max(Recorder.sizes) <= TEXT_BYTES <= 1 << 20


def test_no_rows(spark, ranks):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(decode(encode("text", ranks), ranks)).collect() == []
