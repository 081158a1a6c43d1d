"""Ids read back from the files against the tokenizer itself; round trips of the format."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import token_files
from quarry.llm.token_files import TokenFile, checksum, from_planes, read_file, read_tokens, to_planes, write_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [0, 1, 9, 65_536])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert np.array_equal(from_planes(to_planes(ids, bits), n), ids)


@pytest.mark.parametrize("bits", [False, True])
def test_file_round_trip(tmp_path, bits, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 16)
    import pyarrow as pa

    docs = [(i, np.arange(n, dtype=np.uint32) * 77) for i, n in enumerate([0, 1, 15, 16, 17, 100, 0, 3])]
    file = TokenFile(str(tmp_path / "a" / "x.tokens"), bits)
    for doc, ids in docs:
        file.add(doc, ids)
    file.close(pa.int64())
    back = list(read_file(file.path))
    assert [d for d, _ in back] == [d for d, _ in docs]
    assert all(np.array_equal(a, b) for (_, a), (_, b) in zip(back, docs))


def test_ids_equal_the_tokenizer(spark):
    texts = [None, "", " ", "Hello, WORLD!", "don't  stop me now", "É é ΑΣ ΟΔΟΣ", "a\x0bb\x1cc\n\n12 345", "<|endoftext|> x", "漢字🙂", "w " * 5000]
    df = spark.createDataFrame([(3 * i % 10, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(4)
    files = write_tokens(df, TOKENIZER)
    got = sorted(tuple(r) for r in read_tokens(spark, files, checksum, "ids_crc32 long").collect())
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for doc, text in sorted((3 * i % 10, t or "") for i, t in enumerate(texts)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_words_equal_the_tokenizer():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    assert encoder.letters
    words = ["Hello", "Hello,", "hello...", "it's", "rock'n'roll", "DON'T", "a.b", "\u0130stanbul", "stra\u00dfe!?", "\u00c9t\u00c9;", "e\u0301a", "\u01c5x", "x1", "...", "\u0149a"]
    words += [a + b for a in token_files.LATIN for b in ("", "s.", "\u00e9")]
    expected = [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert [list(ids) for ids in encoder.encode(words)] == expected


def test_empty_table(spark):
    files = write_tokens(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER)
    assert read_tokens(spark, files).count() == 0
