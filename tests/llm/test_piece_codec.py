"""Ids against the sentencepiece library, and back to the text."""

import os
import random

import sentencepiece

from quarry.llm.piece_codec import encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "  two  spaces ", "a" * 500, "banana" * 30, "tab\tand\nlines\n\n", "漢字🙂é", "</s> <0x0A>", "=" * 77]
    texts += ["".join(rng.choices("abcdeinorst  ,.é", k=rng.randrange(400))) for _ in range(200)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, IDS string")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in encode_pieces(df, MODEL, keep=["doc_id"]).collect():
        assert r.ids == library.encode(texts[r.doc_id] or ""), texts[r.doc_id]
        assert r.restored and r.n_ids == len(r.ids)
    assert encode_pieces(df.limit(0), MODEL).count() == 0


def test_long_texts_without_spaces(spark):
    rng = random.Random(3)
    han = [chr(c) for c in range(0x4E00, 0x5800)]
    texts = ["".join(rng.choices(han, k=60_000)), "".join(rng.choices("etaoinshrdlu0123", k=60_000)), " " * 20_001, "x" + "=" * 20_000]
    texts += ["ha" * 9000 + "x" + "aha" * 7000, "information" * 2000, "🙂é漢" * 5000]
    texts += [c * n for c in "a=" for n in (511, 512, 513, 897)]  # around the length of a window
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), MODEL).collect():
        assert r.ids == library.encode(texts[r.doc_id]), texts[r.doc_id][:20]
        assert r.restored
