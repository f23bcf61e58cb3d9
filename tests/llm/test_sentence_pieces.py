"""SentencePiece ids against the sentencepiece library."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

from tillroll.llm.sentence_pieces import PieceEncoder, default_model, document_pieces, encode_pieces


def test_ids_of_random_texts_equal_the_library():
    model = SentencePieceProcessor(model_file=default_model())
    encoder, rng = PieceEncoder(model), random.Random(1)
    letters = ["abcé  ▁\n\t.,;(){}01ß中文한🧪<s>/", "".join(map(chr, range(1, 0x3000)))]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randint(1, 60))) for _ in range(4000)]
    for some in (texts, ["", "aaaa " * 9], [""]):
        assert [ids.tolist() for ids in encoder.encode(some)] == model.encode(some)


def test_documents_with_odd_rows(spark, tmp_path):
    model = SentencePieceProcessor(model_file=default_model())
    texts = {1: None, 2: "", 3: "  two  gaps\n", 4: "<s> <0x0A> a\x00b", 5: " " * 200_000, 6: "ab" * 100_000, 7: "é́🧪👩‍👧"}
    rows = [(i, t, "clash") for i, t in texts.items()] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_pieces(docs, default_model()).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = model.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded, r.agrees) == (ids, model.decode(ids), True)
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_pieces(spark, str(tmp_path)).collect() == []
