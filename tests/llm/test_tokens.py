"""The token codec and the token counts against the tokenizer library itself."""

import base64
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from ledgerlake.llm import pieces, sentencepiece_codec, token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Made up for the test: odd spaces, marks, scripts and control strings.
ODD = [None, "", " ", "   ", " a  b ", "▁x ▁▁ y", "tab\tand\nline\n\n  next", "日本語のテキスト", "é́😀 \x00 end",
       "</s><s>[INST] ok", "a" * 5000, "ab " * 3000, "============-----", "    return {x: 1}\n"]


def texts():
    rnd = random.Random(4)
    return ODD + ["".join(rnd.choices("abehtinorsl  .,\n=-é▁", k=rnd.randrange(60))) for _ in range(1500)]


@pytest.fixture(scope="module", params=["merges", "unigram"])
def models(request, tmp_path_factory):
    """The given model, and its vocabulary with small invented scores as a unigram model with many ties."""
    path = PATH
    if request.param == "unigram":
        proto = sentencepiece_model_pb2.ModelProto()
        with open(PATH, "rb") as file:
            proto.ParseFromString(file.read())
        proto.trainer_spec.model_type = 1
        for i, piece in enumerate(proto.pieces):
            if piece.type == pieces.NORMAL:
                piece.score = -1.0 - i % 3
        path = str(tmp_path_factory.mktemp("model") / "unigram.model")
        with open(path, "wb") as file:
            file.write(proto.SerializeToString())
    return pieces.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_counts_and_text_equal_the_librarys(models):
    model, library = models
    given = texts()
    wanted = library.encode([t or "" for t in given])
    encoder, counter = sentencepiece_codec.Encoder(model), token_counts.Counter(model)
    for _ in range(2):  # the second time from memory
        ids = encoder.encode(pa.array(given, pa.string()))
        assert ids.to_pylist() == wanted
        assert counter.count(pa.array(given, pa.string())).tolist() == [len(w) for w in wanted]
    assert sentencepiece_codec.decode_batch(model.decoded, ids).to_pylist() == [library.decode(w) for w in wanted]


def test_long_texts_without_spaces(models):
    """They take few steps, as most places in them are not inside any piece."""
    model, library = models
    rnd = random.Random(5)
    # Made up for the test.
    given = [base64.b64encode(rnd.randbytes(30_000)).decode(), "".join(chr(rnd.randrange(0x4E00, 0x9FA5)) for _ in range(30_000))]
    wanted = library.encode(given)
    assert sentencepiece_codec.Encoder(model).encode(pa.array(given)).to_pylist() == wanted
    assert token_counts.Counter(model).count(pa.array(given)).tolist() == [len(w) for w in wanted]


def test_forgetting_chunks_changes_nothing(models):
    model, library = models
    encoder = sentencepiece_codec.Encoder(model)
    encoder.known.limit = 2
    for given in (["one two three four"], ["four three"], ["one five"]):
        assert encoder.encode(pa.array(given)).to_pylist() == library.encode(given)


def test_tables_round_trip_with_clashing_columns(spark):
    model = pieces.load_model(PATH)
    rows = [(i, t, "x", i) for i, t in enumerate(ODD)] + [(None, "same", "x", 1), (None, "same", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids int")
    tokens = sentencepiece_codec.encode_texts(docs, model, ("doc_id", "text", "decoded"))
    found = sentencepiece_codec.decode_texts(tokens, model).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert token_counts.count_tokens(docs, model).count() == len(rows)
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0
