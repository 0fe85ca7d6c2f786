import random
from hashlib import sha256

import pytest
import sentencepiece

from ringwright.llm.jobs import PIECE_MODEL, sentence_piece_digests
from ringwright.llm.sentence_pieces import read_piece_model
from ringwright.llm.tokens import resolve_tokenizer_path
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_table_rows


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )


@pytest.fixture(scope="module")
def model():
    return read_piece_model(resolve_tokenizer_path(PIECE_MODEL))


def test_encode_and_decode_match_sentencepiece(spark, model, library):
    rng, pieces = random.Random(9), list(model.ids)
    texts = EDGE_CASE_TEXTS * 2 + [
        " " * count + "x" + " " * (count // 2) for count in range(70)
    ]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(1_000)] + [
        " ".join(pieces),
        random_text(rng, 50_000),
    ]
    texts += [
        "".join(rng.choices(alphabet, k=300))
        for alphabet in ("ab", "- ", "es ", "*/=", ".\n ")
        for _ in range(20)
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame([(None, text) for text in texts], DOCUMENTS_SCHEMA)
    )
    encoded = (
        documents.withColumn("ids", model.encode("text"))
        .select("text", "ids", model.decode("ids"))
        .collect()
    )
    assert len(encoded) == len(texts)
    for text, ids, decoded in encoded:
        assert ids == library.encode(text or "")
        assert decoded == library.decode(ids) == (text or "").replace("▁", " ")


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(10)
    space_ids = [
        model.ids[" "],
        model.ids["  "],
        model.ids[" the"],
        model.byte_ids[0x20],
    ]
    edge_case_ids = [
        0,
        1,
        2,
        *space_ids,
        *(model.byte_ids[byte] for byte in b"\xe2\x96\x81\xc3\xa9\xf0\xff"),
    ]
    id_lists = [
        rng.choices([*edge_case_ids, rng.randrange(32_000)], k=rng.randrange(7))
        for _ in range(3_000)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, space_ids[2]]]], "ids array<int>"
    )
    for ids, text in df.withColumn("text", model.decode("ids")).collect():
        assert text == library.decode(
            [token_id for token_id in ids or [] if token_id is not None]
        )


def test_rejects_unsupported_model(tmp_path):
    # Synthetic model: the default model with remove_extra_whitespaces enabled.
    path = tmp_path / "trimming.model"
    path.write_bytes(
        resolve_tokenizer_path(PIECE_MODEL).read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="leaves its input as it is"):
        read_piece_model(path)


def test_empty_table(spark, model):
    assert (
        spark.createDataFrame([], DOCUMENTS_SCHEMA)
        .select(model.decode(model.encode("text")))
        .collect()
        == []
    )


def test_job_digests_match_sentencepiece_on_sample_documents(
    spark, given_data, library
):
    def compute_digests(doc_id, text):
        ids = library.encode(text)
        parts = ",".join(map(str, ids)), library.decode(ids)
        return doc_id, len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    expected = [
        compute_digests(*row)
        for row in read_table_rows(given_data, "documents", "doc_id", "text")
    ]
    assert to_multiset(sentence_piece_digests(spark, given_data)) == to_multiset(
        expected
    )
