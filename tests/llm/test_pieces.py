"""Test SentencePiece encoding and decoding against the reference library."""

from __future__ import annotations

import hashlib
import os
from random import Random

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, generate_text, stored, table
from wayline.llm import pieces, plans

MODEL = pieces.SentencePieceModel.load()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=f"{os.environ['TOKENIZER_DIR']}/{pieces.DEFAULT_MODEL_NAME}"
)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


fragments = st.sampled_from(
    [" ", " " * 7, "▁", "\r", "\n", "<s>", "<0x41>", "=", "-" * 5, "a", "\x00", "🜲"]
)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(fragments | st.sampled_from(MODEL.pieces) | st.text(max_size=3)).map(
        "".join
    )
)
def test_encode_matches_reference(text):
    assert pieces.codec(MODEL).encode([text]).to_pylist() == [reference_token_ids(text)]


def test_encodes_repeated_characters_and_very_long_words():
    rng = Random(0)
    texts = [
        char * n + suffix
        for char in " -=*.a\t"
        for n in range(70)
        for suffix in ("", "x")
    ]
    texts += [
        " " * 50_000,
        "a" * 50_001,
        generate_text(20_000, 1).replace(" ", ""),
        "".join(rng.choices(MODEL.pieces, k=30_000)),
    ]
    assert pieces.codec(MODEL).encode(texts).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 172, 198, 229, 133, 259, 261, 28705])
            | st.integers(0, 400)
        ),
        min_size=1,
    )
)
def test_decode_matches_reference(id_lists):
    assert pieces.codec(MODEL).decode(pa.array(id_lists, pa.list_(pa.int32()))) == [
        REFERENCE_TOKENIZER.decode(ids) or "" for ids in id_lists
    ]


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "  two  spaces "),
        (3, "  two  spaces "),
        (None, "né 🜲"),
        (4, generate_text(150_000, 1)),
    ]
    decoded = pieces.decode(
        pieces.encode(documents(spark, rows), MODEL), MODEL
    ).collect()
    assert sorted(map(tuple, decoded), key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=repr
    )
    assert pieces.encode(documents(spark, []), MODEL).collect() == []


def test_decodes_null_and_out_of_vocabulary_ids(spark):
    df = table(
        spark, [(1, None), (2, [None]), (3, [10**6])], "doc_id bigint, ids array<int>"
    )
    decoded_df = pieces.decode(
        df.drop("token_ids").withColumnRenamed("ids", "token_ids"), MODEL
    )
    assert dict(decoded_df.collect()) == {1: "", 2: " ⁇ ", 3: " ⁇ "}


def test_plan_matches_reference_digests(spark, small_dir):
    def compute_digests(ids):
        packed = np.array(ids, "<u4").tobytes()
        text = REFERENCE_TOKENIZER.decode(ids).encode()
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )

    expected = {
        (row["doc_id"], *compute_digests(reference_token_ids(row["text"])))
        for row in stored(small_dir, "documents")
    }
    assert set(plans.sentencepiece_round_trip(spark, small_dir).collect()) == expected
