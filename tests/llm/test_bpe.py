import codecs
import random
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintworks.llm.bpe import SharedTokenizer, Tokenizer, encode_documents
from stintworks.llm.bpe_pieces import PRETOKENIZE_PATTERN, pretokenize
from stintworks.llm.bpe_transducer import MergeTransducer
from stintworks.llm.jobs import load_multilingual_tokenizer
from stintworks.llm.utf8_stream import Utf8StreamDecoder
from tests.llm.corpora import make_documents, random_text

FRAGMENTS = [
    *"'''strevlmdS  \n\t\x1c\x85\xa0\u2003\u3000é東7٣½.!\0😀\u0301",
    "<|endoftext|>",
]
UTF8_BOUNDARY_BYTES = b"a\x80\x9f\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff"
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
)


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return reference_encoder(tokenizer.ranks)


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_pretokenize_matches_regex(texts):
    pieces, offsets = pretokenize(pa.array(texts, pa.string()))
    actual = [
        [p.decode() for p in pieces[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PRETOKENIZE_PATTERN, text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_encode_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_random_ranks_and_cache_eviction(seed):
    rng = random.Random(seed)
    merged_tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 25)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = MergeTransducer(ranks, max_arcs=40)
    reference_encode = reference_encoder(ranks)
    for _ in range(200):
        word = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert transducer.encode(word.encode()) == reference_encode(word)


def test_transducer_state_count_is_bounded_for_long_pieces(tokenizer, expected_ids):
    transducer = MergeTransducer(tokenizer.ranks)
    for piece in ("a" * 5000, "." * 5001, "abc" * 2000):
        assert transducer.encode(piece.encode()) == expected_ids(piece)
    assert len(transducer._states) < 200


@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES)).map(bytes)))
def test_chunked_utf8_decoding_matches_bytes_decode(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_stream_emits_each_character_once_complete(tokenizer):
    data = "é😀!".encode()
    decoder = codecs.getincrementaldecoder("utf-8")()
    ids = [tokenizer.ranks[bytes([byte])] for byte in data]
    assert list(tokenizer.stream(ids)) == [
        decoder.decode(bytes([byte])) for byte in data
    ] + [""]
    assert "".join(tokenizer.stream(ids[:4])) == "é\ufffd"


@pytest.mark.parametrize("token", [-1, 10**6, None])
def test_decode_rejects_unknown_token_id(tokenizer, token):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        tokenizer.decode(pa.array([[5, token]], pa.list_(pa.int32())))


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_encodes_every_row_without_truncation(spark, tokenizer, expected_ids):
    long_text = random_text(random.Random(3), 200_000)
    rows = [
        (1, "it's 東京"),
        (1, "it's 東京"),
        (None, "x"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    actual = encode_documents(
        make_documents(spark, rows, encoded=1, n_tokens="n"), tokenizer
    ).collect()
    ids = [expected_ids(text or "") for _, text in rows]
    assert [tuple(row) for row in actual] == [
        (r[0], i, len(i), True) for r, i in zip(rows, ids)
    ]
    assert encode_documents(make_documents(spark, []), tokenizer).collect() == []


def test_token_id_column_decodes_after_shuffle(spark, tokenizer):
    shared_tokenizer = SharedTokenizer(spark, tokenizer)
    docs_df = make_documents(spark, [(1, "naïve 😀\n\n text"), (2, ""), (3, None)])
    encoded_df = docs_df.select(
        "doc_id", shared_tokenizer.encode(F.col("text")).alias("ids")
    ).repartition(2)
    decoded_df = encoded_df.select("doc_id", shared_tokenizer.decode(F.col("ids")))
    assert dict(decoded_df.collect()) == {1: "naïve 😀\n\n text", 2: "", 3: ""}
