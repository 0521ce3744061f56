"""Encode texts to byte-level BPE token ids and decode them, without a shuffle."""

import base64
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.llm.arrays import get_bytes_and_offsets, to_list_column
from stintworks.llm.blocks import (
    BLOCK_BYTES,
    iter_bounded_slices,
    map_blocks,
    make_text_udf,
)
from stintworks.llm.bpe_pieces import pretokenize
from stintworks.llm.bpe_transducer import MergeTransducer
from stintworks.llm.corpus import select_valid_utf8_texts
from stintworks.llm.utf8_stream import Utf8StreamDecoder
from stintworks.sources.shipping import ship_package

# Approximate number of piece encodings cached per worker.
PIECE_CACHE_SIZE = 100_000
# Number of tokens fed to the streaming UTF-8 decoder at a time.
DECODE_CHUNK_TOKENS = 1024

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Tokenizer:
    """A BPE tokenizer without special tokens. ``ranks`` are both token ids and merge priorities."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self._pieces = pa.array([], pa.binary())
        self._encodings = pa.array([], _TOKEN_IDS_TYPE)

    @classmethod
    def load(cls, path: str) -> "Tokenizer":
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self):
        return Tokenizer, (self.ranks,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct piece only once."""
        pieces, text_offsets = pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_column(ids.values, ids.offsets.to_numpy()[text_offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null lists give empty strings; unknown ids raise.

        Invalid UTF-8, e.g. from a list truncated mid-character, is replaced with U+FFFD.
        """
        slices = iter_bounded_slices(ids.offsets.to_numpy(), BLOCK_BYTES // 4)
        texts = [
            pa.array(self._decode_block(ids[rows]), pa.string()) for rows in slices
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Decode incrementally, yielding the characters each id completes, then any remainder."""
        decoder = Utf8StreamDecoder()
        for token_id in ids:
            yield decoder.feed(self._spell(pa.array([token_id]))[0].as_py())
        yield decoder.finish()

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        indices = pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        uncached = pieces.filter(indices < 0)
        indices[indices < 0] = np.arange(len(uncached)) + len(self._pieces)
        encoded = pa.array(
            [self._transducer.encode(piece) for piece in uncached.to_pylist()],
            _TOKEN_IDS_TYPE,
        )
        encodings = pa.concat_arrays([self._encodings, encoded])
        if len(self._pieces) < PIECE_CACHE_SIZE:
            self._pieces, self._encodings = (
                pa.concat_arrays([self._pieces, uncached]),
                encodings,
            )
        return encodings.take(indices)

    def _decode_block(self, ids: pa.ListArray) -> list[str]:
        data, offsets = get_bytes_and_offsets(self._spell(ids.flatten()))
        decoder, texts, pos = Utf8StreamDecoder(), [], 0
        for count in ids.value_lengths().fill_null(0).to_pylist():
            bounds = offsets[
                [*range(pos, pos + count, DECODE_CHUNK_TOKENS), pos + count]
            ].tolist()
            chunks = [
                decoder.feed(data[start:end].tobytes())
                for start, end in zip(bounds, bounds[1:])
            ]
            texts.append("".join(chunks) + decoder.finish())
            pos += count
        return texts

    def _spell(self, ids: pa.Array) -> pa.Array:
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        if tokens.null_count:
            raise ValueError(
                f"token id {ids.filter(tokens.is_null())[0]} is not in the vocabulary"
            )
        return tokens

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )


class SharedTokenizer:
    """A broadcast tokenizer. Workers reuse their cached transducer states across tasks."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        ship_package(spark)
        self._spark = spark
        self.broadcast = spark.sparkContext.broadcast(tokenizer)

    def encode(self, text: Column) -> Column:
        """Encode the full text to token ids. Null or empty text gives an empty array."""
        broadcast = self.broadcast
        encode_udf = make_text_udf(
            self._spark, lambda texts: broadcast.value.encode(texts), "array<int>"
        )
        return encode_udf(text)

    def decode(self, token_ids: Column) -> Column:
        """Decode a column of token id arrays to text using ``Tokenizer.decode``."""
        broadcast = self.broadcast

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return broadcast.value.decode(ids)

        return decode_ids(token_ids)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode back to the text. Texts are not truncated, and null or
    empty text has no tokens. Rows are encoded independently, so duplicates and null ids are
    preserved. Other columns are ignored, and empty input gives empty output.
    """
    broadcast = SharedTokenizer(docs.sparkSession, tokenizer).broadcast

    def encode_and_check(block: pa.RecordBatch) -> pa.RecordBatch:
        ids = broadcast.value.encode(block["text"])
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "token_ids": ids,
                "n_tokens": ids.value_lengths().cast("int64"),
                "round_trip": pc.equal(broadcast.value.decode(ids), block["text"]),
            }
        )

    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    return map_blocks(select_valid_utf8_texts(docs), encode_and_check, schema)
