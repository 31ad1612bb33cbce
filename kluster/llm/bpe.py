"""Byte-level BPE encoding and decoding with a rank vocabulary.

The vocabulary lists byte strings by merge rank.  It is serialised directly as a
sentencepiece BPE model: every byte becomes one character, the pieces keep their
rank as id, and a piece's score is its negative rank, so sentencepiece merges in
rank order.  The normalisation is the identity.  A text is split into pre-tokens,
each pre-token is encoded on its own, and decoding maps ids back to bytes.

Null texts encode to no tokens.  Texts of any length are encoded whole.  Rows are
independent, so repeated rows and extra columns pass through unchanged.
"""

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits a text into pre-tokens: contractions, letters, digits, other characters, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

#: Pre-tokens whose ids a worker remembers before it starts over.
REMEMBERED = 300_000
#: Texts that are split before their new pre-tokens are encoded in one call.
TOGETHER = 50

#: Byte b is written as the character U+0100 + b, which is never white space.
BYTE_CHARS = {b: 256 + b for b in range(256)}


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens in rank order, from lines of ``<base64 token> <rank>``."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def as_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value % 2**64)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def serialise_model(tokens: list[bytes]) -> bytes:
    """The vocabulary as a sentencepiece model file.

    Fields follow sentencepiece's published ``ModelProto``.  The unknown piece,
    which the format requires, gets the id after the last rank; it never occurs,
    because every byte is a piece.
    """

    def piece(text: str, score: float, kind: int) -> bytes:
        return _block(1, _block(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(as_chars(token), -float(rank), normal) for rank, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0.0, unknown))
    trainer = _number(3, bpe) + _number(40, len(tokens)) + b"".join(_number(f, -1) for f in (41, 42, 43))
    # identity: no dummy prefix, no removal or escaping of white space
    normalizer = _block(1, b"identity") + b"".join(_number(f, 0) for f in (3, 4, 5))
    return b"".join(pieces) + _block(2, trainer) + _block(3, normalizer)


class Encoder:
    """Encodes texts in one process; ids come back as little-endian 32-bit integers."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self.split = regex.compile(pattern).findall
        # a pre-token that is itself a vocabulary entry is that entry, whatever merges lead to
        self.whole = {token: struct.pack("<i", rank) for rank, token in enumerate(tokens)}
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [self.split(text) for text in texts]
        distinct = set().union(*parts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        merged = []
        for part in distinct - self.known.keys():
            data = part.encode()
            if data in self.whole:
                self.known[part] = self.whole[data]
            else:
                merged.append((part, as_chars(data)))
        for (part, _), ids in zip(merged, self.model.encode([chars for _, chars in merged], num_threads=1), strict=True):
            self.known[part] = struct.pack(f"<{len(ids)}i", *ids)
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


def _id_lists(ids: list[bytes]) -> pa.Array:
    """Encoded texts as one array of integer lists."""
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype="int32")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))


def encode_and_decode(text: Column, spark: SparkSession, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """A text column's ``token_ids`` and the bytes decoded from them, ``decoded``, as a struct; null gives none.

    One function does both, so a task keeps one Python process, and results leave it in
    small slices.
    """
    shared = spark.sparkContext.broadcast(tokens)  # a vocabulary: its size does not depend on the corpus

    @F.arrow_udf("struct<token_ids:array<int>,decoded:binary>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, token = Encoder(shared.value, pattern), shared.value.__getitem__
        for texts in batches:
            for i in range(0, len(texts), TOGETHER):
                ids = encoder.encode([t or "" for t in texts[i : i + TOGETHER].to_pylist()])
                decoded = [b"".join(map(token, np.frombuffer(row, dtype="<i4").tolist())) for row in ids]
                yield pa.StructArray.from_arrays([_id_lists(ids), pa.array(decoded, pa.binary())], ["token_ids", "decoded"])

    return coded(text)


def decode(ids: Column, spark: SparkSession, tokens: list[bytes]) -> Column:
    """The bytes that an array of token ids stands for, for stored ids; null gives no bytes."""
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def bytes_of(rows: pa.Array) -> pa.Array:
        token = shared.value.__getitem__
        ids, ends = rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
        return pa.array([b"".join(map(token, row.tolist())) for row in np.split(ids, ends)[:-1]], pa.binary())

    return bytes_of(ids)


def encode_documents(documents: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` and the bytes decoded from them, ``decoded``.

    ``vocabulary`` is the path of a rank file, read once where the job is submitted.
    Columns of those two names are replaced.
    """
    kept = [F.col(c) for c in documents.columns if c not in ("token_ids", "decoded")]
    coded = encode_and_decode(F.col(text_col), documents.sparkSession, read_vocabulary(vocabulary))
    # the row travels as one column, so that no name in it can clash
    return documents.select(F.struct(*kept).alias("row"), coded.alias("coded")).select("row.*", "coded.token_ids", "coded.decoded")


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    coded = encode_documents(documents.select("doc_id", "text"), vocabulary)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again.

    The vocabulary file lies in ``tokenizer_dir``, by default the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, VOCABULARY_FILE))
