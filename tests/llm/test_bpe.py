import hashlib
import os

import pytest
import tiktoken

from kluster.llm import bpe

TEXTS = [
    None,
    "",
    " ",
    "It's  two   words\n\n and\ttabs \r\n",
    "naïve façade 漢字 ½ ٣ 😀👩‍👩‍👧 \u0085 \x1c\x00",
    "<|endoftext|> is ordinary text",
    "a" * 50_000,
    "It's  two   words\n\n and\ttabs \r\n",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


def test_ids_match_the_reference_library_and_decode_to_the_text(spark, vocabulary):
    tokens = bpe.read_vocabulary(vocabulary)
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, decoded string")
    got = {r.doc_id: r for r in bpe.encode_documents(documents, vocabulary).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].token_ids == reference.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")


def test_digests(spark, vocabulary):
    documents = spark.createDataFrame([(1, "the cat"), (2, None)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in bpe.token_digests(documents, vocabulary).collect()}
    assert got[1].n_tokens == 2
    assert got[1].decoded_sha256 == hashlib.sha256(b"the cat").hexdigest()
    assert got[2].n_tokens == 0
    assert got[2].ids_sha256 == got[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark, vocabulary):
    assert bpe.token_digests(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary).collect() == []
