import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.queries import tokenize_documents
from reelrank.llm.token_files import TokenFile, read_token_files, write_token_files
from reelrank.llm.tokenizing import Encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    read_table_rows,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_reference_ids(texts: list, name: str = WORD_BPE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str(), 2)
    fragments = st.sampled_from(
        [" ", "\n", "'s", "\u0301", "Σ", "\x1c", "\u00a0", "<|endoftext|>"]
    )
    fragments |= st.text("aJsÉßÿ,.!'\u030c", max_size=4)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=5)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def check_encoding(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(["cut off", *texts])[1:])
        assert ids.tolist() == sum(expected, []) and lengths.tolist() == list(
            map(len, expected)
        )

    check_encoding()


def test_sample_corpus_has_expected_offsets_and_checksums(spark, small_dir):
    docs = sorted(
        read_table_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    rows = by_id(tokenize_documents(spark, small_dir))
    offset = 0
    for doc, ids in zip(docs, encode_reference_ids([doc["text"] for doc in docs])):
        assert rows[doc["doc_id"]][1:] == (
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        offset += len(ids)


@pytest.mark.parametrize("length", [1, 7, 2048])
def test_token_files_preserve_order_and_support_random_access(spark, out, length):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3000, "long"),
        *(generate_text(n, n) for n in range(30)),
    ]
    manifest_df = write_token_files(
        documents(spark, texts), out, tokenizer_path(WORD_BPE), 2, length
    )
    expected = encode_reference_ids(texts)
    assert [
        row.ids for row in read_token_files(manifest_df).orderBy("doc_id").collect()
    ] == expected

    token_ids = []
    for entry in manifest_df.orderBy("path").collect():
        assert entry.start == len(token_ids)
        with TokenFile(entry.path) as file:
            allocated_bytes = pa.total_allocated_bytes()
            sequences = [file[n] for n in range(len(file))]
            assert pa.total_allocated_bytes() <= allocated_bytes
            assert all(len(ids) == len(mask) == length for ids, mask in sequences)
            token_ids += [
                n
                for ids, mask in sequences
                for n in ids.filter(mask).to_numpy().tolist()
            ]
    assert token_ids == sum(expected, [])


def test_writes_documents_with_duplicate_and_null_ids(spark, out):
    rows = [(None, "last"), (5, "twice"), (5, "twice"), (-1, "first")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    tokens_df = read_token_files(
        write_token_files(docs_df, out, tokenizer_path(WORD_BPE), 70_000)
    )
    assert [
        (row.doc_id, row.ids[-1]) for row in tokens_df.orderBy("start").collect()
    ] == [(doc_id, 70_000) for doc_id in (-1, 5, 5, None)]
