import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strainline.llm import queries
from strainline.llm.bpe import (
    BytePairCodec,
    MergeTable,
    decode_documents,
    encode_documents,
)
from strainline.llm.corpus import load
from tests.llm.building import to_multiset, make_documents_df, make_edge_case_rows

EDGE_CASE_TEXTS = [
    "It's THEY'LL we'd 'tis ''s !'s 1234 ½ ٣",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "é Å 한 ΟΔΟΣ ẞ İ ǅ",
    "tab\tnew\r\nline \x1c\x1f \x85   　 ​ ﻿   end  ",
    "a᷹̣ \U00011935\U00011930 Ɤ \U0001f9e0 \U000323b0",
    *("a" * length for length in range(1, 20)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request) -> tuple[BytePairCodec, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return BytePairCodec(path), Tokenizer.from_file(path)


def encode_and_decode(tokenizer: Tokenizer, texts: list) -> list[tuple[list[int], str]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (encoding.ids, tokenizer.decode(encoding.ids, skip_special_tokens=False))
        for encoding in encodings
    ]


def test_encode_and_decode_match_reference_tokenizer(codecs):
    codec, tokenizer = codecs
    rng = random.Random(0)
    block_starts = [
        *range(0, 0x3400, 64),
        *(rng.randrange(0xE000, 0x20000) for _ in range(200)),
    ]
    unicode_texts = [
        "".join(chr(rng.randrange(s, s + 64)) for _ in range(24)) + "a"
        for s in block_starts
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *unicode_texts,
        *(row[1] or "" for row in make_edge_case_rows()),
    ]
    ids = codec.encode(pa.array(texts))
    assert list(
        zip(ids.to_pylist(), codec.decode(ids).to_pylist())
    ) == encode_and_decode(tokenizer, texts)


def test_decode_skips_null_and_unknown_ids(codecs):
    codec, tokenizer = codecs
    ids = pa.array([None, [], [300, None, -1, 10**6, 127]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == ["", "", tokenizer.decode([300, 127])]
    assert codec.encode(pa.array([""])).to_pylist() == [[]]


def test_merges_apply_in_rank_order_within_word_boundaries():
    merge_table = MergeTable(np.array([(1, 2, 10), (0, 1, 11), (0, 0, 12)]))
    symbols, lengths = merge_table.apply(
        np.array([0, 1, 2, 0, 0, 0, 1, 2], "i4"), np.array([3, 3, 1, 1])
    )
    assert (symbols.tolist(), lengths.tolist()) == ([0, 10, 12, 0, 1, 2], [2, 2, 1, 1])
    with pytest.raises(ValueError, match="ranked before"):
        MergeTable(np.array([(10, 0, 11), (1, 2, 10)]))


def test_round_trip_handles_edge_cases_and_empty_input(spark):
    codec = BytePairCodec(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    for rows in (make_edge_case_rows(), []):
        decoded_df = decode_documents(
            encode_documents(make_documents_df(spark, rows), codec), codec
        )
        assert to_multiset(decoded_df) == to_multiset(
            (doc_id, text or "") for doc_id, text, *_ in rows
        )


def test_token_digests_match_reference_on_sample(spark, sample):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    doc_ids, texts = zip(
        *load(spark, sample, "documents").select("doc_id", "text").collect()
    )
    assert to_multiset(queries.token_digests(spark, sample)) == to_multiset(
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        for doc_id, (ids, decoded) in zip(doc_ids, encode_and_decode(tokenizer, texts))
    )
