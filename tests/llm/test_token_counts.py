"""Token counts and the sentencepiece codec against the tokenizers' own libraries."""

import hashlib
import random
import struct
import tracemalloc

import tiktoken
from tokenizers import Tokenizer

from tillroll.llm.token_codec import Codec, build_model, encode_texts, read_ranks, round_trip_digests
from tillroll.llm.token_counts import SPLIT_PATTERN, count_tokens


def made_up_texts() -> list[str]:
    """Random strings of awkward characters, special strings and long runs."""
    random.seed(5)
    parts = list("abthe' \n\t\x00\x1c\x85 ½٣漢é😀#_-12") + ["<|endoftext|>", " the", "'ll", "ing"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 50))) for _ in range(400)]
    return [*texts, "", "a", "x" * 30_000, "ab" * 9_000, " " * 999, "<|endoftext|>" * 3]


def test_counts_equal_the_tokenizer(documents, tokenizer_dir):
    texts = made_up_texts()
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts)]
    docs = documents([*enumerate(texts), (-1, None), (-2, "twice"), (-2, "twice")])
    found = count_tokens(docs.withColumnRenamed("n_chars", "n_tokens"), path).collect()
    by_id = {row.doc_id: row for row in found}
    assert [by_id[k].n_tokens for k in range(len(texts))] == expected
    assert all(by_id[k].n_bytes == len(text.encode()) for k, text in enumerate(texts))
    assert all(row.over_limit == (row.n_tokens > 1024) for row in found)
    assert (by_id[-1].n_bytes, by_id[-1].n_tokens) == (0, 0)
    assert len(found) == len(texts) + 3
    assert count_tokens(documents([]), path).count() == 0


def test_codec_gives_the_library_ids_and_the_same_bytes_back(documents, tokenizer_dir):
    texts = made_up_texts()
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    ranks = {entry: rank for rank, entry in enumerate(read_ranks(path))}
    library = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents([*enumerate(texts), (-1, None)])
    found = {row.doc_id: row for row in round_trip_digests(docs, path).collect()}
    for k, text in enumerate(texts):
        ids = library.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert found[k].n_tokens == len(ids)
        assert found[k].ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert found[k].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[-1].n_tokens == 0
    assert encode_texts(documents([]), path).count() == 0


def test_codec_forgets_words_that_no_longer_occur():
    entries = [bytes([byte]) for byte in range(256)]
    codec = Codec(entries, build_model(entries))
    tracemalloc.start()
    try:
        for start in range(0, 300_000, 1000):
            text = " ".join(map(str, [7, *range(start, start + 1000)]))
            assert codec.decode(codec.encode(text)) == text.encode()
        assert tracemalloc.get_traced_memory()[0] < 30_000_000
    finally:
        tracemalloc.stop()
