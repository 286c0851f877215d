"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is written straight from a rank file: each vocabulary entry becomes a
piece spelled with one printable character per byte, scored by its negative rank,
so that the best-scored merge is the one of lowest rank. Nothing is trained and
texts are not normalised. Each pre-token is encoded on its own.
"""

from __future__ import annotations

import base64
import os
import struct

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, read_table, text_or_empty
from tillroll.llm.token_counts import SPLIT_PATTERN, byte_symbols

#: New pre-tokens after which those that no text has used since the last time are forgotten.
RECENT = 40_000


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary entries by rank, from lines of base64 text and rank."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    entries = {int(rank): base64.b64decode(entry) for entry, rank in pairs}
    if sorted(entries) != list(range(len(entries))):
        raise ValueError(f"ranks in {path} are not 0 to {len(entries) - 1}")
    return [entries[rank] for rank in range(len(entries))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, whole number or 32-bit float."""

    def varint(rest: int) -> bytes:
        out = bytearray()
        while rest > 0x7F:
            out.append(rest & 0x7F | 0x80)
            rest >>= 7
        return bytes([*out, rest])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def build_model(entries: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model; piece id 0 is the unknown piece that
    every model must have, and the entry of rank r has id r + 1."""
    symbols = byte_symbols()
    unknown = _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)
    pieces = [_field(1, unknown)]
    for rank, entry in enumerate(entries):
        spelled = "".join(symbols[byte] for byte in entry).encode()
        pieces.append(_field(1, _field(1, spelled) + _field(2, float(-rank)) + _field(3, 1)))
    trainer = _field(3, 2) + _field(4, len(entries) + 1) + _field(40, 0)
    trainer += b"".join(_field(n, 2**64 - 1) for n in (41, 42, 43))  # no begin, end, padding
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts to packed 32-bit ids and decodes ids to bytes."""

    def __init__(self, entries: list[bytes], model: bytes):
        self.entries = entries
        self.whole = {entry: rank for rank, entry in enumerate(entries)}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.find = regex.compile(SPLIT_PATTERN).findall
        self.spelled = dict(enumerate(byte_symbols()))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode pre-tokens that are not remembered yet, all in one call. A
        pre-token that is itself an entry is that one token."""
        raw = [word.encode() for word in words]
        parts = [index for index, word in enumerate(raw) if word not in self.whole]
        spelled = [raw[index].decode("latin-1").translate(self.spelled) for index in parts]
        ids = self.processor.encode(spelled, num_threads=1) if spelled else []
        for index, found in zip(parts, ids, strict=True):
            self.known[words[index]] = (np.array(found, "<u4") - 1).astype("<u4").tobytes()
        for word, key in zip(words, raw, strict=True):
            if key in self.whole:
                self.known[word] = struct.pack("<I", self.whole[key])

    def encode(self, text: str) -> bytes:
        words = self.find(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > RECENT:
                self.older, self.known = self.known, {}
            missing = [word for word in dict.fromkeys(words) if word not in self.known]
            self.known.update((word, self.older[word]) for word in missing if word in self.older)
            self.learn([word for word in missing if word not in self.known])
            return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _codec(spark: SparkSession, rank_file: str):
    """A function that gives the worker's codec, built there once."""
    entries = read_ranks(rank_file)
    shared = spark.sparkContext.broadcast((entries, build_model(entries)))
    held: list[Codec] = []

    def get() -> Codec:
        if not held:
            held.append(Codec(*shared.value))
        return held[0]

    return get


def encode_texts(
    docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The ids of every text as packed little-endian 32-bit numbers (``ids``).

    A null or empty text has no ids. Repeated or null document ids are kept row by
    row; an empty table gives an empty result; other columns are not read.
    """
    codec = _codec(docs.sparkSession, rank_file)

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        encode = codec().encode
        texts = text_or_empty(batch[text_column])
        return pd.DataFrame({id_column: batch[id_column], "ids": [encode(t) for t in texts]})

    return map_rows(docs, [id_column, text_column], f"`{id_column}` long, ids binary", convert)


def decode_ids(encoded: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """The bytes of every row of packed ids (``decoded``), beside the ids. Null ids
    decode to no bytes; an id outside the vocabulary fails the job."""
    codec = _codec(encoded.sparkSession, rank_file)

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        decode = codec().decode
        ids = [value if value is not None else b"" for value in batch["ids"]]
        return pd.DataFrame({
            id_column: batch[id_column], "ids": ids, "decoded": [decode(i) for i in ids],
        })

    return map_rows(
        encoded, [id_column, "ids"], f"`{id_column}` long, ids binary, decoded binary", convert,
    )


def default_rank_file() -> str:
    """The 50k-entry multilingual vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def round_trip_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every text."""
    rank_file = rank_file or default_rank_file()
    return decode_ids(encode_texts(docs, rank_file), rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_checked(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Ids of every text, packed as in ``encode_texts``; the job fails if any text does not decode to its own bytes."""
    rank_file = rank_file or default_rank_file()
    codec = _codec(docs.sparkSession, rank_file)

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        ids = []
        for doc_id, text in zip(batch["doc_id"], text_or_empty(batch["text"]), strict=True):
            ids.append(codec().encode(text))
            if codec().decode(ids[-1]) != text.encode():
                raise ValueError(f"document {doc_id} does not decode to its own text")
        return pd.DataFrame({
            "doc_id": batch["doc_id"], "n_tokens": [len(i) // 4 for i in ids],
            "ids": ids,
        })

    return map_rows(docs, ["doc_id", "text"], "doc_id long, n_tokens long, ids binary", convert)


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents with the multilingual vocabulary."""
    return round_trip_digests(read_table(spark, folder, "documents"))
