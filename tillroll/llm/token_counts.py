"""Token counts of texts under a byte-level BPE vocabulary, without making ids.

A text is split into pre-tokens; each one starts as one symbol per UTF-8 byte,
and every merge joins two symbols, so its token count is its bytes less its
merges. Merges are found with a heap of adjacent pairs ordered by merge rank
over a linked list of symbols, which keeps very long pre-tokens at n log n.
"""

from __future__ import annotations

import heapq
import json
import os

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, read_table, text_or_empty

#: How byte-level BPE vocabularies of this kind cut text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Pre-token counts remembered by one Python worker; the memory is emptied when full.
REMEMBERED = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    visible Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in byte order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


class MergeCounter(dict):
    """Token count of each pre-token, worked out when first asked for."""

    def __init__(self, merges: list[tuple[str, str]]):
        super().__init__()
        self.ranks: dict[tuple[str, str], int] = {}
        for rank, pair in enumerate(merges):
            self.ranks.setdefault(pair, rank)
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 64:
            self[word] = count
        return count

    def count(self, word: str) -> int:
        """Initial symbols less merges, lowest rank first, leftmost on ties."""
        ranks, symbols = self.ranks, self.symbols
        parts = [symbols[byte] for byte in word.encode()]
        size = len(parts)
        if size == 1:
            return 1
        heap = [
            (ranks[pair], at) for at, pair in enumerate(zip(parts, parts[1:], strict=False))
            if pair in ranks
        ]
        if not heap:
            return size
        heapq.heapify(heap)
        following = list(range(1, size + 1))
        previous = list(range(-1, size - 1))
        merges = 0
        while heap:
            rank, left = heapq.heappop(heap)
            right = following[left]
            # An entry is stale once either of its symbols has been merged away or grown.
            if right >= size or parts[left] is None or \
                    ranks.get((parts[left], parts[right])) != rank:
                continue
            parts[left] += parts[right]
            parts[right] = None
            after = following[left] = following[right]
            merges += 1
            if after < size:
                previous[after] = left
                if (new := ranks.get((parts[left], parts[after]))) is not None:
                    heapq.heappush(heap, (new, left))
            before = previous[left]
            if before >= 0 and (new := ranks.get((parts[before], parts[left]))) is not None:
                heapq.heappush(heap, (new, before))
        return size - merges


class TextCounter:
    """Counts the tokens of whole texts; special strings count as one token."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in content["model"]["merges"]
        ]
        self.words = MergeCounter(merges)
        self.find = regex.compile(SPLIT_PATTERN).findall
        self.specials = [token["content"] for token in content.get("added_tokens", [])]

    def __call__(self, text: str) -> int:
        pieces, special = [text], 0
        for token in self.specials:
            if token in text:
                pieces = [part for piece in pieces for part in piece.split(token)]
        if len(pieces) > 1:
            special = len(pieces) - 1
        count = self.words.__getitem__
        return special + sum(sum(map(count, self.find(piece))) for piece in pieces)


def count_tokens(
    docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id",
    text_column: str = "text", limit: int = 1024,
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``vocabulary_file`` is a tokenizer description in JSON with ordered merges. A
    null or empty text has 0 of both. Rows with equal or null ids are counted each
    on their own, and an empty table gives an empty result. Other columns are not
    read.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    held: list[TextCounter] = []

    def convert(batch: pd.DataFrame) -> pd.DataFrame:
        if not held:
            held.append(TextCounter(vocabulary.value))
        texts = text_or_empty(batch[text_column])
        return pd.DataFrame({
            id_column: batch[id_column],
            "n_bytes": [len(text.encode()) for text in texts],
            "n_tokens": [held[0](text) for text in texts],
        })

    counts = map_rows(
        docs, [id_column, text_column],
        f"`{id_column}` long, n_bytes long, n_tokens long", convert,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the 50k-entry English vocabulary, read from the
    folder named by TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)
