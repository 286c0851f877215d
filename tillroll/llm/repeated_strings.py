"""Removal of long strings that occurred earlier in the corpus, exact to the byte.

Every string of ``LENGTH`` bytes holds one 24-byte part with the smallest hash. Runs of
neighbouring strings that have the same part form a window, and equal strings always
lie in windows of the same part. So windows are brought together by their part:

1. A window equal to an earlier one is repeated throughout.
2. Where windows share a part but differ, their bytes are joined to shards of text.
   Each shard's suffix array, built by induced sorting, puts equal strings side by
   side, and a flag for each place in the text tells whether the suffix before it in
   that order begins with the same string.
3. A part with too many differing windows for one shard has its strings compared by
   hash, in groups that Spark sums up on each task first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_rows, read_table, text_or_empty
from tillroll.llm.hashing import BASE, mix, prefix_hashes, span_hashes
from tillroll.llm.suffix_arrays import suffix_array
from tillroll.session import materialize

#: Bytes of the strings compared, and of the part that brings them together.
LENGTH, PART = 100, 24
#: Strings that can share one part.
REACH = LENGTH - PART + 1
#: Bytes hashed at once, and bytes of a shard for a suffix array.
BLOCK, SHARD = 1 << 20, 1 << 20
#: Bytes of windows of one part above which its strings are compared by hash.
WIDE = 1 << 24
#: Bit of a window's place that marks it as a repeat of an earlier one.
KNOWN = 1 << 7


def blocks(ids: list[int], texts: list[str]) -> Iterator[tuple]:
    """Joined texts of about ``BLOCK`` bytes, with each piece's document, its first byte
    in that document and in the block. Pieces of a very long text overlap, so that
    every string lies whole in one of them."""
    pieces, size = [], 0
    for doc_id, text in zip(ids, texts, strict=True):
        raw = text.encode()
        for start in range(0, len(raw) - LENGTH + 1, BLOCK):
            piece = raw[start:start + BLOCK + LENGTH - 1]
            pieces.append((doc_id, start, size, piece))
            size += len(piece)
            if size >= BLOCK:
                yield pieces
                pieces, size = [], 0
    if pieces:
        yield pieces


def windows(pieces: list[tuple]) -> pd.DataFrame:
    """All windows of a block: part and content as hashes, document, and ``place``,
    which packs the first string's start with the number of strings. Windows equal to
    an earlier one in the block are marked as known repeats."""
    raw = b"".join(piece for *_, piece in pieces)
    prefix = prefix_hashes(raw)
    starts = np.arange(len(raw) - PART + 1)
    parts = span_hashes(prefix, starts, starts + PART)
    least, where, width = (parts >> np.uint64(32)).astype(np.uint32), starts.astype(np.int32), 1
    while width < REACH:
        step = min(width, REACH - width)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        where = np.where(later, where[step:], where[:-step])
        width += step
    # Strings that run over the end of their piece are none; windows end there.
    first = np.array([at for _, _, at, _ in pieces])
    sizes = np.array([len(piece) for *_, piece in pieces])
    change = np.append(True, where[1:] != where[:-1])
    change[first] = True
    ends = first + sizes - LENGTH + 1
    change[ends[:-1]] = True
    begin = np.flatnonzero(change)
    count = np.diff(begin, append=len(where))
    piece = np.searchsorted(first, begin, "right") - 1
    inside = begin < ends[piece]
    begin, count, piece = begin[inside], count[inside], piece[inside]
    doc_id = np.array([doc_id for doc_id, *_ in pieces])[piece]
    offset = np.array([start for _, start, *_ in pieces])[piece] + begin - first[piece]
    part = parts[where[begin]].view(np.int64)
    content = span_hashes(prefix, begin, begin + count + LENGTH - 1).view(np.int64)
    place = offset << 8 | count
    order = np.lexsort((place, doc_id, content))
    repeated = np.empty(len(order), bool)
    repeated[order] = repeats(content[order], doc_id[order], place[order])[0]
    # These need no comparison any more, so they are spread evenly.
    spread = mix(place.astype(np.uint64) * BASE + doc_id.astype(np.uint64)).view(np.int64)
    return pd.DataFrame({
        "part": np.where(repeated, spread, part), "content": content, "doc_id": doc_id,
        "place": place | np.where(repeated, KNOWN, 0),
    })


def repeats(
    content: np.ndarray, doc_id: np.ndarray, place: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For windows sorted by content, document and place: which ones repeat an earlier
    one, and the places of each content's first window. A window listed twice, as in a
    row that is repeated in full, is no repeat of itself."""
    new = np.append(True, content[1:] != content[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc_id != doc_id[first]) | (place != place[first]), np.flatnonzero(new)


class Resolver:
    """Sorts out windows that come ordered by part, content, document and place: repeated
    ones, and the first of each content in parts that have several (``differs``)."""

    def __init__(self) -> None:
        self.last = None  # first window of the last content, as the next batch needs it
        self.given = False  # whether that window has been given out

    def __call__(self, rows: pd.DataFrame) -> pd.DataFrame:
        known = (rows["place"].to_numpy() & KNOWN) > 0
        results, rows = [rows[known].assign(differs=False)], rows[~known]
        if len(rows):
            given = self.last is not None and self.given
            if self.last is not None:
                rows = pd.concat([self.last, rows])
            part = rows["part"].to_numpy()
            repeated, firsts = repeats(*(rows[c].to_numpy() for c in ("content", "doc_id", "place")))
            same = part[firsts][1:] == part[firsts][:-1]
            several = np.append(False, same) | np.append(same, False)
            differs = firsts[several]
            if given:
                differs = differs[differs > 0]
            results += [rows[repeated].assign(differs=False), rows.iloc[differs].assign(differs=True)]
            self.given = bool(several[-1]) or given and len(firsts) == 1
            self.last = rows.iloc[firsts[-1:]]
        found = pd.concat(results)
        place = found["place"].to_numpy()
        return pd.DataFrame({
            "doc_id": found["doc_id"], "start": place >> 8, "count": place & KNOWN - 1,
            "part": found["part"], "differs": found["differs"],
        })


def repeated_in_shard(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and start of every string that occurs earlier in the list."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    first = np.cumsum(sizes) - sizes
    room = np.repeat(first + sizes, sizes) - np.arange(len(raw))
    order = suffix_array(raw)
    order = order[room[order] >= LENGTH]
    strings = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)
    same = np.zeros(len(order), bool)
    for at in range(1, len(order), 1 << 16):
        span = order[at - 1:at + (1 << 16)]
        same[at:at + (1 << 16)] = (strings[span[1:]] == strings[span[:-1]]).all(axis=1)
    groups = np.cumsum(~same) - 1
    earliest = np.minimum.reduceat(order, np.flatnonzero(~same)) if len(order) else order
    places = np.sort(order[order != earliest[groups]])
    number = np.searchsorted(first, places, "right") - 1
    return number, places - first[number]


def compare_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated strings among the windows of each part, in rows sorted by part, document
    and start; strings of very wide parts come out with their hash instead."""
    held: list[tuple] = []  # rows of the parts in hand
    size = own = begun = 0  # bytes held, bytes of the last part, its first row
    last, wide, row = None, False, None

    def resolve(rows: list[tuple]) -> pd.DataFrame:
        number, start = repeated_in_shard([raw for *_, raw in rows])
        if not len(number):
            return pd.DataFrame({"doc_id": [], "start": [], "count": [], "digest": []})
        new = np.append(True, (number[1:] != number[:-1]) | (start[1:] != start[:-1] + 1))
        at = np.flatnonzero(new)
        return pd.DataFrame({
            "doc_id": [rows[k][1] for k in number[at]],
            "start": [rows[k][2] + int(s) for k, s in zip(number[at], start[at], strict=True)],
            "count": np.diff(at, append=len(number)), "digest": None,
        })

    def hashed(rows: list[tuple]) -> Iterator[pd.DataFrame]:
        for _, doc_id, start, raw in rows:
            at = np.arange(len(raw) - LENGTH + 1)
            digest = span_hashes(prefix_hashes(raw), at, at + LENGTH).view(np.int64)
            yield pd.DataFrame({
                "doc_id": doc_id, "start": start + at, "count": 1, "digest": digest})

    for batch in batches:
        for after in zip(batch["part"], batch["doc_id"], batch["start"], batch["raw"], strict=True):
            if row and after[:3] == row[:3]:
                continue  # from a row that is repeated in full
            row = after
            if row[0] != last:
                if size >= SHARD:
                    yield resolve(held)
                    held, size = [], 0
                last, own, begun, wide = row[0], 0, len(held), False
            if wide:
                yield from hashed([row])
                continue
            held.append(row)
            size += len(row[3])
            own += len(row[3])
            if own > WIDE:
                yield from hashed(held[begun:])
                del held[begun:]
                size, wide = size - own, True
    if held:
        yield resolve(held)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges of string starts (``doc_id``, ``start``, ``count``) that occur earlier."""

    def cut(batch: pd.DataFrame) -> pd.DataFrame:
        found = [windows(b) for b in blocks(batch["doc_id"].tolist(), text_or_empty(batch["text"]))]
        return pd.concat(found) if found else pd.DataFrame(
            {"part": [], "content": [], "doc_id": [], "place": []})

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolver = Resolver()
        for batch in batches:
            if len(batch):
                yield resolver(batch)

    cuts = map_rows(docs, ["doc_id", "text"],
                    "part long, content long, doc_id long, place long", cut)
    resolved = materialize(
        cuts.repartition("part").sortWithinPartitions("part", "content", "doc_id", "place")
        .mapInPandas(resolve, "doc_id long, start long, count long, part long, differs boolean"), "windows")

    def slices(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
            raw = text.encode()
            rows += [(s["part"], doc_id, s["start"], raw[s["start"]:s["start"] + s["count"] + LENGTH - 1])
                     for s in spans]
        return pd.DataFrame(rows, columns=["part", "doc_id", "start", "raw"])

    spans = resolved.where("differs").groupBy("doc_id").agg(
        F.collect_list(F.struct("part", "start", "count")).alias("spans"))
    differing = map_rows(
        docs.where("text is not null").join(spans, "doc_id"),
        ["doc_id", "text", "spans"], "part long, doc_id long, start long, raw binary", slices)
    compared = materialize(
        differing.repartition("part").sortWithinPartitions("part", "doc_id", "start")
        .mapInPandas(compare_windows, "doc_id long, start long, count long, digest long"), "strings")
    wide = compared.where("digest is not null")
    first = wide.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = wide.join(first, "digest").where(F.struct("doc_id", "start") > F.col("first"))
    columns = ["doc_id", "start", "count"]
    return resolved.where("not differs").select(columns) \
        .unionByName(compared.where("digest is null").select(columns)) \
        .unionByName(later.select(columns))


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text without the bytes of strings of 100 bytes that also start earlier, in a
    document with a smaller id or earlier in the same one.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``
    (the remaining bytes; null for a null text). Strings are judged on the texts as
    given. Texts under 100 bytes, null and empty ones lose nothing. Different texts need
    different ids; rows repeated in full count as one document and come out alike. An
    empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count")).alias("ranges"))

    def cut(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["ranges"], strict=True):
            raw = (text or "").encode()
            removed = spans = 0
            if found is not None:
                edges = np.zeros(len(raw) + 1, np.int64)
                starts = np.array([r["start"] for r in found])
                ends = starts + np.array([r["count"] for r in found]) + LENGTH - 1
                np.add.at(edges, np.minimum(starts, len(raw)), 1)
                np.add.at(edges, np.minimum(ends, len(raw)), -1)
                covered = np.cumsum(edges)[:-1] > 0
                removed = int(covered.sum())
                spans = int((covered[1:] & ~covered[:-1]).sum() + covered[:1].sum())
                kept = np.frombuffer(raw, np.uint8)[~covered].tobytes()
            else:
                kept = raw
            rows.append((doc_id, len(raw), removed, spans, None if text is None else kept))
        return pd.DataFrame(rows, columns=[id_column, "n_bytes", "n_removed", "n_spans", "kept"])

    return map_rows(
        docs.join(ranges, "doc_id", "left"), ["doc_id", "text", "ranges"],
        f"`{id_column}` long, n_bytes long, n_removed long, n_spans long, kept binary", cut)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents, as a digest."""
    return cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans",
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))


def keep_first_strings(docs: DataFrame) -> DataFrame:
    """The documents with repeated strings cut out of their texts. Bytes of characters
    that were cut in two go as well; documents of which nothing is left are dropped.
    Null, empty and short texts stay as they are, rows repeated in full lose the same, an
    empty table stays empty, and other columns are kept."""

    def mend(batch: pd.DataFrame) -> pd.DataFrame:
        texts = [raw.decode(errors="ignore") if raw is not None else None for raw in batch["kept"]]
        return pd.DataFrame({"id": batch["doc_id"], "mended": texts})

    changed = map_rows(
        cut_repeats(docs).where("n_removed > 0").dropDuplicates(["doc_id"]), ["doc_id", "kept"],
        "id long, mended string", mend).select("id", F.struct("mended").alias("change")).alias("changed")
    whole = docs.alias("docs")
    mended = F.col("changed.change.mended")
    text = F.when(F.col("changed.id").isNull(), F.col("docs.text")).otherwise(mended)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return whole.join(changed, F.col("docs.doc_id") == F.col("changed.id"), "left") \
        .where(F.col("changed.id").isNull() | (F.trim(mended) != "")) \
        .select(*[new.get(name, F.col(f"docs.`{name}`")).alias(name) for name in docs.columns])
