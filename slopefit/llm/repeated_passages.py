"""Removal of passages that another document has already.

Every run of ``size`` words is an edge of a de Bruijn graph, from its first words to its last. Only edges that start in
several documents matter, so documents first exchange a fifth of their edges' hashes: the *seed* of an edge is the smallest
hash among the short runs of words inside it, which neighbouring edges mostly share and equal edges always do. Edges whose seed
occurs once are dropped. The others meet by their seeds, and each learns where it occurs first. As long as a document
and that first occurrence go on together, the path between them has no branch, and its edges are put together into
one span, at first those with one seed, then those of one document. The coordinates of every span, in the document and in its source,
are then used to read both texts again and compare them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.llm.tables import cut, in_bytes, lists_of
from slopefit.shipping import ship_package

SEED_WORDS = 5
#: A span ends where its source position reaches a multiple of this, so that a source has few different spans however many copies it has.
SPAN = 64
#: Bytes of text hashed at a time.
PIECE = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])

SPAN_COLUMNS = ["doc", "tag", "at", "n", "source_doc", "source_tag", "source_at"]
RESULT = (
    "doc_id long, n_words long, n_removed long, kept_sha256 string, spans array<struct<start:long,end:long,source_doc:long,source_start:long>>, "
    "checks array<struct<path:long,digest:long>>"
)


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_codes(texts: list[bytes], salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and the word at which each text begins (with the end last)."""
    codes = np.random.default_rng(salt).integers(0, 1 << 64, 256, dtype=np.uint64)
    joined = b" ".join(texts)
    gap = re.compile(rb"[\t-\r ]")
    hashes, begins = [], []
    low = 0
    while low < len(joined):  # pieces end between words, so what is held beside the text is small
        cut_at = gap.search(joined, low + PIECE)
        high = cut_at.start() + 1 if cut_at else len(joined)
        piece = np.frombuffer(joined, np.uint8, high - low, low)
        count = 1 << int(len(piece) + 1).bit_length()
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * _powers(_BASE, count)[: len(piece)], out=sums[1:])
        word = np.concatenate([[False], ~_SPACE[piece], [False]])
        edges = np.flatnonzero(word[1:] != word[:-1])
        begin, end = edges[::2], edges[1::2]
        hashes.append(_mixed((sums[end] - sums[begin]) * _powers(pow(_BASE, -1, 1 << 64), count)[begin]))
        begins.append(begin + low)
        low = high
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), starts)


def _runs_of(codes: np.ndarray, words: int, bits: int) -> np.ndarray:
    """Hashes of all runs of so many words, ``bits`` long."""
    found = np.zeros(len(codes) - words + 1, np.uint64)
    for i in range(words):
        found = found * np.uint64(_BASE) + codes[i : i + len(found)]
    return _mixed(found) >> np.uint64(64 - bits)


def edges_of(texts: list[bytes], size: int, salt: int, bits: int, hashed: bool = True) -> tuple[np.ndarray, ...]:
    """Text number, word position, seed and (if ``hashed``) hash of every edge of all texts."""
    codes, offsets = word_codes(texts, salt)
    count = len(codes) - size + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    at = np.flatnonzero(owner[:count] == owner[size - 1 :])
    short = _runs_of(codes, min(SEED_WORDS, size), bits)
    seeds = short[:count].copy()
    for i in range(1, len(short) - count + 1):
        np.minimum(seeds, short[i : i + count], out=seeds)
    owner = owner[at]
    return owner, at - offsets[owner], seeds[at], _runs_of(codes, size, bits)[at] if hashed else seeds[:0]


def _packed(docs: DataFrame) -> DataFrame:
    """``doc``, ``tag`` (a checksum that tells rows with one id apart) and the compressed text of every row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in in_bytes(batches, "text", 4 * PIECE):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc"), pa.array([zlib.crc32(t) for t in texts], pa.int64()), pa.array([press.compress(t) for t in texts], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "tag", "text"])

    return docs.mapInArrow(pack, "doc long, tag long, text binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    press = zstandard.ZstdDecompressor()
    for batch in in_bytes(batches, "text", 2 * PIECE):
        yield batch, [press.decompress(t) for t in batch.column("text").to_pylist()]


def _shared_seeds(docs: DataFrame, size: int, salt: int, bits: int) -> DataFrame:
    """The seeds of each document that occur in another one too."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_bytes(batches, "text", 4 * PIECE):
            owner, _, seed, _ = edges_of([t or b"" for t in batch.column("text").to_pylist()], size, salt, bits, hashed=False)
            order = np.lexsort((owner, seed))
            owner, seed = owner[order], seed[order]
            new = np.ones(len(seed), bool)
            new[1:] = (seed[1:] != seed[:-1]) | (owner[1:] != owner[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(owner[new])), pa.array(seed[new].view(np.int64))], ["doc", "seed"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with a neighbour of the same seed; the last row waits for the next batch."""
        doc, seed, before = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        for batch in batches:
            doc = np.concatenate([doc, batch.column("doc").to_numpy()])
            seed = np.concatenate([seed, batch.column("seed").to_numpy()])
            same = seed[1:] == seed[:-1]
            before = np.concatenate([before[:1], same]) if len(before) else np.concatenate([[False], same])[: len(seed)]
            keep = np.flatnonzero(before[:-1] | same)
            yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(seed[keep])], ["doc", "seed"])
            doc, seed, before = doc[-1:], seed[-1:], before[-1:]
        if before.any():
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(seed)], ["doc", "seed"])

    found = docs.where("doc is not null").mapInArrow(seeds, "doc long, seed long")
    found = found.repartition("seed").sortWithinPartitions("seed").mapInArrow(shared, "doc long, seed long")
    return found.groupBy("doc").agg(F.collect_list("seed").alias("seeds"))


def _joined_spans(rows: DataFrame) -> DataFrame:
    """``rows`` (sorted by document and position) with those put together that go on in both documents."""

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, tag, at, n, source_doc, source_tag, source_at = (batch.column(c).to_numpy() for c in SPAN_COLUMNS)
            new = np.ones(len(doc), bool)
            new[1:] = (at[1:] != at[:-1] + n[:-1]) | (source_at[1:] != source_at[:-1] + n[:-1]) | (source_at[1:] % SPAN == 0)
            for key in (doc, tag, source_doc, source_tag):
                new[1:] |= key[1:] != key[:-1]
            first = np.flatnonzero(new)
            columns = [doc[first], tag[first], at[first], np.add.reduceat(n, first), source_doc[first], source_tag[first], source_at[first]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], SPAN_COLUMNS)

    return rows.select(*SPAN_COLUMNS).mapInArrow(put, ", ".join(f"{c} long" for c in SPAN_COLUMNS))


def _repeated_spans(docs: DataFrame, size: int, salt: int, bits: int) -> DataFrame:
    """Spans of ``n`` edges that start in a document with a smaller id too, each with its first occurrence."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _unpacked(batches):
            owner, at, seed, edge = edges_of(texts, size, salt, bits)
            asked, ends = lists_of(batch.column("seeds"))
            lows = np.searchsorted(owner, np.arange(len(texts) + 1))
            kept = [np.isin(seed[lo:hi].view(np.int64), asked[a:b]) for lo, hi, a, b in zip(lows, lows[1:], ends, ends[1:])]
            kept = np.flatnonzero(np.concatenate(kept))
            if not len(kept):
                continue
            owner, at, seed, edge = owner[kept], at[kept], seed[kept], edge[kept]
            new = np.ones(len(kept), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (seed[1:] != seed[:-1]) | (at[1:] != at[:-1] + 1)
            first = np.flatnonzero(new)
            who = pa.array(owner[first])
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(kept)), pa.int32()), pa.array(edge.view(np.int64)))
            columns = [pa.array(seed[first].view(np.int64)), batch.column("doc").take(who), batch.column("tag").take(who), pa.array(at[first]), lists]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "doc", "tag", "start", "edges"])

    def first_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every edge after the first document that has it, with its place there; one row is remembered between batches."""
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.column_stack([batch.column(c).to_numpy() for c in ("edge", "seed", "doc", "tag", "at")])
            if last is not None:
                rows = np.concatenate([last, rows])
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
            source = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
            last = source[-1:]
            later = rows[:, 2] > source[:, 2]
            found = np.column_stack([rows[later, 2:], np.ones(later.sum(), np.int64), source[later, 2:]])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()], SPAN_COLUMNS)

    asked = _packed(docs).join(_shared_seeds(docs, size, salt, bits), "doc")
    runs = asked.mapInArrow(edges, "seed long, doc long, tag long, start long, edges array<long>").repartition("seed")
    each = runs.select("seed", "doc", "tag", "start", F.posexplode("edges").alias("i", "edge"))
    each = each.select("edge", "seed", "doc", "tag", (F.col("start") + F.col("i")).alias("at")).sortWithinPartitions("edge", "seed", "doc", "tag", "at")
    later = each.mapInArrow(first_seen, ", ".join(f"{c} long" for c in SPAN_COLUMNS))
    pieces = _joined_spans(later.sortWithinPartitions("doc", "tag", "at"))
    return _joined_spans(pieces.repartition("doc", "tag").sortWithinPartitions("doc", "tag", "at"))


def _without(docs: DataFrame, spans: DataFrame, size: int) -> DataFrame:
    """What is left of every text without its ``spans``, and a digest of each span as it reads in the text and in its source."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _unpacked(batches):
            rows = []
            for doc, text, claims in zip(batch.column("doc").to_pylist(), texts, batch.column("claims").to_pylist()):
                words = text.split()
                gone = np.zeros(len(words), bool)
                found, checks = [], []
                for claim in claims or ():
                    low, high = claim["at"], claim["at"] + claim["n"] + size - 1
                    checks.append((claim["path"], xxhash.xxh3_64_intdigest(b" ".join(words[low:high])) - (1 << 63)))
                    if claim["source_doc"] is not None:
                        gone[low:high] = True
                        found.append((low, high, claim["source_doc"], claim["source_at"]))
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if found else words
                rows.append((doc, len(words), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest(), sorted(found), checks))
            span = pa.struct([(c, pa.int64()) for c in ("start", "end", "source_doc", "source_start")])
            check = pa.struct([(c, pa.int64()) for c in ("path", "digest")])
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(span), pa.list_(check)]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256", "spans", "checks"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    path = F.xxhash64("source_doc", "source_tag", "source_at", "n").alias("path")
    own = spans.select("doc", "tag", "at", "n", path, "source_doc", "source_at")
    none = F.lit(None).cast("long")
    source = spans.select(F.col("source_doc").alias("doc"), F.col("source_tag").alias("tag"), F.col("source_at").alias("at"), "n", path).distinct()
    claims = own.union(source.select("*", none.alias("source_doc"), none.alias("source_at")))
    claims = claims.groupBy("doc", "tag").agg(F.collect_list(F.struct("at", "n", "path", "source_doc", "source_at")).alias("claims"))
    return _packed(docs).join(claims, ["doc", "tag"], "left").mapInArrow(remove, RESULT)


def remove_repeated_passages(docs: DataFrame, size: int = 13, bits: int = 64) -> DataFrame:
    """What is left of every document without the passages of ``size`` words or more that an earlier document has.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are ignored. Words are separated by ASCII white space. A run of
    ``size`` words is removed from a document if it also starts in one with a smaller id; runs are judged in the whole texts, not in what is left.
    Returns one row per input row: ``doc_id, n_words, n_removed, kept_sha256`` (of the kept words, joined by single spaces) and ``spans``, the word
    ranges removed, each with where it stands in its source. A null or empty text has no words. Rows that repeat an id are judged one by one
    and don't remove each other's passages; a row without an id is kept whole. An empty table gives an empty result.

    Passages are found by hashes of ``bits`` bits, two for each run of words, and then compared by their text. If two different ones were taken for equal,
    all is done again with other hashes.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text"))
    for salt in range(8):
        spans = cut(_repeated_spans(docs, size, salt, bits), "repeated_spans")
        found = cut(_without(docs, spans, size), "without_repeats")
        digests = found.select(F.explode("checks").alias("c")).groupBy("c.path").agg(F.min("c.digest").alias("low"), F.max("c.digest").alias("high"))
        if digests.where("low != high").isEmpty():
            return found.drop("checks")
        bits = 64
    raise RuntimeError("different passages had equal hashes eight times in a row")
