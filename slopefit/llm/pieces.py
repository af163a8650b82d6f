"""SentencePiece models: token counts, encodings varied by merge dropout, and lossless decoding.

Words are encoded apart, which is exact: a piece has the space marker only at its start, so no merge crosses
a single space between two words. What is remembered of a word is only its count or its encoding without dropout.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.llm.tables import forget_long, to_lists
from slopefit.shipping import ship_package

MARK = "▁"  # stands for a space inside pieces
LITERAL = "\udc81"  # stands for a MARK that is in the text itself; no valid text holds it
CHUNK_BYTES = 1 << 20
MEMO_WORDS = 250_000
LONG_WORD = 256  # symbols from which a word is merged by itself
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BOUNDARY = re.compile(f"(?<=[^ {MARK}]) (?=[^ {MARK}])")


def read_model(path: str) -> bytes:
    """The model file's bytes; tasks receive these, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def safe_parts(text: str) -> list[str]:
    """Parts of ``text`` between single spaces; each part is tokenised as it is within the text."""
    if "  " in text or MARK in text or text[:1] == " " or text[-1:] == " ":
        return _BOUNDARY.split(text)
    return text.split(" ")


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``most`` characters; null becomes empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text, as the library counts them without begin, end or added tokens.

    ``docs`` needs ``text``. Its rows and columns stay, with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens) added in place of columns of those names. Null counts as empty: 0 bytes,
    0 tokens. Only lengths leave the tasks. Texts are encoded in chunks of similar size, cut at spaces
    between words; a model whose pieces may cross a space gets its texts uncut.
    """
    ship_package(docs.sparkSession)
    model = read_model(model_path)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        crossing = any(MARK in library.id_to_piece(i).lstrip(MARK) for i in range(library.vocab_size()))
        parts = (lambda text: [text]) if crossing else safe_parts
        known: dict[str, int] = {}
        for batch in batches:
            counts: list[int] = []
            for texts in chunks(batch):
                split = [parts(t) for t in texts]
                new = list({w for words in split for w in words if w not in known})
                known.update(zip(new, map(len, library.encode(new, num_threads=1))))
                counts += [sum(map(known.__getitem__, words)) for words in split]
                forget_long(known, new)
                if len(known) > MEMO_WORDS:
                    known.clear()
            yield pa.array(counts, pa.int64())

    counted = docs.withColumn("n_tokens", F.arrow_udf(count, "long")("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.withColumns({"n_bytes": size, "over_limit": F.col("n_tokens") > limit})


def mixed(keys: np.ndarray) -> np.ndarray:
    """64-bit keys scrambled, so that neighbouring ones have nothing in common (the finish of SplitMix64)."""
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


class MergeEncoder:
    """Byte-pair merges of a SentencePiece model, each candidate skipped with the chance ``dropout``, settled by a word's key.

    Many words are merged side by side: each round takes the first candidate from every word's agenda. A long word,
    such as a text without spaces, has a heap for its agenda, so that its time doesn't grow with the square of its length.
    """

    def __init__(self, model: bytes, dropout: float, seed: int):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.vocab_size())
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in every if library.is_byte(i)}
        plain = [i for i in every if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        ids = {library.id_to_piece(i): i for i in plain}
        order = {i: n for n, i in enumerate(sorted(plain, key=lambda i: -library.get_score(i)))}
        # characters get the numbers from ``size`` on unless they are pieces themselves
        self.size = library.vocab_size()
        self.chars = {c: ids[c] for c in ids if len(c) == 1}
        halves = ((self._half(p[:k], ids), self._half(p[k:], ids), order[i], i) for p, i in ids.items() for k in range(1, len(p)))
        known = ((a << 32 | b, rank, i) for a, b, rank, i in halves if a is not None and b is not None)
        table = np.fromiter(known, np.dtype((np.int64, 3))).reshape(-1, 3)
        self.pairs, self.ranks, self.merged = table[np.argsort(table[:, 0])].T.copy()
        self.dropout, self.step = dropout, np.uint64((2 * seed + 1) * int(_STEP) & 0xFFFFFFFFFFFFFFFF)

    def draw(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys for the next draw, and how many candidates each word takes before it skips one."""
        keys = mixed(keys + self.step)
        if not self.dropout:
            return keys, np.full(len(keys), np.inf)
        even = ((keys >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)
        with np.errstate(divide="ignore"):
            return keys, np.floor(np.log(even) / np.log1p(-self.dropout))

    def _char(self, char: str) -> int:
        return self.chars.setdefault(char, self.size + len(self.chars))

    def _half(self, part: str, ids: dict[str, int]) -> int | None:
        """The symbol that a part of a piece is before the merge, or None if no merge makes it."""
        return self._char(part) if len(part) == 1 else ids.get(part)

    def _agenda(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair among the merges, or -1."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, at, -1)

    def _spelt(self, symbols: list[int], chars: dict[int, str]) -> bytes:
        """Ids of symbols of which some are characters outside the vocabulary; those are spelt in bytes."""
        ids = [[n] if n < self.size else [self.bytes[b] for b in chars[n].replace(LITERAL, MARK).encode()] for n in symbols]
        return np.array([i for group in ids for i in group], np.int32).tobytes()

    def _merged_alone(self, symbols: np.ndarray, key: np.ndarray, skip: float) -> list[int]:
        """Symbols of one word after its merges; the same as merging it beside others. ``skip`` is the first candidate to skip."""
        found = self._agenda(symbols[:-1], symbols[1:])
        at = np.flatnonzero(found >= 0)
        found = found[at]
        agenda = list(zip((self.ranks[found] << 32 | at).tolist(), symbols[at].tolist(), symbols[at + 1].tolist(), self.merged[found].tolist()))
        heapq.heapify(agenda)
        now, n = symbols.tolist(), len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        turn = -1
        while agenda:
            order, left, right, merged = heapq.heappop(agenda)
            at = order & 0xFFFFFFFF
            gone = after[at]
            if now[at] != left or gone == n or now[gone] != right:
                continue  # a merge nearby has changed this pair
            turn += 1
            if turn == skip:
                key, more = self.draw(key)
                skip = turn + 1 + float(more[0])
                continue
            now[at], now[gone], after[at] = merged, -1, after[gone]
            if after[at] < n:
                before[after[at]] = at
            for place in (before[at], at):
                if place >= 0 and after[place] < n:
                    left, right = now[place], now[after[place]]
                    hit = int(self.pairs.searchsorted(left << 32 | right))
                    if hit < len(self.pairs) and self.pairs[hit] == left << 32 | right:
                        heapq.heappush(agenda, (int(self.ranks[hit]) << 32 | place, left, right, int(self.merged[hit])))
        return [s for s in now if s >= 0]

    def words(self, words: list[str], keys: np.ndarray | int | None) -> list[bytes]:
        """Ids (32-bit, as bytes) of each word and the space before it. Candidates go best score first, then leftmost.

        ``keys`` has a number for each word, or one for all, that settles which candidates are skipped; with None none is.
        """
        if not words:
            return []
        marked = [MARK + w.replace(MARK, LITERAL).replace(" ", MARK) for w in words]
        text = "".join(marked)
        for char in set(text).difference(self.chars):
            self._char(char)
        symbols = np.fromiter(map(self.chars.__getitem__, text), np.int64, len(text))
        lengths = np.fromiter(map(len, marked), np.int64, len(words))
        spelt = {n: c for c, n in self.chars.items() if n >= self.size}
        if keys is None:
            keys, skip = np.zeros(len(words), np.uint64), np.full(len(words), np.inf)
        else:
            keys, skip = self.draw(np.full(len(words), keys, np.uint64))
        numbers, places = np.arange(len(words)), np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        none = np.iinfo(np.int64).max
        found = self._agenda(symbols[:-1], symbols[1:])
        first = np.where(np.append(found, -1) >= 0, self.ranks[np.append(found, 0)] << 32 | places, none)
        first[np.cumsum(lengths) - 1] = none
        done: list[bytes] = [b""] * len(words)
        long = lengths > LONG_WORD
        if long.any():
            ends = np.cumsum(lengths)
            for i in np.flatnonzero(long).tolist():
                done[i] = self._spelt(self._merged_alone(symbols[ends[i] - lengths[i] : ends[i]], keys[i : i + 1], float(skip[i])), spelt)
            stay = np.repeat(~long, lengths)
            symbols, places, first = symbols[stay], places[stay], first[stay]
            numbers, lengths, keys, skip = numbers[~long], lengths[~long], keys[~long], skip[~long]
        turn = -1
        while len(numbers):
            turn += 1  # every word left takes one candidate a turn
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(first, starts)
            over = best == none
            if over.any():
                raw = symbols.astype(np.int32).tobytes()
                strange = np.maximum.reduceat(symbols, starts)[over] >= self.size
                for number, start, length, odd in zip(numbers[over].tolist(), starts[over].tolist(), lengths[over].tolist(), strange.tolist()):
                    done[number] = self._spelt(symbols[start : start + length].tolist(), spelt) if odd else raw[4 * start : 4 * (start + length)]
                stay = np.repeat(~over, lengths)
                symbols, places, first = symbols[stay], places[stay], first[stay]
                numbers, lengths, best, keys, skip = numbers[~over], lengths[~over], best[~over], keys[~over], skip[~over]
                if not len(numbers):
                    break
                starts = np.cumsum(lengths) - lengths
            at = np.flatnonzero(first == np.repeat(best, lengths))  # one for each word: places differ
            merge = skip != turn
            if not merge.all():
                keys[~merge], more = self.draw(keys[~merge])
                skip[~merge] = turn + 1 + more
            first[at[~merge]] = none
            at, ends = at[merge], (starts + lengths)[merge]
            begins = starts[merge]
            symbols[at] = self.merged[self._agenda(symbols[at], symbols[at + 1])]
            first[at] = none
            after = at + 2 < ends
            for left, right in ((at[after], at[after] + 2), (at[at > begins] - 1, at[at > begins])):
                found = self._agenda(symbols[left], symbols[right])
                first[left] = np.where(found >= 0, self.ranks[found] << 32 | places[left], none)
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, places, first = symbols[stay], places[stay], first[stay]
            lengths = lengths - merge
        return done


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes, dropout: float, seed: int) -> tuple[MergeEncoder, dict[str, bytes]]:
    """An encoder and the words it has encoded without dropout, which a worker process keeps for its next tasks."""
    return MergeEncoder(model, dropout, seed), {}


def encode_pieces(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 5) -> DataFrame:
    """``docs`` with ``ids``: every whole text as SentencePiece ids, with merges dropped at the rate ``dropout``.

    ``docs`` needs ``doc_id`` and ``text``; its rows and other columns stay. Which candidates are skipped depends on
    ``seed``, the document's id and the word's place in the text, so reruns agree while every occurrence of a word is
    varied by itself. Without dropout the ids are the library's own, except that a U+2581 in a text is spelt in
    bytes, to tell it from a space. Null stays null; an empty text has no ids.
    """
    ship_package(docs.sparkSession)
    model = read_model(model_path)

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pa.default_memory_pool().release_unused()  # what earlier tasks left in this worker
        encoder, known = _encoder(model, dropout, seed)
        for texts, ids in batches:
            at = 0
            for chunk in chunks(texts, CHUNK_BYTES // 4):  # merging holds many numbers for each character
                split = [(_BOUNDARY.split(t) if MARK in t else safe_parts(t)) if t else [] for t in chunk]
                words = list(itertools.chain.from_iterable(split))
                counts = np.fromiter(map(len, split), np.int64, len(split))
                ends = np.cumsum(counts)
                places = np.arange(len(words)) - np.repeat(ends - counts, counts)
                of = ids.slice(at, len(chunk)).to_numpy(zero_copy_only=False).view(np.uint64)
                at += len(chunk)
                keys = mixed(np.repeat(of, counts) + places.astype(np.uint64) * _STEP)
                # a word has no more merges than characters: if the first skip comes later, it is encoded as without dropout
                varied = encoder.draw(keys)[1] < np.fromiter(map(len, words), np.int64, len(words))
                plain = list(itertools.compress(words, (~varied).tolist()))
                new = list({w for w in plain if w not in known})
                known.update(zip(new, encoder.words(new, None)))
                done = np.empty(len(words), object)
                done[~varied] = list(map(known.__getitem__, plain))
                done[varied] = encoder.words(list(itertools.compress(words, varied.tolist())), keys[varied])
                done = done.tolist()
                yield to_lists([np.frombuffer(b"".join(done[end - n : end]), np.int32) for n, end in zip(counts.tolist(), ends.tolist())], pa.int32())
                forget_long(known, new)
                if len(known) > MEMO_WORDS:
                    known.clear()

    ids = F.arrow_udf(encode, "array<int>")("text", F.xxhash64("doc_id"))
    return docs.withColumn("ids", F.when(F.col("text").isNotNull(), ids))


def decoded(ids: Column | str, model_path: str) -> Column:
    """The text that ``ids`` came from, byte for byte; null for null."""
    model = read_model(model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelt = [
            bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace(MARK, " ").encode()
            for i in range(library.vocab_size())
        ]
        for batch in batches:
            rows = [None if r.values is None else b"".join(map(spelt.__getitem__, r.values.to_numpy().tolist()))[1:] for r in batch]
            yield pa.array(rows, pa.binary()).cast(pa.string())

    return F.arrow_udf(decode, "string")(ids)
