"""Byte-pair encoding and decoding of whole texts with a compiled word lexicon.

The whole words of the tokenizer's vocabulary, which are the frequent words it was trained to keep in one
piece, are compiled into a minimal acyclic transducer: states with equal futures are shared, and the number
of words skipped on the way to a word is its place in the table of id outputs. The arrays are shipped to
every executor as files and memory-mapped there, so all workers of a machine share one copy. Words that the
lexicon lacks are merged exactly, lowest merge rank first. Each worker remembers the ids of a bounded
number of recent text pieces.

Ids are packed as little-endian unsigned 32-bit integers in a binary column: Spark can hash, measure and
store them without unpacking. Null texts encode like empty ones (no ids); texts of any length are encoded whole.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import tempfile
import unicodedata
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REMEMBERED_PIECES = 150_000
#: Characters of the texts encoded together; a longer text is a group of its own.
GROUP_CHARS = 400_000
#: Bytes from which a word is merged by itself, in time that grows little faster than its length.
LONG_WORD = 48
NEVER = 1 << 31

#: From words to their ids, one after another, and the number of ids of each.
WordIds = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(1)
def _classes() -> tuple[str, str, str]:
    """Regular-expression classes of all letters, all numbers and all white space."""
    kinds = {"L": [], "N": []}
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in kinds:
            runs = kinds[kind]
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
    letters, numbers = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in kinds[k]) for k in "LN")
    return letters, numbers, r"\t-\r \x85\xa0  -     　"


@lru_cache(1)
def word_pattern() -> re.Pattern:
    """Splits a text into the words within which byte pairs are merged."""
    letter, number, space = _classes()
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files of this kind."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Token bytes, merge ranks and special tokens of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            if token not in self.special:
                self.tokens[i] = bytes(alphabet[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.bytes = np.array([ids[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])], np.int64)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        merges = np.array([(ids[a] << 32 | ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)], np.int64)
        self.pairs, self.ranks, self.merged = merges[np.argsort(merges[:, 0])].T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank (NEVER if there is none) and merged id of each pair of ids."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NEVER), self.merged[at]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each word has.

        In each step every word merges its leftmost adjacent pair of lowest rank, until no word has a pair left.
        """
        length = np.fromiter(map(len, words), np.int64, len(words))
        long = np.flatnonzero(length > LONG_WORD).tolist()
        short = [b"" if n > LONG_WORD else w for w, n in zip(words, length.tolist())] if long else words
        ids = self.bytes[np.frombuffer(b"".join(short), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.where(length > LONG_WORD, 0, length))
        done = [(np.full(len(x), i), x) for i in long for x in [self._merge_long(words[i])]]
        rank, into = self._ranks(ids, word)
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank * len(ids) + np.arange(len(ids)), first)
            at = best[best < NEVER * len(ids)] % len(ids)
            going = np.zeros(len(words), bool)
            going[word[at]] = True
            ids[at] = into[at]
            keep = going[word]
            done.append((word[~keep], ids[~keep]))
            keep[at + 1] = False
            touched = np.zeros(len(ids), bool)
            touched[at] = touched[at - 1] = True
            ids, word, rank, into, touched = ids[keep], word[keep], rank[keep], into[keep], touched[keep]
            # Only pairs that hold a merged id, or end before a removed one, have a new rank.
            new = np.flatnonzero(touched | np.append(touched[1:], False))
            after = np.minimum(new + 1, len(ids) - 1)
            fresh, merged = self.rank(ids[new], ids[after])
            rank[new], into[new] = np.where((word[new] == word[after]) & (after > new), fresh, NEVER), merged
        word, ids = (np.concatenate([d[k] for d in done]) if done else np.zeros(0, np.int64) for k in (0, 1))
        return ids[np.argsort(word, kind="stable")].astype("<u4"), np.bincount(word, minlength=len(words))

    def _ranks(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of the pair that starts at each id; a word's last id starts none."""
        rank, into = self.rank(ids, np.append(ids[1:], 0))
        return np.where(word == np.append(word[1:], -1), rank, NEVER), into

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same merges with a heap over a linked list, in n log n steps for a word of n bytes."""
        ids = self.bytes[np.frombuffer(word, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = self.by_pair
        heap = [(merges[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in merges]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = merges[pair][1], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (p := (ids[left], ids[after[left]])) in merges:
                    heapq.heappush(heap, (merges[p][0], left, p))
        return np.array([i for i in ids if i >= 0], np.int64)

    @cached_property
    def by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = zip((self.pairs >> 32).tolist(), (self.pairs & 0xFFFFFFFF).tolist())
        return dict(zip(pairs, zip(self.ranks.tolist(), self.merged.tolist())))


#: One row per transition: source state and byte, target state, words skipped, and whether a word ends there.
TRANSITION = np.dtype([("key", "<i8"), ("target", "<i4"), ("skipped", "<i4"), ("ends", "?")])


def compile_lexicon(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Transitions of the minimal acyclic transducer of ``words``, and the ids by place in sorted order."""
    order = sorted(words)
    states: dict[tuple, int] = {}
    sizes: list[int] = []

    def state(low: int, high: int, depth: int) -> int:
        ends, edges = len(order[low]) == depth, []
        at = low + ends
        while at < high:
            start, byte = at, order[at][depth]
            while at < high and order[at][depth] == byte:
                at += 1
            edges.append((byte, state(start, at, depth + 1)))
        key = (ends, tuple(edges))
        if key not in states:
            states[key] = len(sizes)
            sizes.append(high - low)
        return states[key]

    root = state(0, len(order), 0)
    finals = {number for (ends, _), number in states.items() if ends}
    rows = []
    for (ends, edges), number in states.items():
        skipped = int(ends)
        for byte, target in edges:
            # The root is numbered last; it is looked up as state 0, all others one higher.
            source = 0 if number == root else number + 1
            rows.append((source << 8 | byte, target + 1, skipped, target in finals))
            skipped += sizes[target]
    return np.array(sorted(rows), TRANSITION), np.array([words[w] for w in order], "<u4")


def look_up(transitions: np.ndarray, outputs: np.ndarray, words: list[bytes]) -> np.ndarray:
    """The id of each word, or -1 where the lexicon lacks it; all words walk the transducer together."""
    keys = np.ascontiguousarray(transitions["key"])
    length = np.fromiter(map(len, words), np.int64, len(words))
    found = np.full(len(words), -1, np.int64)
    alive = np.flatnonzero((length > 0) & (length <= 64))
    letters = np.array([words[i] for i in alive], "S64").view(np.uint8).reshape(len(alive), 64)
    state, place = np.zeros(len(alive), np.int64), np.zeros(len(alive), np.int64)
    for depth in range(64):
        if not len(alive):
            break
        key = state << 8 | letters[:, depth]
        edge = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        known = keys[edge] == key
        alive, letters, edge, place = alive[known], letters[known], edge[known], place[known]
        hit = transitions[edge]
        state, place = hit["target"].astype(np.int64), place + hit["skipped"]
        ended = length[alive] == depth + 1
        found[alive[ended & hit["ends"]]] = outputs[place[ended & hit["ends"]]]
        alive, letters, state, place = alive[~ended], letters[~ended], state[~ended], place[~ended]
    return found


class PieceEncoder:
    """Encodes texts piece by piece; ``encode_words`` gives the ids of words not met before, and their counts.

    A text is cut before each single space that a visible character follows. Words never span such a cut, so
    the pieces' ids, one after another, are the text's ids, and repeated pieces are encoded once.
    """

    def __init__(self, special: dict[str, int], encode_words: WordIds) -> None:
        self.encode_words = encode_words
        self.pieces: dict[str, bytes] = {}
        self.uncuttable = re.compile(f" (?:[{_classes()[2]}]|$)")
        self.special = {k: np.uint32(v).tobytes() for k, v in special.items()}
        self.is_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text. Some texts are taken together, so that their new pieces are encoded at once."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        parts = [self.is_special.split(t) if self.is_special and any(s in t for s in self.special) else [t] for t in texts]
        cut = {p: p.split(" ") for ps in parts for p in ps if p not in self.special and not self.uncuttable.search(p)}
        new = set().union(*(pieces[1:] for pieces in cut.values())) - self.pieces.keys()
        if len(self.pieces) + len(new) > REMEMBERED_PIECES:
            self.pieces.clear()
            new = set().union(*(pieces[1:] for pieces in cut.values()))
        new = [*new]
        self.pieces.update(zip(new, self._encode_each([" " + p for p in new])))
        whole = [p for ps in parts for p in ps if p not in self.special and p not in cut]
        other = [*dict.fromkeys([*whole, *(pieces[0] for pieces in cut.values())])]
        start = dict(zip(other, self._encode_each(other)))
        known = self.pieces.__getitem__

        def ids(part: str) -> bytes:
            if part in self.special:
                return self.special[part]
            if part not in cut:
                return start[part]
            first, *rest = cut[part]
            return start[first] + b"".join(map(known, rest))

        return [b"".join(map(ids, ps)) for ps in parts]

    def _encode_each(self, pieces: list[str]) -> list[bytes]:
        words = list(map(word_pattern().findall, pieces))
        ids, count = self.encode_words([*chain.from_iterable(words)])
        packed, ends = ids.tobytes(), np.append(0, np.cumsum(count) * 4)
        ends = ends[np.append(0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words))))].tolist()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]


class LexiconWords:
    """Ids of words: from the mapped transducer, or merged exactly where it lacks the word."""

    def __init__(self, vocabulary: Vocabulary, transitions: np.ndarray, outputs: np.ndarray) -> None:
        self.vocabulary, self.transitions, self.outputs = vocabulary, transitions, outputs

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        index: dict[str, int] = {}
        place = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
        raw = [w.encode("utf-8", "surrogatepass") for w in index]
        found = look_up(self.transitions, self.outputs, raw)
        unseen = np.flatnonzero(found < 0)
        merged, many = self.vocabulary.merge([raw[i] for i in unseen])
        count, start = np.ones(len(raw), np.int64), np.arange(len(raw))
        count[unseen], start[unseen] = many, len(raw) + np.cumsum(many) - many
        ids, count, start = np.append(found.astype("<u4"), merged), count[place], start[place]
        return ids[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())], count


def whole_words(vocabulary: Vocabulary) -> dict[bytes, int]:
    """Vocabulary entries that are one whole word of a text and that merging leads to."""
    found = {t: i for i, t in enumerate(vocabulary.tokens)
             if 0 < len(t) <= LONG_WORD and b"\0" not in t and t.decode("utf-8", "replace") not in vocabulary.special
             and word_pattern().fullmatch(t.decode("utf-8", "replace"))}
    ids, count = vocabulary.merge([*found])
    first = ids[np.cumsum(count) - count]
    return {t: i for (t, i), one, n in zip(found.items(), first.tolist(), count.tolist()) if n == 1 and one == i}


def ship(spark: SparkSession, name: str, write: Callable[[str], None]) -> str:
    """Write a small file on the driver, have Spark copy it to every executor, and return its name there."""
    folder = tempfile.mkdtemp(prefix="genedup-files-")
    path = os.path.join(folder, name)
    write(path)
    with open(path, "rb") as file:
        stamped = os.path.join(folder, f"{zlib.crc32(file.read()):08x}-{name}")
    os.rename(path, stamped)
    known = os.path.basename(stamped)  # names the content, which one application ships once
    if not any(f.endswith(f"/{known}") for f in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(stamped)
    return known


@lru_cache(4)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


@lru_cache(1)
def _encoder(vocabulary: str, transitions: str, outputs: str) -> PieceEncoder:
    arrays = (np.load(SparkFiles.get(x), mmap_mode="r") for x in (transitions, outputs))
    return PieceEncoder(_vocabulary(vocabulary).special, LexiconWords(_vocabulary(vocabulary), *arrays))


def copy_of(path: str) -> Callable[[str], None]:
    def write(to: str) -> None:
        with open(path, "rb") as source, open(to, "wb") as target:
            target.write(source.read())
    return write


def encoder(spark: SparkSession, tokenizer: str | None = None) -> Callable[[Column], Column]:
    """A column function from texts to packed ids, for one tokenizer file (default: :func:`default_tokenizer`)."""
    path = tokenizer or default_tokenizer()
    transitions, outputs = compile_lexicon(whole_words(Vocabulary(path)))
    names = (ship(spark, "vocabulary.json", copy_of(path)),
             ship(spark, "transitions.npy", lambda to: np.save(to, transitions)),
             ship(spark, "outputs.npy", lambda to: np.save(to, outputs)))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(*names).encode_all(t.as_py() for t in texts), pa.binary(), size=len(texts))

    # Declared so that a query which uses the ids several times still encodes each text once.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, tokenizer: str | None = None) -> Callable[[Column], Column]:
    """A column function from packed ids back to text; bytes that are not UTF-8 become U+FFFD."""
    name = ship(spark, "vocabulary.json", copy_of(tokenizer or default_tokenizer()))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = _vocabulary(name).tokens

        def text(packed: bytes | None) -> str:
            numbers = np.frombuffer(packed or b"", "<u4").tolist()
            return b"".join(map(tokens.__getitem__, numbers)).decode("utf-8", "replace")

        return pa.array((text(x.as_py()) for x in ids), pa.string(), size=len(ids))

    return decode


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its token count and the SHA-256 of its ids and of the text they decode to.

    Lets two runs, or two tokenizers, be compared without storing the ids of a whole corpus.
    """
    encode, decode = encoder(spark), decoder(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = docs.select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode("ids").cast("binary"), 256).alias("decoded_sha256"))
