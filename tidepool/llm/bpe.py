"""Encode text with a byte-level BPE vocabulary, and decode it again.

Text is cut into words by the vocabulary's split pattern.  A word starts as one part
for each byte, in a contiguous row beside the ranks of adjacent pairs.  The lowest rank
is found by scanning the row, its boundary is deleted, and the ranks on either side are
looked up anew, until no pair can merge.  All new short words of a batch go through
these steps together, one row each.  The few long words use a heap instead of scans,
which gives the same parts.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.text import columns_of

VOCABULARY = "byte_bpe_50k.json"
SPACE = "\\t-\\r \\x85\\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_WORD = 40
REMEMBERED_WORDS = 300_000
BATCH = 1 << 20
NO_MERGE = np.int32(1 << 30)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, with its byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


#: The split pattern for any text, and a faster one that finds the same words in plain text.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Signs that the two patterns may treat differently: all but Latin letters, ASCII and some punctuation.
NOT_PLAIN = re.compile(r"[^\t-\r -~\xc0-\u024f\u2010-\u2026]")


class Bpe:
    """A byte-level BPE vocabulary: ``encode`` texts to ids, ``decode`` ids to text."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.first_ids = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda item: item[1])], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): rank for rank, (a, b) in reversed([*enumerate(pairs)])}
        self.merged_ids = np.array([*(ids[a + b] for a, b in pairs), -1], np.int64)
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([*self.merges.values()], np.int32)[order], NO_MERGE)
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str], specials: bool = True) -> Iterator[list[int]]:
        """The ids of each text.

        Special tokens that a text spells out become their own ids, or ordinary text
        without ``specials``.
        """
        batch, size = [], 0
        for text in texts:
            batch.append(self._split(text, specials))
            size += len(text)
            if size >= BATCH:
                yield from self._encode_words(batch)
                batch, size = [], 0
        yield from self._encode_words(batch)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included; broken UTF-8 gives U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")

    def _split(self, text: str, specials: bool) -> list[str]:
        pattern = WORDS if NOT_PLAIN.search(text) else PLAIN_WORDS
        words, start = [], 0
        for special in self.specials.finditer(text) if specials else ():
            words += [*pattern.findall(text[start : special.start()]), special.group()]
            start = special.end()
        return words + pattern.findall(text[start:])

    def _encode_words(self, batch: list[list[str]]) -> Iterator[list[int]]:
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = {word for words in batch for word in words if word not in known}
        known.update((s, (i,)) for s, i in self.special.items())
        new = [(word, word.encode()) for word in new if word not in self.special]
        short = [item for item in new if len(item[1]) <= LONG_WORD]
        known.update(zip((word for word, _ in short), self._merge_rows([data for _, data in short])))
        known.update((word, tuple(self._merge_long(data))) for word, data in new if len(data) > LONG_WORD)
        for words in batch:
            yield [*chain.from_iterable(map(known.__getitem__, words))]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of parts; part -1 lies beyond the end of a word."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where((self.pair_keys[at] == keys) & (right >= 0), self.pair_ranks[at], NO_MERGE)

    def _merge_rows(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of short words."""
        out: list[tuple[int, ...]] = [()] * len(words)
        by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
        for start in range(0, len(words), 4096):
            rows = np.array(by_length[start : start + 4096])
            width = len(words[rows[-1]]) + 1
            data = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(-1, width)
            sizes = np.array([len(words[i]) for i in rows])
            parts = np.where(np.arange(width) < sizes[:, None], self.first_ids[data], -1)
            ranks = self._ranks(parts[:, :-1], parts[:, 1:])
            while len(rows):
                at = ranks.argmin(1)
                lowest = ranks[np.arange(len(rows)), at]
                if (ended := lowest == NO_MERGE).any():
                    for row, ids, size in zip(rows[ended], parts[ended].tolist(), sizes[ended]):
                        out[row] = tuple(ids[:size])
                    going = ~ended
                    rows, parts, ranks, sizes, at, lowest = (x[going] for x in (rows, parts, ranks, sizes, at, lowest))
                each, columns = np.arange(len(rows)), np.arange(parts.shape[1] - 1)
                parts[each, at] = self.merged_ids[lowest]
                parts = np.take_along_axis(parts, columns + (columns > at[:, None]), 1)
                ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
                sizes = sizes - 1
                for side in (at - 1, at):
                    inside = (side >= 0) & (side < ranks.shape[1])
                    row, column = each[inside], side[inside]
                    ranks[row, column] = self._ranks(parts[row, column], parts[row, column + 1])
        return out

    def _merge_long(self, word: bytes) -> list[int]:
        """The ids of a long word: candidate merges in a heap, parts in a linked list."""
        parts = self.first_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right >= 0 and (rank := self.merges.get((parts[left], parts[right]))) is not None:
                heapq.heappush(heap, (rank, left, parts[left], parts[right]))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            rank, left, a, b = heapq.heappop(heap)
            right = after[left]
            if parts[left] != a or right < 0 or parts[right] != b:
                continue
            parts[left], parts[right] = int(self.merged_ids[rank]), -1
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            if before[left] >= 0:
                offer(before[left])
            offer(left)
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=2)
def bpe_of(vocabulary_json: str) -> Bpe:
    """The parsed vocabulary, kept by each Python worker."""
    return Bpe(vocabulary_json)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_vocabulary() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode_documents(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """``docs`` (doc_id, text, ...) as doc_id, ``ids`` and ``exact``, whether they decode to the text.

    A null text counts as empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(vocabulary.value)
        for doc_ids, texts in columns_of(batches, "doc_id", "text"):
            texts = [text or "" for text in texts]
            values, exact = [], []
            for text, ids in zip(texts, bpe.encode(texts)):
                values.append(np.array(ids, np.int32))
                exact.append(bpe.decode(ids) == text)
            offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), ids, pa.array(exact, pa.bool_())], ["doc_id", "ids", "exact"]
            )

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>, exact boolean")


def round_trip(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text, ...) and decode the ids again, keeping digests only.

    Returns one row per input row: doc_id, n_tokens, ids_sha256 (of the decimal ids
    joined by commas) and decoded_sha256.  A null text counts as empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(vocabulary.value)
        decimal = {i: str(i) for i in bpe.bytes_of}
        for doc_ids, texts in columns_of(batches, "doc_id", "text"):
            sizes, id_digests, text_digests = [], [], []
            for ids in bpe.encode([text or "" for text in texts]):
                sizes.append(len(ids))
                id_digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digests, schema)


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_vocabulary())
