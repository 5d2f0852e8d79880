"""Byte-level BPE encoding and decoding from a table of merge ranks.

A piece of text starts as single bytes, and the adjacent pair of lowest rank merges
first, the leftmost among equals. Each piece has a segment tree over its byte
positions that stores, for every span, the lowest pair rank with its position. The
root names the next merge; a merge then updates only the leaves of the joined pair
and its live neighbours, and their parents. Pieces of similar length are processed
together: one numpy step performs the next merge of each of them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.units import UnitCache

#: Split pattern of the rank file's vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = np.int64(2**62)
CELLS_AT_ONCE = 1 << 19


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Vocabulary:
    """The rank of every mergeable pair of token ids."""

    def __init__(self, path: str):
        import regex

        ranks = _ranks(path)
        self.split = regex.compile(PATTERN).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.encode = UnitCache(self._encode_units)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def _encode_units(self, units: list[str]) -> list[bytes]:
        whole, parts = {}, {}
        for u in units:  # a space and letters are one match of the pattern
            if u[:1] == " " and u[1:].isalpha():
                whole[u] = u.encode()
            else:
                parts[u] = [p.encode("utf-8", "surrogatepass") for p in self.split(u)]
        ids = self.merge(set(whole.values()).union(*parts.values()))
        return [ids[whole[u]] if u in whole else b"".join([ids[p] for p in parts[u]]) for u in units]

    def merge(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """The ids of every piece, as little-endian 32-bit integers."""
        by_width: dict[int, list[bytes]] = {}
        for p in pieces:
            by_width.setdefault(1 << (len(p) - 1).bit_length(), []).append(p)
        found = {}
        for width, same in by_width.items():
            step = max(1, CELLS_AT_ONCE // width)
            for i in range(0, len(same), step):
                found.update(zip(same[i:i + step], self._merge_together(same[i:i + step], width)))
        return found

    def _merge_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        n, end = len(pieces), width
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        size = np.array([len(p) for p in pieces])
        live = np.arange(width) < size[:, None]
        token = np.full((n, width + 1), -1, np.int64)
        token[:, :width][live] = self.single[data[live]]
        after = np.tile(np.arange(1, width + 2), (n, 1))  # position of the next live token
        before = np.tile(np.arange(-1, width), (n, 1))

        tree = np.full((n, 2 * width), NEVER)
        paired = np.nonzero(live[:, 1:])
        rank = self.pair_rank(token[paired], token[paired[0], paired[1] + 1])
        tree[paired[0], width + paired[1]] = np.where(rank == NEVER, NEVER, rank * width + paired[1])
        level = width
        while level > 1:
            tree[:, level // 2:level] = tree[:, level:2 * level].reshape(n, level // 2, 2).min(axis=2)
            level //= 2

        row = np.flatnonzero(tree[:, 1] < NEVER) if width > 1 else np.empty(0, int)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            following = after[row, gone]
            token[row, at], token[row, gone] = rank, -1  # a merged token's id is its rank
            after[row, at] = following
            inner = following < size[row]
            before[row[inner], following[inner]] = at[inner]
            self._update(tree, token, row, gone, np.full(len(row), end), width)
            self._update(tree, token, row, at, np.where(inner, following, end), width)
            left = before[row, at]
            has = left >= 0
            self._update(tree, token, row[has], left[has], at[has], width)
            row = row[tree[row, 1] < NEVER]
        kept = token >= 0
        data, ends = token[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _update(self, tree, token, row, at, right, width) -> None:
        """Sets the leaves of the pairs (at, right), then their parents up to the root."""
        a, b = token[row, at], token[row, right]
        rank = np.where((a >= 0) & (b >= 0), self.pair_rank(a, b), NEVER)
        node = width + at
        tree[row, node] = np.where(rank == NEVER, NEVER, rank * width + at)
        while node[0:1].any() and node[0] > 1:
            tree[row, node // 2] = np.minimum(tree[row, node], tree[row, node ^ 1])
            node = node // 2


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(path).items()}


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text``, per row.

    ``ranks`` is the path of a rank file that every worker can read. Strings that
    look like special tokens are ordinary text. A null or empty text has no ids.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = vocabulary(ranks)
        for b in batches:
            ids = [np.frombuffer(found, "<i4") for found in v.encode(b["text"])]
            yield pd.DataFrame({"doc_id": b["doc_id"], "ids": ids})
    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for."""
    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        token = token_bytes(ranks).__getitem__
        return ids.map(lambda row: b"".join(map(token, row.tolist())))
    return encoded.withColumn("decoded", decode("ids"))


def digest_round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encodes and decodes every ``text``, and keeps only digests of the two results.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids with a space
    between them) and ``decoded_sha256``. One Python worker does both steps, so the ids
    never leave it. Null and empty texts have no ids.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, token = vocabulary(ranks).encode, token_bytes(ranks).__getitem__
        for b in batches:
            rows = []
            for found in encode(b["text"]):
                ids = np.frombuffer(found, "<i4").tolist()
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(b"".join(map(token, ids))).hexdigest()))
            yield pd.DataFrame(rows, b.index, ["n_tokens", "ids_sha256", "decoded_sha256"]).assign(doc_id=b["doc_id"])
    return docs.select("doc_id", "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip(spark, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return digest_round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
