"""Pack tokenized documents into training sequences by harmonic classes.

A piece of length C/k belongs to class k of a sequence of capacity C, and k pieces
of that class fill a sequence exactly. Documents are cut so that only whole powers
of two arise: full sequences first, then one piece for each set bit of the rest.
Each worker numbers its own pieces of every class; adding the counts of the workers
before it gives each piece its sequence and offset, without moving any tokens. The
pieces left over at the end of a class form sequences whose lengths are powers of
two themselves, so nothing is ever padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuecraft.llm.tables import stored
from valuecraft.llm.units import UnitCache

END_OF_DOCUMENT = 1
TOKENS_AT_ONCE = 1 << 20
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "worker", "nth", "ids"]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> UnitCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    opens = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that start with a space
    opens[[i for token, i in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def run(texts: list[str]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def encode(units: list[str]) -> list[bytes]:
        """Words with one space in front are encoded many at once and cut at the spaces."""
        result = [b""] * len(units)
        words = [i for i, u in enumerate(units) if u.rfind(" ") == 0 and not (u + " ")[1].isspace() and not u[-1].isspace()]
        for k in range(0, len(words), 5000):
            some = words[k:k + 5000]
            ids = run(["".join([units[i] for i in some])])[0]
            starts = np.append(np.flatnonzero(opens[ids]), len(ids)).tolist()
            data = ids.tobytes()
            for i, a, b in zip(some, starts[:-1], starts[1:], strict=True):
                result[i] = data[4 * a:4 * b]
        others = sorted(set(range(len(units))).difference(words))
        for i, ids in zip(others, run([units[i] for i in others])):
            result[i] = ids.tobytes()
        return result
    return UnitCache(encode)


def piece_lengths(n: int, capacity: int) -> list[int]:
    """Cuts n tokens into full sequences, then powers of two from large to small."""
    full, rest = divmod(n, capacity)
    return [capacity] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _cut(path: str, capacity: int, keep_ids: bool):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _tokenizer(path)
        worker, placed = TaskContext.get().partitionId(), dict.fromkeys([1 << b for b in range(capacity.bit_length())], 0)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        rows, waiting = [], 0
        for docs in batches:
            for doc_id, ids in zip(docs["doc_id"], encode(docs["text"])):
                ids += end
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, capacity):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(part), total, worker, placed[length],
                                 np.frombuffer(part, "<i4") if keep_ids else None))
                    placed[length] += 1
                    start += length
                    waiting += length
                    if waiting >= TOKENS_AT_ONCE:  # so that few tokens wait in memory, however long the documents
                        yield pd.DataFrame(rows, columns=COLUMNS)
                        rows, waiting = [], 0
        yield pd.DataFrame(rows, columns=COLUMNS)
    return cut


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = True) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the little-endian 32-bit ids), ``doc_tokens``, ``sequence_id``,
    ``offset`` and, unless ``keep_ids`` is off, ``ids``. ``tokenizer`` is the path of a
    byte-level BPE file, readable on every worker; ``capacity`` is a power of two.
    Every document ends with id 1, so a null or empty text is one piece of one id.
    Only ``doc_id`` and ``text`` are read, and repeated rows are packed each time.
    """
    if capacity & (capacity - 1) or capacity < 1:
        raise ValueError("capacity must be a power of two")
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "worker int, nth long, ids array<int>")
    pieces = docs.select("doc_id", "text").mapInPandas(_cut(tokenizer, capacity, keep_ids), schema)
    pieces = stored(pieces if keep_ids else pieces.drop("ids"), "pieces")
    counts = pieces.groupBy("length", "worker").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    workers = stored(counts.select("length", "worker", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                                   F.sum("n").over(Window.partitionBy("length")).alias("all")), "piece-counts")

    # k pieces fill a sequence. The m pieces left at a class's end are split like a document's
    # rest: the highest bit in which m and a piece's place differ names its run of 2^bit pieces.
    at = (pieces.join(workers, ["length", "worker"])
          .withColumns({"nth": F.col("nth") + F.col("before"), "k": F.expr(f"{capacity} div length")})
          .withColumns({"m": F.expr("all % k"), "full": F.expr("all - all % k")})
          .withColumn("bit", F.expr("char_length(bin((nth - full) ^ m)) - 1")))
    number = F.expr("if(nth < full, nth div k, full div k + bit)")
    place = F.expr("if(nth < full, nth % k, nth - full - shiftleft(shiftright(m, bit + 1), bit + 1))")
    size_class = F.expr("char_length(bin(length)) - 1")
    return at.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (number * capacity.bit_length() + size_class).alias("sequence_id"),
        (place * F.col("length")).alias("offset"), *(["ids"] if keep_ids else []))


def _tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Where every piece of all documents lies in sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), _tokenizer_path(), keep_ids=False)


def pack_texts(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` packed with the tokenizer in the folder ``TOKENIZER_DIR``, with the token ids."""
    return pack_documents(docs, _tokenizer_path())
