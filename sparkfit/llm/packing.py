"""Packing token sequences: a linear program over patterns of lengths, priced by a knapsack and then rounded."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.llm.links import stored

#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How often the linear program covers every length before its patterns are averaged, and how fast a covered length loses its price.
COVERS, DISCOUNT = 2, 0.3
#: Pieces of one length that are numbered in one task.
NUMBERED = 50_000


class Plan(NamedTuple):
    """Rows of (length, first rank, items of this length in a sequence, first sequence, first offset), by length and rank."""
    lengths: np.ndarray
    ranks: np.ndarray
    items: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    count: int


def _best_pattern(room: int, prices: np.ndarray) -> dict[int, int]:
    """How often to take which length so that they fit and are worth most: an unbounded knapsack by dynamic programming.

    ``prices`` are by length; lengths at minus infinity are not on offer.
    """
    best, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for size in range(1, room + 1):
        value = best[:size][::-1] + prices[1:size + 1]
        k = int(value.argmax())
        best[size], last[size] = (value[k], k + 1) if value[k] > best[size - 1] else (best[size - 1], 0)
    pattern: dict[int, int] = {}
    while room:
        if length := int(last[room]):
            pattern[length] = pattern.get(length, 0) + 1
        room -= length or 1
    return pattern


def fractional_patterns(pieces: np.ndarray, capacity: int) -> dict[tuple[tuple[int, int], ...], float]:
    """Patterns, and how often to use each, that together cover ``pieces`` (their number by length) with few sequences.

    This is the linear program of cutting stock, solved by multiplicative weights: each turn uses the pattern that is
    worth most, until it has covered one of its lengths, and lowers the price of a length by the share of its pieces that
    is covered. Lengths covered often enough drop out, so there are at most ``COVERS`` turns for each length.
    """
    lengths, covered, uses = np.arange(capacity + 1), np.zeros(capacity + 1), {}
    while (open_ := (pieces > 0) & (covered < COVERS - 1e-9)).any():
        pattern = _best_pattern(capacity, np.where(open_, lengths * np.exp(-DISCOUNT * covered), -np.inf))
        times = min(pieces[k] / n for k, n in pattern.items())
        for k, n in pattern.items():
            covered[k] += n * times / pieces[k]
        key = tuple(sorted(pattern.items(), reverse=True))
        uses[key] = uses.get(key, 0.0) + times / COVERS
    return uses


def _whole_patterns(pieces: np.ndarray, capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Patterns with whole numbers of uses that hold every piece once.

    The fractional solution is rounded down, but for patterns less full than its average. What stays open is
    packed longest first, with the room beside it filled by the same knapsack.
    """
    uses, left, lengths = fractional_patterns(pieces, capacity), pieces.copy(), np.arange(capacity + 1)
    filled = {pattern: sum(k * n for k, n in pattern) for pattern in uses}
    average = sum(filled[p] * x for p, x in uses.items()) / max(sum(uses.values()), 1e-9)
    for pattern in sorted((p for p in uses if filled[p] >= average - 1e-6), key=lambda p: (-filled[p], -uses[p], p)):
        if times := min(int(uses[pattern] + 1e-9), *(int(left[k]) // n for k, n in pattern)):
            for k, n in pattern:
                left[k] -= n * times
            yield dict(pattern), times
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        chosen, spare, room = {longest: 1}, left.copy(), capacity - longest
        spare[longest] -= 1
        while room and (fit := _best_pattern(room, np.where(spare > 0, lengths * (1 + 0.3 * lengths / capacity), -np.inf))):
            for k, n in fit.items():
                n = min(n, int(spare[k]))
                chosen[k], spare[k], room = chosen.get(k, 0) + n, spare[k] - n, room - n * k
        times = min(int(left[k]) // n for k, n in chosen.items())
        for k, n in chosen.items():
            left[k] -= n * times
        yield chosen, times


def plan_sequences(histogram: dict[int, int], capacity: int = 1024) -> Plan:
    """Places all pieces of a ``histogram`` (their number by length, none longer than ``capacity``) in few sequences.

    Work depends on the number of distinct lengths, not on that of pieces.
    """
    pieces = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        pieces[length] = n
    used, rows, count = np.zeros_like(pieces), [], 0
    for pattern, times in _whole_patterns(pieces, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            rows.append((length, int(used[length]), n, count, offset))
            offset += n * length
            used[length] += n * times
        count += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return Plan(*columns, count)


#: The vocabulary's one special token, whose id follows those of the ranks. A text that spells it out gets that id.
END_OF_TEXT = "<|endoftext|>"


def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(docs: DataFrame, ranks_path: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` of every document's tokens, long documents cut from the end."""
    encoding = _encoding(ranks_path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity)
                    rows.append((key, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"]).astype({"id": "Int64"})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(cut, "id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int = 2, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs all documents into as few sequences of at most ``capacity`` tokens as it can.

    Returns one row per piece: the id, ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place
    there; pieces follow without gaps). Only documents longer than a sequence are cut, and only their first
    piece may be shorter than one.

    Only the histogram of lengths, of at most ``capacity`` entries, reaches the driver. Its plan says which
    ranks of a length go to which sequences, so a piece finds its place from its length and rank alone.
    Null and empty texts are the end id alone. Repeated rows and null ids are packed like any other.
    """
    pieces = stored(token_pieces(docs, ranks_path, end_id, capacity, id_col, text_col), "token-pieces")
    shares = F.lit(max(1, pieces.count() // NUMBERED))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece"), shares).cast("int"))
    counts = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)
    before = counts.select("length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "share").orderBy("id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("rank", number - 1).join(before, ["length", "share"]).withColumn("rank", F.col("rank") + F.col("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank = length.to_numpy(), rank.to_numpy()
        spread = int(plan.ranks.max()) + int(rank.max(initial=0)) + 1
        row = np.searchsorted(plan.lengths * spread + plan.ranks, size * spread + rank, side="right") - 1
        turn, at = np.divmod(rank - plan.ranks[row], plan.items[row])
        return pd.DataFrame({"sequence_id": plan.sequences[row] + turn, "offset": plan.offsets[row] + at * size})

    return ranked.withColumn("_at", place("length", "rank")).select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "_at.*")
