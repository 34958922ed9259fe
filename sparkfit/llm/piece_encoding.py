"""SentencePiece encoding and decoding through a table of each prefix's last token."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A letter, and what is neither a letter nor a space or line end.
LETTER, OTHER = r"[^\W\d_¹²³]", f"(?![{SPACE}\n])[\\W\\d_¹²³]"
#: Words whose ids are remembered by a Python worker; beyond this it starts anew.
REMEMBERED = 600_000


class PieceTable(dict):
    """Ids and decoded bytes of a text's chunks (letters with the signs and spaces before them), worked out on first use.

    A merge-type (BPE) encoding of a text's prefix has one last token, and dropping that token leaves
    the encoding of the shorter prefix. So the table of last tokens fills from left to right: of the
    pieces that an automaton finds to end here, the right one is that which stands next to the last
    token before it in an encoding. Ids are then read backwards. Whether two tokens may stand together
    is found by merging both alone, once per pair.

    No piece has a space after another character or a sign after a letter, and no character without a
    piece of its own occurs in a longer piece; all this is checked on loading. Chunks and such
    characters are thus independent.
    """

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.rank = {pieces[i]: (-lib.get_score(i), i) for i in plain}
        self.ids = {pieces[i]: i for i in plain}
        self.bytes = {i: pieces[i].replace(SPACE, " ").encode() for i in plain} | {i: bytes([int(pieces[i][3:5], 16)]) for i in range(size) if lib.is_byte(i)}
        self.byte_ids = {self.bytes[i][0]: i for i in range(size) if lib.is_byte(i)}
        self.end = lib.eos_id()
        if any(SPACE in p.lstrip(SPACE) or re.search(f"{LETTER}{OTHER}", p) for p in self.ids) or len(self.byte_ids) != 256 or any(c not in self.ids for p in self.ids for c in p):
            raise ValueError("the model needs byte fallback, a piece for every character, and spaces and signs at the start of pieces only")
        if lib.normalize("Ａ  b ") != f"{SPACE}Ａ{SPACE}{SPACE}b{SPACE}":
            raise ValueError("the model must leave texts as they are and put a space in front")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.together: dict[tuple[str, str], bool] = {}
        self.cuts = re.compile(f"{SPACE}+(?:{OTHER})*{LETTER}*|{LETTER}+|(?:{OTHER})+{LETTER}*|\n")

    def merged(self, text: str) -> list[str]:
        """Joins the two neighbours that form the best piece, leftmost first, until none do."""
        parts = list(text)
        while len(parts) > 1:
            best = min(((*self.rank[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.rank), default=None)
            if best is None:
                break
            i = best[-1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def tokens(self, text: str) -> list[int]:
        """Ids of a run of characters that all have pieces."""
        last: list[str | None] = [""] + [None] * len(text)
        together = self.together
        for at, (length, piece) in self.automaton.iter(text):
            before = last[at + 1 - length]
            if before is not None and last[at + 1] is None:
                pair = before, piece
                if pair not in together:
                    together[pair] = self.merged(before + piece) == [x for x in pair if x]
                if together[pair]:
                    last[at + 1] = piece
        ids, at = [], len(text)
        while at:
            ids.append(self.ids[last[at]])
            at -= len(last[at])
        return ids[::-1]

    def __missing__(self, chunk: str) -> tuple[bytes, bytes]:
        if self.ids.keys() >= set(chunk):
            ids = self.tokens(chunk)
        else:
            ids = []
            for known, run in groupby(chunk, self.ids.__contains__):
                ids += self.tokens("".join(run)) if known else [self.byte_ids[b] for b in "".join(run).encode()]
        found = array("i", ids).tobytes(), b"".join([self.bytes[i] for i in ids])
        if len(chunk) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = found
        if len(self.together) > 4 * REMEMBERED:
            self.together.clear()
        return found

    def encode(self, text: str | None) -> tuple[np.ndarray, str]:
        """A text's ids with the end id, and the text that the ids decode to."""
        chunks = self.cuts.findall(SPACE + text.replace(" ", SPACE)) if text else []
        ids, raw = zip(*map(self.__getitem__, chunks)) if chunks else ((), ())
        return np.frombuffer(b"".join(ids) + np.int32(self.end).tobytes(), "<i4"), b"".join(raw)[1:].decode()


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ids`` (with the model's end id last) and ``decoded`` text of every row, exactly as the library gives them.

    Returns the id column, ``ids array<int>`` and ``decoded string``; other columns are ignored. A null
    or empty text has the end id alone and decodes to an empty text. Texts are encoded whole, whatever
    their length. Repeated rows get equal results. The model file is read once on the driver.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [table.encode(text) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(ids) for ids, _ in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([ids for ids, _ in found])))
                yield pa.RecordBatch.from_arrays([part.column("id"), ids, pa.array([text for _, text in found], pa.string())], ["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
