"""Packing token documents into training sequences of one length with little padding.

Documents are tokenized and cut at the sequence length; what is left of each
is a shorter piece.  :mod:`tessera.llm.cutting_stock` turns the histogram of
piece lengths into a list of sequence make-ups.  The pieces are then ranked
by length, and each takes the place that its rank has in that list.  Only the
histogram reaches the driver; pieces are ranked by a distributed sort.
"""

from __future__ import annotations

import os
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import cutting_stock
from tessera.operators.numbering import number_rows
from tessera.session import materialize, read_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
REMEMBERED_WORDS = 400_000  # words per Python worker whose ids are kept

# A word of plain letters with marks after it: its letters are one unit for the tokenizer.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([^\w\s'\x80-\U0010ffff]*)").fullmatch
# A comma or full stop right after a letter and before a space is a unit too.
_LONE_MARK = re.compile(r"(?<=[^\W\d_])([.,])(?=[ \n]|\Z)")


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes, remembering words.

    The tokenizer drops white space and never joins across it, so the ids of a
    text are those of its words.  Plain words go straight to its BPE model.
    Both shortcuts are tried on sample words first; a tokenizer that disagrees
    gets whole texts instead.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.marks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.bytes_as_letters = {b: 256 + k for k, b in enumerate(others)}  # how byte-level BPE writes bytes
        vocabulary = sorted(self.tokenizer.get_vocab())[:: max(1, self.tokenizer.get_vocab_size() // 500)]
        sample = [w.removesuffix("</w>") for w in vocabulary] + ["Élan,", "naïveté...", "The", "thing!?", "it's", "x1"]
        sample = [w for w in sample if w and not any(c.isspace() for c in w)]
        self.by_word = all(self._word(w) == self._whole(w) for w in sample) and (
            b"".join(map(self._whole, sample)) == self._whole(" ".join(sample)) == self._whole("\n ".join(sample))
        )

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        plain = _PLAIN(word)
        if plain is None:
            return self._whole(word)
        letters, marks = plain.groups()
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.bytes_as_letters)
        ids = [t.id for t in self.merge(letters)]
        if marks not in self.marks:
            if len(self.marks) > REMEMBERED_WORDS:
                self.marks.clear()
            self.marks[marks] = self._whole(marks)
        return struct.pack(f"<{len(ids)}I", *ids) + self.marks[marks]

    def __call__(self, text: str) -> bytes:
        if not self.by_word:
            return self._whole(text)
        if "<|" not in text and _is_latin(text):
            # Fewer different words: in Latin-1 text, case and lone marks can be settled beforehand.
            text = _LONE_MARK.sub(r" \1", text.lower())
        words = text.replace("\n", " ").split(" ")
        ids = list(map(self.words.get, words))
        if None in ids:
            for k, known in enumerate(ids):
                if known is None:
                    word = words[k]
                    ids[k] = self.words.get(word) or self._word(word)
                    if len(self.words) < REMEMBERED_WORDS and len(word) < 40:
                        self.words[word] = ids[k]
        return b"".join(ids)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids with the end mark, cut every ``capacity`` ids.

    Gives ``(doc_id, start, length, ids_crc32, doc_tokens)``; the checksum is
    over the piece's ids as little-endian unsigned 32-bit numbers.  A null text
    is an empty document: its end mark alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    # The broadcast value lives as long as a Python worker, and so do the word ids kept in it.
    shared = documents.sparkSession.sparkContext.broadcast({"definition": definition})
    end = struct.pack("<I", END_OF_DOCUMENT)
    numbers = ("start", "length", "ids_crc32", "doc_tokens")

    def cut(batches):
        state = shared.value
        if "ids" not in state:
            state["ids"] = WordIds(state["definition"])
        word_ids = state["ids"]
        for batch in batches:
            rows, out = [], []
            for k, text in enumerate(batch.column(1)):
                ids = memoryview(word_ids(text.as_py() or "") + end)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append(k)
                    out.append((start, len(piece) // 4, zlib.crc32(piece), total))
            columns = [pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 4
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), *columns], ["doc_id", *numbers])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in numbers))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` ids.

    Sequences are numbered from 0 and filled from offset 0 without gaps; every
    piece gets one place, repeated rows one each.  ``pieces`` needs the columns
    ``doc_id``, ``start`` and ``length`` and should be stored, as it is read twice.
    """
    lengths = pieces.groupBy("length").count()  # at most one row for each length up to the capacity
    counts = {r["length"]: r["count"] for r in lengths.collect()}
    histogram: dict[int, int] = {}
    for length, n in counts.items():
        size = int(cutting_stock.size_class(length, capacity))
        histogram[size] = histogram.get(size, 0) + n

    # Ranked from the longest piece down, each size class is one run of ranks.  A pattern that holds a
    # class k times takes k * (number of its sequences) ranks of that run.
    next_rank, rank = {}, 0
    for size in sorted(histogram, reverse=True):
        next_rank[size] = rank
        rank += histogram[size]
    runs, sequences = [], 0
    for sizes, times in cutting_stock.plan(histogram, capacity):
        for size in dict.fromkeys(sizes):
            each = sizes.count(size)
            runs.append((next_rank[size], sequences, each, sizes.index(size)))
            next_rank[size] += each * times
        sequences += times
    first, sequence, each, place = np.array(sorted(runs), np.int64).reshape(-1, 4).T.copy()

    def seat(batches):
        for batch in batches:
            ranks = batch.column(batch.schema.get_field_index("_rank")).to_numpy() - 1
            run = np.searchsorted(first, ranks, "right") - 1
            turn = ranks - first[run]
            added = [pa.array(sequence[run] + turn // each[run]), pa.array(place[run] + turn % each[run])]
            yield pa.record_batch([*batch.columns, *added], [*batch.schema.names, "sequence_id", "_place"])

    ranked = number_rows(pieces, [F.col("length").desc(), F.col("doc_id"), F.col("start")], "_rank")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema)
    seated = ranked.mapInArrow(seat, f"{fields}, sequence_id long, _place long")
    before = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return seated.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_rank", "_place")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every token of ``documents(doc_id, text)`` placed once in a sequence; see the functions above for the columns."""
    pieces = token_pieces(documents, tokenizer_path, capacity)
    return pack_pieces(materialize(pieces, documents.sparkSession, "token-pieces"), capacity)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
