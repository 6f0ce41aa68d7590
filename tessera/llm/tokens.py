"""Token counts of whole texts, as a sentencepiece BPE model gives them.

Most words of a text are vocabulary strings that encode alone as one token.
Which ones is settled before the texts are read, by encoding the vocabulary
itself.  Texts are then cut at their spaces; a word found in that list counts
as one token at once, and only the other words are given to the model.

Cutting at spaces gives the model's own counts because BPE merges
neighbouring symbols only: if no vocabulary string has a space mark after
another character, no merge joins the end of one word to the next.  A model
for which this does not hold, or that rewrites its input, gets whole texts.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

SPACE = "▁"  # how the model writes a space
MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
REMEMBERED_WORDS = 300_000  # words per Python worker whose counts are kept
_WORD = re.compile(" *[^ ]+| +$")


def single_token_words(model: bytes) -> dict[str, int] | None:
    """``{word: 1}`` for every word that encodes as one token, or None if words cannot be counted apart."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    spec = proto.ModelProto()
    spec.ParseFromString(model)
    pieces = [p.piece for p in spec.pieces if p.type == proto.ModelProto.SentencePiece.NORMAL]
    apart = (
        spec.trainer_spec.model_type == proto.TrainerSpec.BPE
        and spec.normalizer_spec.add_dummy_prefix
        and not spec.trainer_spec.treat_whitespace_as_suffix
        and not spec.normalizer_spec.remove_extra_whitespaces
        and not spec.normalizer_spec.precompiled_charsmap
        and not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        and not any(p.type == proto.ModelProto.SentencePiece.USER_DEFINED for p in spec.pieces)
    )
    if not apart:
        return None
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    words = [p[1:] for p in pieces if p.startswith(SPACE) and len(p) > 1 and p[1] != SPACE]
    return {w: 1 for w, ids in zip(words, encoder.encode(words, num_threads=1)) if len(ids) == 1}


def _count(text: str, encoder, known: dict[str, int]) -> int:
    """Tokens of one text; ``known`` has the counts of words and gathers new ones."""
    if not text:
        return 0
    text = text.replace(SPACE, " ")
    words = text.split(" ")
    end = 0
    if "" in words:  # runs of spaces belong to the word after them
        words = [w[1:] for w in _WORD.findall(" " + text)]
        if text.endswith(" "):
            # spaces at the end stand alone; a letter before them keeps them from counting as a prefix
            words.pop()
            end = len(encoder.encode("a" + text[len(text.rstrip(" ")):])) - len(encoder.encode("a"))
            if not text.strip(" "):
                return len(encoder.encode(text))
    counts = list(map(known.get, words))
    if None in counts:
        new = list({w for w, n in zip(words, counts) if n is None})
        found = dict(zip(new, map(len, encoder.encode(new, num_threads=1))))
        counts = [found[w] if n is None else n for w, n in zip(words, counts)]
        if len(known) < REMEMBERED_WORDS:
            known.update((w, n) for w, n in found.items() if len(w) < 40)
    return sum(counts) + end


def count_tokens(documents: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``documents(doc_id, text)``.

    A null text counts as empty: no bytes, no tokens.  Repeated rows are counted
    each.  ``n_bytes`` is the UTF-8 size; ``over_limit`` tells if there are more
    than ``limit`` tokens.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    spark = documents.sparkSession
    # The broadcast value lives as long as a Python worker, and so do the encoder and counts kept in it.
    shared = spark.sparkContext.broadcast({"model": model, "known": single_token_words(model)})

    def count(batches):
        state = shared.value
        if "encoder" not in state:
            import sentencepiece

            state["encoder"] = sentencepiece.SentencePieceProcessor(model_proto=state["model"])
        encoder, known = state["encoder"], state["known"]
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(2))
            if known is None:
                counts = [len(encoder.encode(t)) for t in texts]
            else:
                counts = [_count(t, encoder, known) for t in texts]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
