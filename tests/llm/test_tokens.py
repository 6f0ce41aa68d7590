import os

import sentencepiece

from tessera.llm import tokens as T
from tests.llm.conftest import ODD_DOCUMENTS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], T.MODEL)


def _key(row):
    return tuple((x is None, x) for x in row)


def test_counts_equal_the_library(spark, odd_documents, sf0001):
    model = sentencepiece.SentencePieceProcessor(model_file=PATH)
    stored = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    odd = [row[:2] for row in ODD_DOCUMENTS]
    for frame, rows in ((odd_documents, odd), (spark.read.parquet(f"{sf0001}/documents.parquet"), stored)):
        want = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows]
        want = [(*row, row[2] > 600) for row in want]
        assert sorted(map(tuple, T.count_tokens(frame, PATH, 600).collect()), key=_key) == sorted(want, key=_key)
    assert T.count_tokens(odd_documents.limit(0), PATH).count() == 0


def test_listed_words_are_single_tokens():
    with open(PATH, "rb") as f:
        words = T.single_token_words(f.read())
    model = sentencepiece.SentencePieceProcessor(model_file=PATH)
    assert len(words) > 10_000 and all(len(model.encode(w)) == 1 for w in list(words)[::50])
