import pytest

LONG = "Onnthe rest, of the thing. " * 4000

#: Documents made up for the tests: null and empty texts, white space only, odd characters, repeated rows.
ODD_DOCUMENTS = [
    (1, "The thing is on the table.\nAnd the rest of it?", "a"), (2, None, "a"), (3, "", None), (4, "   ", "b"),
    (5, " two  spaces   here  ", "b"), (6, "x" * 3000, "b"), (7, "café 日本語 \U0001f600 ▁mark ▁", "b"), (8, "tab\tand\r\nline end\n\n", "b"),
    (9, LONG, None), (10, "The thing is on the table.\nAnd the rest of it?", "a"), (10, "The thing is on the table.\nAnd the rest of it?", "a"),
    (11, "<s> </s> <unk> <|endoftext|> <|startoftext|>x", "a"), (12, "nul \x00 and \x1c sign, it's İ Á 1234", None), (None, "no id at all", "a"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(*row, "other") for row in ODD_DOCUMENTS]
    names = "doc_id long, text string, source string, n_tokens string"  # the last name clashes with results
    return spark.createDataFrame(rows, names).repartition(3)
