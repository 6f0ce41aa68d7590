import datetime as dt

import pytest

from tessera.operators.inference import answer_distinct
from tessera.plans import translation as T
from tests.helpers import assert_same_as_sql

ORACLES = [
    ("translation_fanout_job", T.TRANSLATION_FANOUT_SQL),
    ("text_translate_chars_job", T.TEXT_TRANSLATE_CHARS_SQL),
    ("translation_model_usage_job", T.TRANSLATION_MODEL_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_against_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same_as_sql(getattr(T, job)(spark, d), d, sql)


def reversible_factory():
    """Made-up translator for the test: tags text, untags on the way back."""

    def predict(rows):
        out = []
        for text, src, tgt in rows:
            if text is not None and "FAIL" in text:
                raise ValueError("cannot translate")
            back = f"<{tgt}>{src}> "
            out.append(text[len(back):] if text.startswith(back) else f"<{src}>{tgt}> {text}")
        return out

    return predict


REQ = "request_id long, text string, source_lang string, target_langs array<string>, requested_at timestamp_ntz"


def _requests(spark):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [
            (1, "Hello", "en", ["FR", "fr ", "DE", None, ""], t),
            (2, "Hello", " EN", ["DE"], t),
            (3, "Hello", None, ["JA"], t),
            (4, None, "en", ["FR"], t),
            (5, "Bye", "en", [], t),
            (6, "Bye", "en", None, t),
            (7, "FAIL here", "en", ["FR", "DE"], t),
        ],
        REQ,
    )


def test_translate_sends_each_input_once_and_isolates_failures(spark):
    req = _requests(spark)
    got = {(r.request_id, r.language_code): (r.translated_text, r.error is not None) for r in T.multilingual_translate(req, reversible_factory).collect()}
    assert got == {
        (1, "FR"): ("<en>FR> Hello", False), (1, "DE"): ("<en>DE> Hello", False), (2, "DE"): ("<en>DE> Hello", False),
        (3, "JA"): ("<None>JA> Hello", False), (7, "FR"): (None, True), (7, "DE"): (None, True),
    }
    inputs = T.translation_fanout(req).select("text", "source_lang", "language_code")
    assert answer_distinct(inputs, reversible_factory, store=False).count() == 5


def test_round_trip(spark):
    got = {(r.text, r.source_lang, r.language_code): r for r in T.translate_round_trip(_requests(spark), reversible_factory).collect()}
    assert got[("Hello", "en", "JA")].same_text is True
    assert got[("Hello", "en", "FR")].back_text == "Hello"
    assert got[("FAIL here", "en", "FR")].same_text is None
    assert len(got) == 5
