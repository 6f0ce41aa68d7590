"""Batch model calls over a DataFrame column set.

The model is supplied by the caller as a *factory*: a picklable callable that
returns ``predict(rows: list[tuple]) -> list[str | None]``.  The job owns
everything around it:

1. **Deduplication** - only distinct input tuples are sent, so a text that
   a tenth of all rows share is translated once.
2. **Batching** - ``mapInPandas`` streams Arrow batches to a Python worker;
   the model is created once per task and called per chunk of rows.
3. **Bounded retries** - a failing chunk is retried, then split into single
   rows so one bad input fails only its own row.
4. **Errors on their rows** - every input gets ``answer`` and ``error``
   (NULL when the call succeeded).
5. **Stored answers** - the answers are written to the shared folder before
   they are joined back, because Spark may re-run tasks and a model call is
   neither free nor deterministic.

Calls therefore happen at least once per distinct input; storing the
answers makes every later use read the same result.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Predict = Callable[[list[tuple]], list]
ModelFactory = Callable[[], Predict]


def _call_with_retries(predict: Predict, rows: list[tuple], attempts: int, backoff: float):
    last = None
    for i in range(attempts):
        try:
            out = list(predict(rows))
            if len(out) != len(rows):
                raise ValueError(f"model returned {len(out)} answers for {len(rows)} inputs")
            return out, None
        except Exception as exc:
            last = f"{type(exc).__name__}: {exc}"
            if backoff and i + 1 < attempts:
                time.sleep(backoff * (2**i))
    return None, last


def _answer_partitions(factory: ModelFactory, n_inputs: int, chunk: int, attempts: int, backoff: float):
    def run(batches: Iterator):
        import pandas as pd

        predict = factory()
        for pdf in batches:
            rows = list(pdf.iloc[:, :n_inputs].itertuples(index=False, name=None))
            rows = [tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in rows]
            answers, errors = [], []
            for start in range(0, len(rows), chunk):
                part = rows[start:start + chunk]
                out, err = _call_with_retries(predict, part, attempts, backoff)
                if out is not None:
                    answers += [None if a is None else str(a) for a in out]
                    errors += [None] * len(part)
                    continue
                for row in part:
                    one, e = _call_with_retries(predict, [row], attempts, backoff)
                    answers.append(None if one is None or one[0] is None else str(one[0]))
                    errors.append(e)
            out_pdf = pdf.iloc[:, :n_inputs].copy()
            out_pdf["answer"] = pd.Series(answers, index=pdf.index, dtype=object)
            out_pdf["error"] = pd.Series(errors, index=pdf.index, dtype=object)
            yield out_pdf

    return run


def answer_distinct(
    inputs: DataFrame,
    factory: ModelFactory,
    chunk: int = 32,
    attempts: int = 3,
    backoff: float = 0.0,
    store: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """One row per distinct input tuple of ``inputs`` with ``answer`` and ``error``.

    All columns of ``inputs`` are passed to the model, in order.  Model calls
    cost far more than their bytes suggest, so the distinct inputs are spread
    over ``partitions`` tasks (default: twice the cluster's parallelism)
    instead of letting adaptive coalescing pack them into a few.
    """
    from tessera.session import materialize

    cols = inputs.columns
    n = partitions or 2 * inputs.sparkSession.sparkContext.defaultParallelism
    distinct = inputs.distinct().repartition(n)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema.fields)
    answered = distinct.mapInPandas(
        _answer_partitions(factory, len(cols), chunk, attempts, backoff),
        f"{schema}, answer string, error string",
    )
    if store:
        return materialize(answered, inputs.sparkSession, "model_answers")
    return answered


def join_answers(rows: DataFrame, answers: DataFrame, on: list[str]) -> DataFrame:
    """Attach answers to every row by its input tuple (NULL equal to NULL)."""
    a = answers.select(*[F.col(c).alias(f"_in_{c}") for c in on], "answer", "error")
    cond: Column = F.lit(True)
    for c in on:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_in_{c}"))
    return rows.join(a, cond, "left").drop(*[f"_in_{c}" for c in on])


def _ship_by_value() -> None:
    """Pickle this module's functions by value, so Python workers run them
    without having the package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
