"""Batch report generation with a caller-supplied text model, on the executors.

`model_factory` is called once per task to build the model (load weights, open
a session); the model maps a list of input texts to a list of report texts.
Inputs stream through in Arrow batches of `batch_size` rows via `mapInPandas`,
so a large input table is spread over the cluster and never gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

Model = Callable[[Sequence[str]], Sequence[str]]


def generate_reports(inputs: DataFrame, model_factory: Callable[[], Model], text_col: str = "input",
                     out_col: str = "report", batch_size: int = 64) -> DataFrame:
    """Add `out_col` with the model's output for each row's `text_col`."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in inputs.schema.fields]
    schema = ", ".join(fields + [f"`{out_col}` string"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size].copy()
                texts = [t if isinstance(t, str) else "" for t in chunk[text_col]]
                outs = list(model(texts))
                if len(outs) != len(texts):
                    raise ValueError("model returned a different number of texts than it was given")
                chunk[out_col] = outs
                yield chunk

    return inputs.mapInPandas(run, schema)
