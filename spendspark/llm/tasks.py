"""Helpers shared by the corpus operators: stored intermediate tables and whole groups inside tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from spendspark.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then read files that every executor can reach, so a lost
    executor costs a re-read and not a recomputation, and the plan stays short.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut a task's sorted frames so that rows equal in ``keys`` are never split.

    Many small groups then share one vectorised call, which a grouped Pandas
    function would answer with one call each. Memory: one frame plus the
    largest group.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        same = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(same) - int(same[::-1].argmin()) if not same.all() else 0
        if cut:
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = [frame.iloc[cut:]]
        elif held and not (held[-1][keys].iloc[-1] == frame[keys].iloc[0]).all():
            yield pd.concat(held, ignore_index=True)
            held = [frame]
        else:
            held.append(frame)
    if held:
        yield pd.concat(held, ignore_index=True)


def read_bytes(path: str) -> bytes:
    """A tokenizer file's content, read once on the driver and sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
