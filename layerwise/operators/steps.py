"""A user's own step between two jobs.

A step is a function from a DataFrame to a DataFrame. Its output is written and
checked before the next job reads it, so a step that breaks the table's contract
stops the run and leaves what follows untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise.sources import storage


class BrokenStep(ValueError):
    """A step's output breaks the contract of the table that it hands on."""


def identity(df: DataFrame) -> DataFrame:
    """The step that changes nothing."""
    return df


def broken_rules(df: DataFrame, schema: Sequence[tuple[str, str]], not_null: Sequence[str] = (), unique: Sequence[str] = (), may_be_empty: bool = False) -> list[str]:
    """Rules that a table breaks: columns (name, type) that are missing or of
    another type, NULLs, repeated keys, no rows."""
    types = dict(df.dtypes)
    rules = [f"missing:{c}" for c, _ in schema if c not in types] + [f"type:{c}" for c, t in schema if types.get(c, t) != t]
    if rules:
        return rules
    counts = df.agg(F.count("*").alias("rows"), *(F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in not_null)).first().asDict()
    if not counts.pop("rows") and not may_be_empty:
        rules.append("empty")
    rules += [rule for rule, n in counts.items() if n]
    if unique and not df.groupBy(*unique).count().where("count > 1").isEmpty():
        rules.append(f"repeated:{','.join(unique)}")
    return rules


def run_step(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], name: str, not_null: Sequence[str] = (), unique: Sequence[str] = (), may_be_empty: bool = False
) -> DataFrame:
    """Run a step over ``df`` and return its checked output.

    The output must have all columns of the input with their types; more columns
    may follow. It is written once to the session's work folder, and the checks
    and the next job read that table, so a step that gives other rows each time
    hands on just those that were checked."""
    made = step(df)
    if not isinstance(made, DataFrame):
        raise BrokenStep(f"{name}: the step returned {type(made).__name__}, not a table")
    path = f"{storage.new_run_dir(df.sparkSession, 'step')}/{name}"
    made.write.parquet(path)
    written = df.sparkSession.read.schema(made.schema).parquet(path)
    if rules := broken_rules(written, df.dtypes, not_null, unique, may_be_empty):
        raise BrokenStep(f"{name}: {', '.join(rules)}")
    return written
