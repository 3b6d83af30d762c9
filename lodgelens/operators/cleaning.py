"""Clean data with a list of column derivations, applied in one projection that keeps every row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, isnull, lit, struct


@dataclass(frozen=True)
class Derivation:
    """A derived column ``name``, computed by applying ``build`` to the raw ``sources`` columns.

    An ``optional`` derivation is skipped if any of its source columns is missing from the input.
    """

    name: str
    sources: tuple[str, ...]
    build: Callable[..., Column]
    optional: bool = False

    def column(self) -> Column:
        return self.build(*map(col, self.sources))


def in_place_derivations(
    transform: Callable[[Column], Column], columns: Iterable[str]
) -> list[Derivation]:
    """Build derivations that overwrite each of ``columns`` if it is present in the input."""
    return [Derivation(name, (name,), transform, optional=True) for name in columns]


def get_applicable_derivations(
    df: DataFrame, derivations: Iterable[Derivation]
) -> list[Derivation]:
    """Return the derivations whose sources are in ``df``. Raise if a required source is missing."""
    applicable = []
    for derivation in derivations:
        missing_columns = [
            name for name in derivation.sources if name not in df.columns
        ]
        if not missing_columns:
            applicable.append(derivation)
        elif not derivation.optional:
            raise ValueError(f"{derivation.name} needs the columns {missing_columns}")
    return applicable


def apply_derivations(df: DataFrame, derivations: Iterable[Derivation]) -> DataFrame:
    """Apply the derivations independently: each reads the raw columns, never another's output."""
    return df.withColumns(
        {
            derivation.name: derivation.column()
            for derivation in get_applicable_derivations(df, derivations)
        }
    )


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from recomputing expensive derived columns.

    The optimiser inlines a column's full expression into each filter it pushes down, but it cannot
    push such a filter through a generator. Filters on other columns are still pushed to the scan.
    """
    if not columns:
        return df
    other_columns = (name for name in df.columns if name not in columns)
    return df.select(*other_columns, inline(array(struct(*columns)))).select(df.columns)


def audit_nulls(
    df: DataFrame,
    derivations: Iterable[Derivation],
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count nulls before and after cleaning for each derivation's first source column.

    ``n_flagged`` counts the rows that match that column's condition in ``flags``, if it has one.
    """
    entries = [
        struct(
            lit(derivation.sources[0]).alias("column_name"),
            count_if(isnull(derivation.sources[0])).alias("n_null_before"),
            count_if(isnull(derivation.column())).alias("n_null_after"),
            count_if((flags or {}).get(derivation.sources[0], lit(False))).alias(
                "n_flagged"
            ),
        )
        for derivation in get_applicable_derivations(df, derivations)
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
