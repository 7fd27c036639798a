"""Column expression helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text_col: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once per row and pass the result to ``func``.

    Catalyst otherwise re-evaluates an expression at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(expr), lambda value: func(value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan by doubling, in O(n log n). ``combine`` must be associative."""

    def apply_scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return bind(
        values,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1))),
            initial,
            apply_scan_step,
        ),
    )


def with_struct_fields(
    rows: DataFrame, struct_col: Column, packed_in: str | None = None
) -> DataFrame:
    """Evaluate a struct once per row and append its fields as columns, replacing any with the same name.

    If ``packed_in`` is set, append to the fields of that struct column instead and drop the other input columns.
    """
    nested_df = rows.select(
        (F.col(packed_in) if packed_in else F.struct("*")).alias("row"),
        struct_col.alias("fields"),
    )
    new_names = {name.lower() for name in nested_df.schema["fields"].dataType.names}
    passthrough_cols = [
        nested_df["row"][name].alias(name)
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in new_names
    ]
    return nested_df.select(*passthrough_cols, "fields.*")


def assign_fold(id_col: Column | str, n_folds: int) -> Column:
    """Assign each row a deterministic fold: the CRC-32 of its ID cast to string, modulo ``n_folds``."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(id_col.cast("string").cast("binary")) % n_folds
