"""Union helpers that combine DataFrames in one pass, where joins would shuffle each input."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Return one row per key found in any of the tables, with its row count in each table."""
    tagged = union_all(
        df.select(*keys, lit(index).alias("_table"))
        for index, df in enumerate(tables.values())
    )
    return tagged.groupBy(*keys).agg(
        *(
            count_if(col("_table") == index).alias(name)
            for index, name in enumerate(tables)
        )
    )
