"""Convert vectors between arrays for processing and one double column per dimension (``z_pos_000``) for storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

FAMILIES = ("z_pos", "z_vel", "z_concat")


def family_columns(table: DataFrame, *families: str) -> list[str]:
    """Return the column names of the given families, ordered by family and then by dimension."""
    sorted_columns = sorted(table.columns, key=lambda name: (len(name), name))
    return [
        name
        for family in families
        for name in sorted_columns
        if name.startswith(f"{family}_")
    ]


def metadata_columns(table: DataFrame) -> list[str]:
    """Return the names of the table's non-vector columns."""
    vector_columns = set(family_columns(table, *FAMILIES))
    return [name for name in table.columns if name not in vector_columns]


def as_array(table: DataFrame, *families: str, element: str = "double") -> Column:
    """Combine the columns of the given families into one array column."""
    columns_sql = ", ".join(f"`{name}`" for name in family_columns(table, *families))
    return expr(f"CAST(array({columns_sql}) AS array<{element}>)")


def to_wide(df: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Expand each array column in ``sizes`` into that many double columns, placed after all other columns."""
    other_columns = [f"`{name}`" for name in df.columns if name not in sizes]
    dim_exprs = [
        f"double({family}[{dim}]) AS {family}_{dim:03d}"
        for family, size in sizes.items()
        for dim in range(size)
    ]
    return df.selectExpr(*other_columns, *dim_exprs)
