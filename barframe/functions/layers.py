"""Multi-step column calculations, grouped into layers to share passes over the data.

Spark makes one pass for each step that contains window functions, so chaining ten indicators of
two or three steps each would take about two dozen passes. With layers, the first steps of all
calculations run in one pass, the second steps in the next, and so on.
"""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame

# Each layer maps new column names to expressions, which may reference earlier layers. A leading
# underscore marks a temporary column, shared by all calculations that use the same name.
Layers = list[dict[str, Column]]


def merge_layers(*calculations: Layers) -> Layers:
    """Merge independent calculations layer by layer."""
    return [
        {name: column for layer in layers for name, column in layer.items()}
        for layers in zip_longest(*calculations, fillvalue={})
    ]


def apply_layers(df: DataFrame, *calculations: Layers) -> DataFrame:
    """Apply independent calculations to the DataFrame and drop their temporary columns."""
    temp_cols: set[str] = set()
    for layer in merge_layers(*calculations):
        df = df.withColumns(
            {name: column for name, column in layer.items() if name not in temp_cols}
        )
        temp_cols.update(name for name in layer if name.startswith("_"))
    return df.drop(*temp_cols)
