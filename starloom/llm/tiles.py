"""Skew handling that spreads the pairwise comparisons of a hot cell across tasks.

Near-duplicate searches assign each item one *home* cell and let it *probe* several more. Every item
in a cell is compared with its residents, the items whose home it is. A hot cell is partitioned
into a grid of tiles, each pairing one slice of its residents with one slice of all its items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import HotKeys


def replicate_to_tiles(
    df: DataFrame, cell_cols: tuple[str, ...], slice_size: int
) -> DataFrame:
    """Replicate rows with ``node`` and ``is_home`` columns across the tiles of their cell.

    Adds ``tile``, ``is_resident`` and ``is_probe``. For any row in a cell and any home row of that
    cell, exactly one tile contains the first as a probe and the second as a resident.
    """
    hot_cells = HotKeys(df, cell_cols, slice_size)
    hot_home_cells = (
        HotKeys(df.filter("is_home"), cell_cols, slice_size) if hot_cells else hot_cells
    )
    grid_df = hot_home_cells.with_slices(hot_cells.with_slices(df, "_width"), "_height")

    width = F.col("_width")
    height = F.col("_height")
    tile = F.col("tile")
    grid_row = F.pmod(F.xxhash64("node"), height)
    grid_col = F.pmod(F.xxhash64("node"), width)
    probe_tiles = F.sequence(grid_col, height * width - 1, width)
    resident_tiles = F.sequence(grid_row * width, grid_row * width + width - 1)
    tiles = F.when(
        F.col("is_home"), F.array_union(probe_tiles, resident_tiles)
    ).otherwise(probe_tiles)
    return grid_df.withColumn("tile", F.explode(tiles)).select(
        *df.columns,
        tile,
        (F.col("is_home") & (F.floor(tile / width) == grid_row)).alias("is_resident"),
        (tile % width == grid_col).alias("is_probe"),
    )
