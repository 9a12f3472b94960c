"""Validate incoming GeoTIFF files against their layer grids and decode them into blocks.

Each file's image file directory (IFD) is parsed into a row and validated in SQL. Its strips or
tiles are then exploded into separate rows, so a large file can be decoded by many tasks.
"""

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wildgrid.functions.pixels import BLOCK_SCHEMA, BLOCK_SIDE, NODATA, pixel_arrays
from wildgrid.functions.sql import assign
from wildgrid.operators.balance import adaptive_skew_join, repartition_for_parallelism
from wildgrid.operators.vegetation import mosaic
from wildgrid.sources import geotiff
from wildgrid.sources.scratch import materialise

ACCEPTED = "accepted"
# Allowed error in the origin or pixel size, as a fraction of a pixel.
TOLERANCE = 1e-6
# Thin strips are decoded in batches of about this many pixel rows.
BAND_ROWS = 128


def validate_files(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``image`` metadata, pixel offsets and ``outcome`` to ``(file_id, layer, content)`` rows.

    The outcome is 'accepted' or the first rejection reason.
    """
    image_type = StructType.fromDDL(geotiff.IMAGE_SCHEMA)
    arrow_type = to_arrow_type(image_type)

    @F.arrow_udf(image_type)
    def read_metadata(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_try_describe_image(content.as_py()) for content in contents], arrow_type
        )

    with_metadata = files.withColumn(
        "image", read_metadata.asNondeterministic()("content")
    )
    with_headers = adaptive_skew_join(with_metadata, headers, ["layer"], "left")
    with_offsets = assign(
        with_headers, col="(image.x0 - x0) / res", row="(y0 - image.y0) / res"
    )
    chunk_ends = "zip_with(image.offsets, image.sizes, (start, size) -> start + size)"
    outcome = f"""CASE
        WHEN content IS NULL THEN 'no_content'
        WHEN image IS NULL THEN 'unreadable'
        WHEN array_max({chunk_ends}) > length(content) THEN 'cut_short'
        WHEN res IS NULL THEN 'unknown_layer'
        WHEN NOT image.crs <=> crs THEN 'other_crs'
        WHEN hypot(image.res_x - res, image.res_y - res) > {TOLERANCE} * res THEN 'other_pixel_size'
        WHEN hypot(col - rint(col), row - rint(row)) > {TOLERANCE} THEN 'off_grid'
        WHEN least(rint(col), rint(row), width - image.width - rint(col),
                   height - image.height - rint(row)) < 0 THEN 'outside_frame'
        ELSE '{ACCEPTED}'
    END AS outcome"""
    return with_offsets.selectExpr(*files.columns, "image", "col", "row", outcome)


def decode_file_blocks(validated_files: DataFrame) -> DataFrame:
    """Decode accepted files into per-layer blocks, using -9999 for all missing data.

    Where files overlap, the valid value with the highest ``file_id`` takes precedence.
    """
    is_thin_strip = (
        f"image.chunk_height < {BLOCK_SIDE} AND image.chunk_width = image.width"
    )
    chunks_per_band = (
        f"if({is_thin_strip}, int(ceil({BAND_ROWS} / image.chunk_height)), 1)"
    )
    chunk_bytes = "substring(content, int(start) + 1, int(size))"
    slice_field = "slice(image.{}, first + 1, run)".format
    chunks = f"zip_with({slice_field('offsets')}, {slice_field('sizes')}, (start, size) -> {chunk_bytes}) AS chunks"
    band_starts = "sequence(0, size(image.offsets) - 1, run)"
    bands = assign(
        validated_files.where(F.col("outcome") == ACCEPTED), run=chunks_per_band
    ).select(
        F.struct("layer", "file_id", "col", "row").alias("file"),
        F.col("image").dropFields("offsets", "sizes").alias("image"),
        F.expr(f"inline(transform({band_starts}, first -> struct(first, {chunks})))"),
    )
    # Sparse files omit chunks where the raster has no blocks.
    partial_blocks = repartition_for_parallelism(
        bands.where("exists(chunks, chunk -> length(chunk) > 0)")
    ).mapInArrow(
        lambda batches: (
            _band_blocks(**band) for batch in batches for band in batch.to_pylist()
        ),
        f"layer string, tile_name bigint, {BLOCK_SCHEMA}",
    )
    return mosaic(materialise(partial_blocks), layer_keys=["layer"])


def _try_describe_image(content: bytes | None) -> dict | None:
    try:
        return geotiff.read_image_metadata(content or b"")
    except (ValueError, LookupError, OverflowError, struct.error):
        return None


def _band_blocks(
    file: dict, image: dict, first: int, chunks: list[bytes]
) -> pa.RecordBatch:
    """Decode one tile or consecutive strips into blocks, padded to block boundaries with NODATA."""
    chunk_row, chunk_col = divmod(first, -(-image["width"] // image["chunk_width"]))
    top = chunk_row * image["chunk_height"]
    left = chunk_col * image["chunk_width"]
    pixels = np.vstack([geotiff.decode_chunk(chunk, image) for chunk in chunks])
    pixels = pixels[: image["height"] - top, : image["width"] - left]

    origin = np.array([round(file["row"]) + top, round(file["col"]) + left])
    pad_width = np.transpose(
        [origin % BLOCK_SIDE, -(origin + pixels.shape) % BLOCK_SIDE]
    )
    padded = np.pad(pixels, pad_width, constant_values=NODATA)
    blocks = padded.reshape(
        len(padded) // BLOCK_SIDE, BLOCK_SIDE, -1, BLOCK_SIDE
    ).swapaxes(1, 2)
    block_rows, block_cols = (
        np.indices(blocks.shape[:2]).reshape(2, -1) + origin[:, None] // BLOCK_SIDE
    )
    columns = {
        "layer": pa.repeat(file["layer"], len(block_rows)),
        "tile_name": pa.repeat(file["file_id"], len(block_rows)),
        "block_col": block_cols.astype(np.int32),
        "block_row": block_rows.astype(np.int32),
        "pixels": pixel_arrays(blocks),
    }
    return pa.record_batch(columns)
