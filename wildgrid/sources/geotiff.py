"""GeoTIFF I/O for exchanging rasters with GIS tools, with one file per 1024 x 1024 pixel tile.

Output files have a single band of Deflate-compressed 16 x 16 tiles, so each TIFF tile is one block.
Missing blocks are omitted as sparse tiles. See ``operators.raster_files`` for reading files back.
"""

import struct
import zlib
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import (
    BLOCK_KEY,
    BLOCK_SIDE,
    NODATA,
    TILE_KEY,
    block_to_tile,
    pixel_matrix,
)
from wildgrid.functions.sql import assign
from wildgrid.operators.balance import repartition_for_parallelism
from wildgrid.sources import files

# TIFF and GeoTIFF tag IDs and values, as defined by the specifications.
WIDTH = 256
HEIGHT = 257
BITS_PER_SAMPLE = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
SAMPLES_PER_PIXEL = 277
STRIP_ROWS = 278
STRIP_BYTE_COUNTS = 279
PREDICTOR = 317
TILE_WIDTH = 322
TILE_LENGTH = 323
TILE_OFFSETS = 324
TILE_BYTE_COUNTS = 325
SAMPLE_FORMAT = 339
PIXEL_SCALE = 33550
TIE_POINT = 33922
GEO_KEYS = 34735
GDAL_NODATA = 42113
MODEL_TYPE_KEY = 1024
RASTER_TYPE_KEY = 1025
PROJECTED_CRS_KEY = 3072
UNCOMPRESSED = 1
LZW = 5
DEFLATE = 8
OLD_DEFLATE = 32946
LZW_CLEAR, LZW_END = 256, 257
FIELD_TYPES = {2: "u1", 3: "<u2", 4: "<u4", 12: "<f8", 16: "<u8"}
SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
LITTLE_ENDIAN_TIFF = b"II*\0"
LITTLE_ENDIAN_BIGTIFF = b"II+\0"

HEADER_COLUMNS = ["layer", "crs", "x0", "y0", "res", "width", "height", "nodata"]
# A file's georeferencing and pixel storage layout. A chunk is either a strip or a tile.
IMAGE_SCHEMA = """
    crs string, x0 double, y0 double, res_x double, res_y double, width bigint, height bigint,
    nodata double, sample string, compression int, chunk_width bigint, chunk_height bigint,
    offsets array<bigint>, sizes array<bigint>"""


def write_geotiffs(
    layers_df: DataFrame, headers_df: DataFrame, output_dir: str
) -> DataFrame:
    """Return a file listing that writes ``<output_dir>/<layer>/<tile>.tif`` when evaluated.

    ``headers_df`` holds the ``HEADER_COLUMNS`` of each layer. Existing files with the same name
    are overwritten, so task retries are idempotent.
    """
    root_uri = quote(files.qualify_path(layers_df.sparkSession, output_dir), safe="/:@")

    def write_tile(blocks: pa.Table) -> pa.Table:
        header = blocks.select([*HEADER_COLUMNS, *TILE_KEY]).slice(0, 1).to_pylist()[0]
        filesystem, root = fs.FileSystem.from_uri(root_uri.replace("s3a:", "s3:", 1))
        relative_path = "{layer}/{tile_row}_{tile_col}.tif".format(**header)
        content = encode(blocks, header)
        filesystem.create_dir(f"{root}/{header['layer']}")
        with filesystem.open_output_stream(f"{root}/{relative_path}") as stream:
            stream.write(content)
        stats = {"blocks": len(blocks), "bytes": len(content)}
        return pa.Table.from_pylist(
            [{"layer": header["layer"], "file": relative_path, **stats}]
        )

    joined_df = layers_df.join(headers_df.select(*HEADER_COLUMNS), "layer")
    return (
        repartition_for_parallelism(
            assign(joined_df, **block_to_tile()), "layer", *TILE_KEY
        )
        .groupBy("layer", *TILE_KEY)
        .applyInArrow(
            write_tile, "layer string, file string, blocks bigint, bytes bigint"
        )
    )


def read_geotiffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``<input_dir>/<layer>/*.tif`` files as ``(file_id, layer, content)`` rows."""
    files_df = spark.read.load(f"{input_dir}/*", "binaryFile", pathGlobFilter="*.tif")
    layer = F.element_at(F.split("path", "/"), -2).alias("layer")
    return files_df.select(F.xxhash64("path").alias("file_id"), layer, "content")


def encode(blocks: pa.Table, header: dict) -> bytes:
    """Encode blocks as a GeoTIFF of their bounding box, using one nodata value for all gaps."""
    cols, rows = (blocks[key].to_numpy() for key in BLOCK_KEY)
    first_col = int(cols.min()) * BLOCK_SIDE
    first_row = int(rows.min()) * BLOCK_SIDE
    cols, rows = cols - cols.min(), rows - rows.min()
    nodata = NODATA if header["nodata"] is None else header["nodata"]
    values = pixel_matrix(blocks["pixels"].combine_chunks())
    values = np.where(np.isnan(values) | (values == NODATA), nodata, values).astype(
        values.dtype
    )

    order = np.lexsort([cols, rows])
    tiles = [zlib.compress(block.tobytes()) for block in values[order]]
    sizes = np.zeros((rows.max() + 1, cols.max() + 1), "<u4")
    sizes[rows[order], cols[order]] = [len(tile) for tile in tiles]
    offsets = np.where(sizes.ravel() > 0, 8 + sizes.cumsum() - sizes.ravel(), 0)

    epsg = int(header["crs"].removeprefix("EPSG:"))
    left = header["x0"] + first_col * header["res"]
    top = header["y0"] - first_row * header["res"]
    geo_keys = [
        (MODEL_TYPE_KEY, 0, 1, 1),
        (RASTER_TYPE_KEY, 0, 1, 1),
        (PROJECTED_CRS_KEY, 0, 1, epsg),
    ]
    tags = {
        WIDTH: np.uint32(
            [min(sizes.shape[1] * BLOCK_SIDE, header["width"] - first_col)]
        ),
        HEIGHT: np.uint32(
            [min(sizes.shape[0] * BLOCK_SIDE, header["height"] - first_row)]
        ),
        BITS_PER_SAMPLE: np.uint16([8 * values.itemsize]),
        COMPRESSION: np.uint16([DEFLATE]),
        PHOTOMETRIC: np.uint16([1]),
        SAMPLES_PER_PIXEL: np.uint16([1]),
        TILE_WIDTH: np.uint16([BLOCK_SIDE]),
        TILE_LENGTH: np.uint16([BLOCK_SIDE]),
        TILE_OFFSETS: np.uint32(offsets),
        TILE_BYTE_COUNTS: sizes,
        SAMPLE_FORMAT: np.uint16([3]),
        PIXEL_SCALE: np.float64([header["res"], header["res"], 0]),
        TIE_POINT: np.float64([0, 0, 0, left, top, 0]),
        GEO_KEYS: np.uint16([(1, 1, 0, len(geo_keys)), *geo_keys]),
        GDAL_NODATA: np.frombuffer(f"{nodata!r}\0".encode(), "u1"),
    }
    return encode_tiff(b"".join(tiles), tags)


def encode_tiff(image_data: bytes, tags: dict[int, np.ndarray]) -> bytes:
    """Serialise a TIFF: header, image data, out-of-line tag values and image file directory."""
    type_codes = {np.dtype(dtype): code for code, dtype in FIELD_TYPES.items()}
    body = bytearray(image_data + bytes(len(image_data) % 2))
    entries = b""
    for tag, values in sorted(tags.items()):
        field = values.tobytes()
        if len(field) > 4:
            field, overflow = struct.pack("<I", 8 + len(body)), field
            body += overflow + bytes(len(overflow) % 2)
        entries += struct.pack(
            "<HHI4s", tag, type_codes[values.dtype], values.size, field
        )
    ifd = struct.pack("<H", len(tags)) + entries + bytes(4)
    return LITTLE_ENDIAN_TIFF + struct.pack("<I", 8 + len(body)) + bytes(body) + ifd


def read_tags(content: bytes) -> dict[int, np.ndarray]:
    """Parse the tags in the first image file directory (IFD) of a little-endian TIFF or BigTIFF."""
    count_fmt, word_fmt = {LITTLE_ENDIAN_TIFF: "HI", LITTLE_ENDIAN_BIGTIFF: "QQ"}[
        content[:4]
    ]
    word_size = struct.calcsize(word_fmt)
    entry = struct.Struct(f"<HH2{word_fmt}")
    (ifd_offset,) = struct.unpack_from(f"<{word_fmt}", content, word_size)
    (entry_count,) = struct.unpack_from(f"<{count_fmt}", content, ifd_offset)
    entries_start = ifd_offset + struct.calcsize(count_fmt)
    tags = {}
    for pos in range(
        entries_start, entries_start + entry_count * entry.size, entry.size
    ):
        tag, field_type, length, offset = entry.unpack_from(content, pos)
        if dtype := FIELD_TYPES.get(field_type):
            is_inline = length * np.dtype(dtype).itemsize <= word_size
            tags[tag] = np.frombuffer(
                content, dtype, length, pos + 4 + word_size if is_inline else offset
            )
    return tags


def read_image_metadata(content: bytes) -> dict:
    """Parse the ``IMAGE_SCHEMA`` fields of a GeoTIFF.

    The file must have a single band, no predictor and a supported compression scheme.
    """
    tags = read_tags(content)
    scalars = {tag: values[0].item() for tag, values in tags.items() if values.size}
    encoding = [
        scalars.get(tag, 1) for tag in (SAMPLES_PER_PIXEL, PREDICTOR, COMPRESSION)
    ]
    if encoding not in (
        [1, 1, UNCOMPRESSED],
        [1, 1, LZW],
        [1, 1, DEFLATE],
        [1, 1, OLD_DEFLATE],
    ):
        raise ValueError(
            "A GeoTIFF must have one band, be plain, LZW or Deflate, no predictor."
        )
    geo_keys = {
        key: code for key, _, _, code in tags[GEO_KEYS].reshape(-1, 4)[1:].tolist()
    }
    (col, row, _, x, y, _), (res_x, res_y) = tags[TIE_POINT][:6], tags[PIXEL_SCALE][:2]
    return {
        "crs": (
            f"EPSG:{geo_keys[PROJECTED_CRS_KEY]}"
            if PROJECTED_CRS_KEY in geo_keys
            else None
        ),
        **{
            "x0": x - col * res_x,
            "y0": y + row * res_y,
            "res_x": res_x,
            "res_y": res_y,
        },
        **{
            "width": scalars[WIDTH],
            "height": scalars[HEIGHT],
            "compression": encoding[2],
        },
        "nodata": (
            float(bytes(tags[GDAL_NODATA]).rstrip(b"\0"))
            if GDAL_NODATA in tags
            else None
        ),
        "sample": f"<{SAMPLE_KINDS[scalars.get(SAMPLE_FORMAT, 1)]}{scalars[BITS_PER_SAMPLE] // 8}",
        "chunk_width": scalars.get(TILE_WIDTH, scalars[WIDTH]),
        "chunk_height": scalars.get(TILE_LENGTH)
        or min(scalars.get(STRIP_ROWS, 2**32), scalars[HEIGHT]),
        "offsets": tags[TILE_OFFSETS if TILE_WIDTH in tags else STRIP_OFFSETS].tolist(),
        "sizes": tags[
            TILE_BYTE_COUNTS if TILE_WIDTH in tags else STRIP_BYTE_COUNTS
        ].tolist(),
    }


def decode_chunk(chunk: bytes, metadata: dict) -> np.ndarray:
    """Decode a strip or tile to a 2D array, mapping NaN and the file's nodata value to -9999."""
    if not chunk:
        return np.full((metadata["chunk_height"], metadata["chunk_width"]), NODATA)
    decompress = {UNCOMPRESSED: bytes, LZW: _decompress_lzw}.get(
        metadata["compression"], zlib.decompress
    )
    pixels = np.frombuffer(decompress(chunk), metadata["sample"]).reshape(
        -1, metadata["chunk_width"]
    )
    return np.where(
        np.isnan(pixels) | (pixels == metadata["nodata"]), NODATA, pixels.astype(float)
    )


def _decompress_lzw(packed: bytes) -> bytes:
    table = []
    output = []
    previous = b""
    bit_buffer = 0
    bit_count = 0
    for byte in packed:
        bit_buffer = bit_buffer << 8 | byte
        bit_count = bit_count + 8
        if bit_count >= (code_width := min(max((len(table) + 1).bit_length(), 9), 12)):
            bit_count -= code_width
            code, bit_buffer = divmod(bit_buffer, 1 << bit_count)
            if code == LZW_END:
                break
            if code == LZW_CLEAR:
                table = [bytes([n % 256]) for n in range(LZW_END + 1)]
                previous = b""
                continue
            output.append(table[code] if code < len(table) else previous + previous[:1])
            table += [previous + output[-1][:1]] if previous else []
            previous = output[-1]
    return b"".join(output)
