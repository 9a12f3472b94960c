"""Tests for GeoTIFF georeferencing and lossless round trips."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import FRAME, assert_same_rows, to_pandas
from wildgrid.functions.pixels import NODATA
from wildgrid.operators import raster_files, rasters
from wildgrid.plans import exchange, layers_sql, sites
from wildgrid.plans.study import Study
from wildgrid.plans.suitability import suitability
from wildgrid.sources import geotiff
from wildgrid.sources.tables import SCHEMAS, create_small_table
from wildgrid.species import plain_name

HEADER = {"layer": "elevation", **vars(FRAME), "nodata": NODATA}
BLOCKS = [
    {"block_col": 5, "block_row": 2, "pixels": [0.1 * index for index in range(256)]},
    {
        "block_col": 3,
        "block_row": 4,
        "pixels": [None, float("nan"), NODATA, *[1.5] * 253],
    },
]


@pytest.fixture(scope="module")
def content():
    return geotiff.encode(pa.Table.from_pylist(BLOCKS), HEADER)


def make_files_with_headers(spark, *files: tuple[bytes, dict]):
    """Build a DataFrame of raster files, each validated against its expected layer header."""
    rows = [
        (file_id, header["layer"], content)
        for file_id, (content, header) in enumerate(files)
    ]
    headers = {
        h["layer"]: [h[name] for name in geotiff.HEADER_COLUMNS] for _, h in files
    }
    return raster_files.validate_files(
        create_small_table(spark, rows, SCHEMAS["raster_files"]),
        create_small_table(spark, headers.values(), SCHEMAS["raster_layers"]),
    )


def decoded(spark, *files: tuple[bytes, dict]) -> list:
    return sorted(
        raster_files.decode_file_blocks(
            make_files_with_headers(spark, *files)
        ).collect()
    )


def test_encoded_file_is_tiled_compressed_sparse_and_georeferenced(content):
    tags = {tag: values.tolist() for tag, values in geotiff.read_tags(content).items()}
    assert list(tags) == sorted(tags)
    assert tags[geotiff.WIDTH] == tags[geotiff.HEIGHT] == [48]
    assert tags[geotiff.COMPRESSION] == [geotiff.DEFLATE]
    assert np.flatnonzero(tags[geotiff.TILE_OFFSETS]).tolist() == [2, 6]
    assert tags[geotiff.TIE_POINT] == [
        0,
        0,
        0,
        FRAME.x0 + 48 * 30,
        FRAME.y0 - 32 * 30,
        0,
    ]
    assert tags[geotiff.GEO_KEYS][-4:] == [geotiff.PROJECTED_CRS_KEY, 0, 1, 5070]
    assert bytes(tags[geotiff.GDAL_NODATA]) == b"-9999.0\0"


def test_round_trip_preserves_values_and_normalizes_missing_to_nodata(spark, content):
    partial_block, full_block = decoded(spark, (content, HEADER))
    assert full_block == ("elevation", *BLOCKS[0].values())
    assert partial_block == ("elevation", 3, 4, [NODATA] * 3 + [1.5] * 253)


def test_decodes_integer_pixels_from_larger_uncompressed_tiles(spark, content):
    image = np.arange(32 * 64, dtype="<i2").reshape(32, 64)
    tags = geotiff.read_tags(content) | {
        geotiff.WIDTH: np.uint16([40]),
        geotiff.HEIGHT: np.uint16([32]),
        geotiff.BITS_PER_SAMPLE: np.uint16([16]),
        geotiff.SAMPLE_FORMAT: np.uint16([2]),
        geotiff.COMPRESSION: np.uint16([geotiff.UNCOMPRESSED]),
        geotiff.TILE_WIDTH: np.uint16([32]),
        geotiff.TILE_LENGTH: np.uint16([32]),
        geotiff.TILE_OFFSETS: np.uint32([8, 8 + 2048]),
        geotiff.TILE_BYTE_COUNTS: np.uint32([2048, 2048]),
        geotiff.GDAL_NODATA: np.frombuffer(b"7\0", "u1"),
    }
    tiff_bytes = geotiff.encode_tiff(
        image[:, :32].tobytes() + image[:, 32:].tobytes(), tags
    )
    blocks = sorted(
        decoded(spark, (tiff_bytes, HEADER)), key=lambda block: block.block_row
    )
    actual = np.array([block["pixels"] for block in blocks]).reshape(2, 3, 16, 16)
    expected = np.where((image == 7) | (np.arange(64) >= 40), NODATA, image)[:, :48]
    np.testing.assert_array_equal(actual.swapaxes(1, 2).reshape(32, 48), expected)


def test_invalid_files_are_rejected_with_a_reason(spark, content):
    oversized_tags = geotiff.read_tags(content) | {
        geotiff.TILE_BYTE_COUNTS: np.uint32([10**6] * 9)
    }
    # Synthetic corrupt or mismatched files, keyed by expected rejection reason.
    cases = {
        "no_content": (None, {}),
        "unreadable": (content[:100], {}),
        "cut_short": (geotiff.encode_tiff(b"", oversized_tags), {}),
        "other_crs": (content, {"crs": "EPSG:4326"}),
        "other_pixel_size": (content, {"res": 60.0}),
        "off_grid": (content, {"x0": FRAME.x0 + 7}),
        "outside_frame": (content, {"width": 90}),
    }
    files = [
        (data, HEADER | changes | {"layer": name})
        for name, (data, changes) in cases.items()
    ]
    assert all(
        row.layer == row.outcome
        for row in make_files_with_headers(spark, *files).collect()
    )
    assert decoded(spark, *files) == []


def test_later_file_overwrites_earlier_pixels_without_block_alignment(spark, content):
    ones = pa.Table.from_pylist([BLOCKS[0] | {"pixels": [1.0] * 255 + [None]}])
    shifted = geotiff.encode(ones, HEADER | {"x0": FRAME.x0 - 30})
    pixels = {
        row[1:3]: row.pixels
        for row in decoded(spark, (content, HEADER), (shifted, HEADER))
    }
    assert pixels[4, 2] == ([NODATA] * 15 + [1]) * 16
    original_pixels = enumerate(BLOCKS[0]["pixels"])
    assert pixels[5, 2] == [
        value if i % 16 == 15 or i == 254 else 1 for i, value in original_pixels
    ]


def read_tiff_with_java(spark, content: bytes) -> np.ndarray:
    """Read the pixels of a classic (non-BigTIFF) TIFF with Java ImageIO."""
    jvm = spark._jvm
    raster = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(content)
    ).getRaster()
    width = raster.getWidth()
    height = raster.getHeight()
    values = spark.sparkContext._gateway.new_array(jvm.double, width * height)
    buffer = jvm.java.nio.ByteBuffer.allocate(8 * width * height)
    buffer.asDoubleBuffer().put(raster.getSamples(0, 0, width, height, 0, values))
    return np.frombuffer(buffer.array(), ">f8").reshape(height, width)


def test_imported_pixels_match_java_imageio(spark, data_dir, duck):
    audit = to_pandas(exchange.raster_file_audit(spark, data_dir)).set_index("file_id")
    source_files = duck.sql(
        "SELECT DISTINCT * FROM raster_files ORDER BY file_id"
    ).fetchall()
    assert sorted(audit.index) == [file_id for file_id, *_ in source_files]
    assert 0.5 < (audit.outcome == raster_files.ACCEPTED).mean() < 1
    headers = {
        h["layer"]: h
        for h in duck.sql("FROM raster_layers").to_arrow_table().to_pylist()
    }
    expected = {}
    for file_id, layer, content in source_files:
        if audit.outcome[file_id] != raster_files.ACCEPTED:
            continue
        tags, header = geotiff.read_tags(content), headers[layer]
        if content.startswith(geotiff.LITTLE_ENDIAN_BIGTIFF):
            tags_32bit = {
                tag: v.astype("<u4") if v.dtype == "<u8" else v
                for tag, v in tags.items()
            }
            content = geotiff.encode_tiff(content[8:], tags_32bit)
        image = read_tiff_with_java(spark, content)
        nodata = float(bytes(tags.get(geotiff.GDAL_NODATA, b"nan")).rstrip(b"\0"))
        is_valid = ~np.isnan(image) & ~np.isin(
            image, [NODATA, nodata, np.float32(nodata)]
        )
        col_offset = round((audit.x0[file_id] - header["x0"]) / 30)
        row_offset = round((header["y0"] - audit.y0[file_id]) / 30)
        for (row, col), value in zip(
            np.argwhere(is_valid).tolist(), image[is_valid].tolist()
        ):
            expected[layer, col_offset + col, row_offset + row] = value
    pixels_df = rasters.pixel_rows(
        exchange.import_raster_files(spark, data_dir), "v", ["layer"]
    )
    actual = to_pandas(pixels_df.where("v != -9999")).itertuples(index=False)
    assert {row[:3]: row.v for row in actual} == expected


def test_all_layers_round_trip_through_geotiff(spark, data_dir, duck, tmp_path):
    blocks_df = exchange.geotiff_exchange(spark, data_dir, str(tmp_path / "a study"))
    expected_sql = (
        f"SELECT * REPLACE (coalesce(v, -9999) AS v) FROM ({layers_sql.SOURCE_PIXELS})"
    )
    assert_same_rows(
        rasters.pixel_rows(blocks_df, "v", ["layer"]), duck.sql(expected_sql)
    )


def test_exports_one_file_per_site_with_its_own_origin(spark, data_dir, work_dir):
    manifest = to_pandas(
        exchange.export_site_maps(spark, data_dir, work_dir)
    ).set_index("layer")
    study = Study(spark, data_dir, work_dir)
    pixels = to_pandas(sites.site_risk_map(spark, data_dir, work_dir))
    headers = study.stored(sites.map_headers).collect()
    assert len(manifest) == len(headers)
    files = []
    for header in headers:
        layer = f"request_{header.request_id}"
        content = Path(
            exchange.geotiff_dir(study, "site_maps"), manifest.file[layer]
        ).read_bytes()
        tags = geotiff.read_tags(content)
        assert [*tags[geotiff.TIE_POINT][3:5], *tags[geotiff.WIDTH]] == [
            *header[2:4],
            header.width,
        ]
        assert tags[geotiff.GDAL_NODATA].tobytes() == b"nan\0"
        files.append((content, header.asDict() | {"layer": layer}))
    blocks = decoded(spark, *files)
    for request_id, expected in (
        pixels[pixels.in_radius].groupby("request_id").probability
    ):
        values = np.ravel(
            [row.pixels for row in blocks if row.layer == f"request_{request_id}"]
        )
        assert sorted(values[values != NODATA]) == sorted(expected)


def test_every_suitability_block_is_exported(spark, data_dir, work_dir):
    manifest = to_pandas(exchange.export_suitability(spark, data_dir, work_dir))
    assert manifest.layer.nunique() == 3
    study = Study(spark, data_dir, work_dir)
    folder = Path(exchange.geotiff_dir(study, "suitability"))
    frame = study.frame(suitability)
    files = [
        ((folder / filename).read_bytes(), HEADER | vars(frame) | {"layer": layer})
        for layer, filename in zip(manifest.layer, manifest.file)
    ]
    blocks_df = study.stored(suitability).select(
        "scientific_name", "block_col", "block_row", "pixels"
    )
    expected = [
        (
            plain_name(species),
            col,
            row,
            [NODATA if value is None else value for value in pixels],
        )
        for species, col, row, pixels in blocks_df.collect()
    ]
    assert decoded(spark, *files) == sorted(expected) and manifest.blocks.sum() == len(
        expected
    )
