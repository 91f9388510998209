"""Run-log analytics and table-statistics jobs against reference SQL in DuckDB."""

from __future__ import annotations

import pytest


def test_sizes_stay_plain_numbers(spark):
    from tessera.functions.sizes import bytes_to_mb_text, size_to_bytes
    sizes = spark.createDataFrame([("20480 GB",), ("5935000 bytes",), ("24 kB",), ("n/a",)], "size string")
    assert [r[0] for r in sizes.select(bytes_to_mb_text(size_to_bytes("size"))).collect()] == \
        ["20971520.0 MB", "5.66 MB", "0.02 MB", "0 MB"]
