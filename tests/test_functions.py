"""Cell parsing and text normalisation, cell by cell."""

from __future__ import annotations

import pytest

from gridiron.functions import cell_class, stat_double, stat_int, zero_filled

CELLS = [
    # text, int, double, class
    ("250", 250, 250.0, "numeric"),
    (" 250", 250, 250.0, "numeric"),
    ("250.0", 250, 250.0, "numeric"),
    ("-12.7", -12, -12.7, "numeric"),
    ("+5", 5, 5.0, "numeric"),
    ("5.", 5, 5.0, "numeric"),
    (".5", 0, 0.5, "numeric"),
    ("61.5", 61, 61.5, "numeric"),
    ("--", None, None, "placeholder"),
    ("1,204", None, None, "junk"),
    ("N/A", None, None, "junk"),
    ("75T", None, None, "junk"),
    ("12*", None, None, "junk"),
    ("-", None, None, "junk"),
    ("", None, None, "junk"),
    ("1e2", None, None, "junk"),
    ("NaN", None, None, "junk"),
    ("3000000000", None, 3e9, "numeric"),
    (None, None, None, "null"),
]


def test_cells(spark):
    df = spark.createDataFrame([(c[0],) for c in CELLS], "s string")
    got = df.select(
        stat_int("s").alias("i"), stat_double("s").alias("d"), cell_class("s").alias("k"), zero_filled("s").alias("z")
    ).collect()
    for (text, i, d, k), row in zip(CELLS, got):
        assert (row.i, row.k) == (i, k), text
        assert row.d == (pytest.approx(d) if d is not None else None), text
        assert row.z == (pytest.approx(d) if d is not None else 0.0), text
