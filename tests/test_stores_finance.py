import datetime as dt

import pytest
from layerwise.sources import storage


def test_delimited_strict_load(spark, scratch):
    from layerwise.sources.files import load_delimited_strict

    schema = "a bigint, b double, c string"
    storage.write_text_file(spark, f"{scratch}/ok/p.txt", "1|2.5|x\n2||y\n")
    assert sorted(map(tuple, load_delimited_strict(spark, f"{scratch}/ok", f"{scratch}/t", schema).collect()), key=str) == [(1, 2.5, "x"), (2, None, "y")]
    storage.write_text_file(spark, f"{scratch}/bad/p.txt", "3|x.y|z\n")
    with pytest.raises(Exception):
        load_delimited_strict(spark, f"{scratch}/bad", f"{scratch}/t", schema)
    assert spark.read.parquet(f"{scratch}/t").count() == 2
