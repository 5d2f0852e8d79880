"""A frame document that repeats a JSON key is read, with the key's last value."""

from __future__ import annotations

import os
from datetime import datetime

from valuecraft.plans import batch
from valuecraft.sources.landing import FRAME_FILES_SCHEMA


def test_document_with_repeated_keys_is_read(spark, tmp_path):
    # made up for the test: the document names its tag twice, and its entry the value
    body = ('{"tag": "Old", "tag": "Assets", "uom": "USD", "ccp": "CY2020", '
            '"data": [{"cik": 7, "val": 1, "val": 2}]}')
    root = str(tmp_path)
    spark.createDataFrame([("frames/a/page-1.json", datetime(2024, 1, 1), body)], FRAME_FILES_SCHEMA) \
        .write.parquet(os.path.join(root, "frame_files.parquet"))
    fact = batch.ingest_fact_frames(spark, root).first()
    assert (fact["tag"], fact["cik"], fact["val"]) == ("Assets", 7, 2.0)
    assert batch.unreadable_frames(spark, root).isEmpty()
