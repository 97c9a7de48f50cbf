"""Streams with restarts and incremental merges with interrupted runs (rows are made up)."""

import datetime as dt
import os
import re

import pytest
from tests.oracle import rows_of_spark
from tests.test_io import LOG

T0 = dt.datetime(2024, 4, 8, 9, 0)


def log_rows(spark):
    rows = []
    for batch in range(1, 7):
        for line in range(1, 5):
            day = dt.date(2024, 3, 25) + dt.timedelta(days=batch * 3 + line)
            cat = ["国語", "数学", " 数学", "英語"][line - 1]
            actual = None if (batch, line) == (2, 2) else float(line)
            rows.append((batch % 3, batch, line, day.strftime("%Y/%m/%d (x)"), cat, actual, 1.5, None, T0, T0 + dt.timedelta(days=batch)))
    rows.append((9, 99, 1, "2024/02/30 (金)", "国語", 1.0, 1.0, None, T0, T0))
    return spark.createDataFrame(rows, LOG)


def test_upload_stream_with_a_restart_equals_the_batch_parse(spark, scratch):
    from hourbook.sources.uploads import quarantined_upload_lines, upload_entries
    from hourbook.streaming import uploads as upload_stream
    from tests.test_uploads import HEADER, uploads

    # Made-up files: good lines, a bad line, an empty and a null file.
    ups = uploads(
        spark,
        [HEADER + "\n2024/04/01 (月),国語,1,2\nnot,a,line", "", None, HEADER + "\r\n2024/04/02 (火),数学,2h,1\r\n"],
    )
    src, table, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    for part in (ups.where("upload_id <= 2"), ups.where("upload_id > 2")):
        part.write.mode("append").parquet(src)
        stream = upload_stream.read_upload_stream(spark, src, files_per_batch=1)
        upload_stream.start_upload_ingest(stream, table, ckpt).awaitTermination()
    assert rows_of_spark(upload_stream.stored_entries(spark, table)) == rows_of_spark(upload_entries(ups))
    assert rows_of_spark(upload_stream.stored_quarantine(spark, table)) == rows_of_spark(quarantined_upload_lines(ups))
    assert sorted(tuple(r)[::2] for r in upload_stream.stored_unreadable(spark, table).collect()) == [(r.upload_id, "empty" if r.content == "" else "null") for r in ups.orderBy("upload_id").collect() if not r.content]


def test_streaming_job_reads_a_table_folder(spark, data_dir):
    from hourbook.plans import jobs

    root = os.path.join(data_dir, "sf0.001")
    got = jobs.streaming_upload_ingest_job(spark, root)
    assert rows_of_spark(got) == rows_of_spark(jobs.ingest_log_uploads_job(spark, root))
