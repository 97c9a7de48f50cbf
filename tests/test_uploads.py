"""CSV upload parsing on files built here (the study entries are made up)."""

import datetime as dt

from hourbook.sources.uploads import parsed_upload_lines, upload_entries, upload_quality

UPLOADS = "upload_id bigint, learner_id bigint, file_name string, uploaded_at timestamp_ntz, content string"
T0 = dt.datetime(2024, 4, 8, 9, 0)
HEADER = "日付,科目,実績時間,目標時間"


def uploads(spark, contents):
    return spark.createDataFrame(
        [(i, 100 + i, f"f{i}.csv", T0, c) for i, c in enumerate(contents, start=1)], UPLOADS
    )


def test_lines_fields_and_reasons(spark):
    content = "\r\n".join(
        [
            "﻿" + HEADER,
            "2024/04/01 (月),国語,2,1",
            "",
            '2024/04/01 (月),"国語, 補習",1,7',
            '2024/04/02 (火),"say ""hi""",1,2',
            "2024/04/02 (火),数学,3",
            "2024/04/02 (火),数学,3,1,9",
            "2024/4/2 (火),数学,3,1",
            "2024/04/02 (火),,3,1",
            "2024/04/02 (火),数学,2h,1",
            "2024/04/02 (火),数学,２,1",
            "2024/04/02 (火),数学, 2 ,",
            '2024/04/02 (火),"broken,3,1',
        ]
    ) + "\r\n"
    parsed = {r["line_no"]: r for r in parsed_upload_lines(uploads(spark, [content])).collect()}
    assert sorted(parsed) == [1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]  # blank line 2 is counted, not returned
    assert parsed[1]["reason"] is None and parsed[1]["actual"] == 2.0
    assert parsed[3]["category"] == "国語, 補習" and parsed[3]["reason"] is None
    assert parsed[4]["category"] == 'say "hi"'
    assert [parsed[n]["reason"] for n in (5, 6, 7, 8, 9, 10)] == ["fields", "fields", "date", "category", "hours", "hours"]
    assert parsed[11]["reason"] is None and parsed[11]["actual"] == 2.0 and parsed[11]["target"] is None
    assert parsed[12]["reason"] == "fields"


def test_null_empty_and_header_only_uploads(spark):
    ups = uploads(spark, [None, "", HEADER + "\n", HEADER + "\n2024/04/01 (月),英語,1,1.5"])
    assert upload_entries(ups).count() == 1
    q = {r["upload_id"]: (r["content_state"], r["lines"], r["valid"]) for r in upload_quality(ups).collect()}
    assert q == {1: ("null", 0, 0), 2: ("empty", 0, 0), 3: ("ok", 0, 0), 4: ("ok", 1, 1)}


def test_very_long_lines_and_stray_carriage_returns(spark):
    lines = [
        '2024/04/01 (月),"' + "x" * 100_000 + '",1,2',
        '2024/04/01 (月),"' + '""' * 20_000 + '",1,2',
        "2024/04/01 (月),国語,1,2" + "," * 20_000,
        "2024/04/01 (月),国語,1,2\r\r",
    ]
    parsed = parsed_upload_lines(uploads(spark, ["\n".join([HEADER, *lines])])).orderBy("line_no").collect()
    assert [r["reason"] for r in parsed] == [None, None, "fields", "hours"]
    assert [len(r["category"]) for r in parsed[:2]] == [100_000, 20_000]
