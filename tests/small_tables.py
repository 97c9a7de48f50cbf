"""A small set of tables, made up for the tests, on which every report can be worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from hourbook.sources.tables import SCHEMAS


def at(day: int, month: int = 4) -> dt.datetime:
    return dt.datetime(2024, month, day, 9, 0)


LATE = [
    (1, 12, 1, "2024/04/08 (月)", "国語", 1.0, 0.0, None, at(20), at(20)),
    (1, 12, 2, "2024/4/9 (火)", "国語", 1.0, 1.0, None, at(20), at(20)),
]
TABLES = {
    "study_log": [
        (1, 11, 1, "2024/04/01 (月)", "国語", 2.0, 1.0, None, at(2), at(2)),
        (1, 11, 2, "2024/04/02 (火)", "数学", 1.0, 4.0, None, at(2), at(2)),
        *LATE,
        *LATE,
        (2, 13, 1, "2024/04/01 (月)", "音楽", 0.5, 1.0, None, at(3), at(3)),
        (2, 13, 2, "2024/04/03 (水)", " 数学", 1.5, 1.0, None, at(3), at(3)),
    ],
    "log_uploads": [
        (1, 1, "a.csv", at(9), "日付,科目,実績時間,目標時間\n2024/04/01 (月),国語,2,1\n2024/04/05 (金),数学,3,4\n2024/04/05,数学,x,4\n"),
    ],
    "schedule_changes": [
        (1, "2024-03-01", 2.0, 1.0, at(1, 2)),
        (1, "2024-04-03", 9.0, 9.0, at(1, 3)),
        (1, "2024-04-03", None, 3.0, at(2, 3)),
        (1, "2024/05/01", 5.0, 5.0, at(2, 3)),
        (3, "2024-06-01", 1.0, 0.0, at(2, 3)),
    ],
    "holiday_feeds": [
        (1, 2024, at(1, 1), 200, '{"year": 2024, "holidays": [{"date": "2024-04-29", "name": "昭和の日"}, 5]}'),
        (2, 2025, at(1, 1), 200, '{"year": 2025, "holidays": []}'),
        (3, 2025, at(2, 1), 503, None),
    ],
    "subjects": [("国語", 1, "Japanese", "#111111"), ("数学", 2, "Maths", None)],
    "learners": [
        (1, "a", "A", "2023-A", "active", at(1, 1)),
        (2, "b", "B", "2023-A", "active", at(1, 1)),
        (3, "c", None, None, "left", at(1, 1)),
    ],
}


def write(spark, folder: str) -> str:
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
