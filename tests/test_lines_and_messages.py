"""Line validation and message payloads on made-up inputs covering every bad case."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shaftwatch.operators import models
from shaftwatch.sources import csv_lines, messages

# Made-up raw file lines, one per kind of fault, for the test only.
LINES = [
    ("a_1D.csv", 1, "V_in,Measured_RPM,Vibration_1,Vibration_2,Vibration_3"),
    ("a_1D.csv", 2, "2,600,0.1,-0.2,1e-3"),
    ("a_1D.csv", 3, "2,600,0.1,0.2,0.3,extra"),
    ("a_1D.csv", 4, "2,600,x,0.2,0.3"),
    ("a_1D.csv", 5, "2,600,,0.2,0.3"),
    ("a_1D.csv", 6, '"2",600,0.1,0.2,0.3'),
    ("a_1D.csv", 7, "2,600,1d,0.2,0.3"),
    ("a_1D.csv", 8, ""),
    ("a_1D.csv", 9, "2,600"),
    ("a_1D.csv", 10, " 2 ,\t600,.5,5.,+1E+2\r"),
    ("a_1D.csv", 11, "2,600,NaN,0.2,0.3"),
    ("a_1D.csv", 12, "2,600,1e999,0.2,0.3"),
    ("a_1D.csv", 13, "2;600;0.1;0.2;0.3"),
    ("a_1D.csv", 14, "\r"),
    ("b_3e.CSV", 1, " vibration_3 , v_in,measured_rpm,VIBRATION_1,vibration_2\r"),
    ("b_3e.CSV", 2, "0.3,2,600,0.1,0.2\r"),
    ("c.txt", 1, "V_in,Measured_RPM,Vibration_1,Vibration_2"),
    ("c.txt", 2, "1,2,3,4,5"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in csv_lines.rejected_lines(_lines(spark)).where("file_name = 'a_1D.csv'").collect()}
    assert got == {
        4: "not_numeric", 5: "not_numeric", 6: "not_numeric", 7: "not_numeric",
        9: "too_few_fields", 11: "not_finite", 12: "not_finite", 13: "too_few_fields",
    }


def test_accepted_rows_and_positions(spark):
    rows = {(r["file_name"], r["line_no"]): r for r in csv_lines.valid_rows(_lines(spark)).collect()}
    a = sorted(v for k, v in rows.items() if k[0] == "a_1D.csv")
    assert [r["line_no"] for r in a] == [2, 3, 10]
    assert [r["sample_idx"] for r in a] == [0, 1, 2]
    assert (a[2]["V_in"], a[2]["Vibration_1"], a[2]["Vibration_2"], a[2]["Vibration_3"]) == (2.0, 0.5, 5.0, 100.0)


def test_positional_scan(spark):
    got = {r["line_no"]: r for r in csv_lines.positional_fields(_lines(spark)).where("file_name = 'a_1D.csv'").collect()}
    assert 8 not in got and 14 not in got and 1 not in got
    assert got[3]["n_fields"] == 6 and got[9]["f3"] is None and got[10]["f1"] == " 2 "


def test_header_scan(spark):
    got = csv_lines.header_rows(_lines(spark)).collect()
    b = [r for r in got if r["file_name"] == "b_3e.CSV"]
    assert len(b) == 1 and b[0]["Vibration_3"] == 0.3 and b[0]["V_in"] == 2.0
    assert (b[0]["level"], b[0]["dataset"]) == (3, "E")
    assert not [r for r in got if r["file_name"] == "c.txt"]


def test_load_report_adds_up(spark):
    recs = spark.createDataFrame([(7, "a_1D.csv")], "recording_id long, source_file string")
    r = {x["file_name"]: x for x in csv_lines.load_report(_lines(spark), recs, 2).collect()}["a_1D.csv"]
    assert r["lines"] == 14 and r["blank"] == 2 and r["accepted"] == 3
    assert 1 + r["blank"] + r["accepted"] + r["too_few_fields"] + r["not_numeric"] + r["not_finite"] == r["lines"]
    assert (r["frames"], r["tail"], r["recording_id"]) == (1, 1, 7)


def _sample(i, v1=0.1):
    return '{"Id":%d,"V_in":2.0,"Measured_RPM":600,"Vibration_1":%s,"Vibration_2":0.2,"Vibration_3":3.2E-05}' % (i, v1)


# Made-up topic records covering each payload case, for the test only.
VALUES = {
    0: "[" + ",".join(_sample(i) for i in range(4)) + "]",
    1: "  [" + _sample(0) + "]\n",
    2: "[" + ",".join(_sample(i) for i in range(6)) + "]",
    3: _sample(9),
    4: "[]",
    5: "[null]",
    6: "oops",
    7: None,
    8: "[" + _sample(0).replace("Vibration_1", "vibration_1") + "]",
    9: "[" + _sample(0, '"0.1"') + "]",
    10: '"text"',
    11: "[{}]",
}


def _topic(spark):
    rows = [
        (b"k%d" % o, None if v is None else v.encode(), "sensor-data", 0, o, None, 0)
        for o, v in VALUES.items()
    ]
    return spark.createDataFrame(rows, messages.MESSAGE_SCHEMA).withColumn(
        "timestamp", F.current_timestamp()
    )


def test_payload_status_and_reasons(spark):
    got = {r["kafka_offset"]: r for r in messages.decode(_topic(spark), 4).collect()}
    status = {o: got[o]["status"] for o in got}
    assert status == {0: "ok", 1: "padded", 2: "truncated", 3: "padded", 4: "invalid", 5: "invalid",
                      6: "invalid", 7: "invalid", 8: "invalid", 9: "invalid", 10: "invalid", 11: "invalid"}
    reasons = {o: got[o]["reason"] for o in got if got[o]["reason"]}
    assert reasons == {4: "empty", 5: "null_element", 6: "not_json", 7: "null_value", 8: "bad_channel",
                       9: "bad_channel", 10: "not_array", 11: "bad_channel"}
    assert got[2]["n_samples"] == 6 and got[6]["n_samples"] is None and got[5]["n_samples"] == 1


def test_parsed_floats(spark):
    got = {r["kafka_offset"]: r for r in messages.parsed(_topic(spark)).collect()}
    d = got[0]["data"][0]
    assert np.float32(d["Vibration_3"]) == np.float32(3.2e-05) and got[0]["key"] == "k0"
    assert got[6]["data"] is None and got[3]["n_samples"] == 1


def test_serving_features_hand_worked(spark):
    v1 = [1.0, 0, 0, 0, 0, 0, 0, 0]
    v3 = [1.0, 0, -1, 0, 1, 0, -1, 0]
    arr = ",".join(
        '{"Vibration_1":%s,"Vibration_2":2,"Vibration_3":%s}' % (a, c) for a, c in zip(v1, v3)
    )
    rows = [(b"k", ("[" + arr + "]").encode(), "t", 0, 0, None, 0), (b"k", b"oops", "t", 0, 1, None, 0)]
    df = spark.createDataFrame(rows, messages.MESSAGE_SCHEMA)
    out = {r["kafka_offset"]: r["features"] for r in messages.serving_features(messages.decode(df, 8), 8).collect()}
    assert np.allclose(out[0], [1, 16, 0, 1]) and out[1] == [0.0] * 4


def test_text_after_the_json_value_is_not_json(spark):
    good = '[{"Vibration_1":1,"Vibration_2":2,"Vibration_3":3}]'
    values = [good, f" {good}\n", f"{good} x", good + good, f"{good}]", f"{good}}}", f"{good},1"]
    rows = [(b"k", v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    got = messages.decode(spark.createDataFrame(rows, messages.MESSAGE_SCHEMA), 1).collect()
    assert [r["reason"] for r in sorted(got, key=lambda r: r["kafka_offset"])] == [None] * 2 + ["not_json"] * 5


def test_a_filter_on_the_reason_parses_a_value_once(spark):
    found = messages.decode(_topic(spark), 4).where("reason IS NOT NULL").select("kafka_offset", "reason")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Three parses tell whether a value is whole: once to filter, once for the rows that stay.
    assert 0 < plan.count("parseJson") <= 6


def test_signs_that_look_like_line_ends(spark):
    # Made-up lines: returns and line separators in and after the fields.
    lines = ["1,2,3,4,5\r", "1,2,3,4,5\r\r", "1,2,3,4,5,a\rb", "1,2,3,4,5,a\u2028b", "1,2,3,4,5\u2028"]
    table = spark.createDataFrame([("a_0D.csv", i + 2, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r["line_no"]: r["reason"] for r in csv_lines.checked_lines(table).collect()}
    assert got == {2: None, 3: "not_numeric", 4: None, 5: None, 6: "not_numeric"}


def test_line_shorter_than_its_header(spark):
    header = "Extra,V_in,Measured_RPM,Vibration_1,Vibration_2,Vibration_3"
    rows = [("a_0D.csv", 1, header), ("a_0D.csv", 2, "9,1,2,3,4,5"), ("a_0D.csv", 3, "9,1,2,3,4")]
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert [r["V_in"] for r in csv_lines.header_rows(table).collect()] == [1.0]


def test_line_files_are_named_as_in_the_recordings(spark, scratch):
    import os

    os.makedirs(f"{scratch}/raw files/site 2")
    with open(f"{scratch}/raw files/site 2/a+b_4D.csv", "w") as file:
        file.write("1,2,3,4,5\n")
    got = csv_lines.read_line_files(spark, f"{scratch}/raw files/site 2", root=f"{scratch}/raw files").collect()
    assert [r["file_name"] for r in got] == ["site 2/a+b_4D.csv"]


def test_line_files_round_trip(spark, scratch):
    import os

    folder = os.path.join(scratch, "raw-lines")
    os.makedirs(folder)
    # Made-up recording files for the test only, one with carriage returns.
    texts = {
        "f_0D.csv": "".join(f"{i},600,0.{i},0.2,0.3\n" for i in range(2000)),
        "g_1E.CSV": "V_in,Measured_RPM\r\n1,2\r\n\r\n3,4\r\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = csv_lines.read_line_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, text in texts.items():
        want = text.split("\n")[:-1]
        mine = sorted((r["line_no"], r["line"]) for r in got if r["file_name"].endswith(name))
        assert mine == list(enumerate(want, start=1))


def test_quarantine_stream_survives_a_restart(spark, scratch):
    import os

    from shaftwatch.streaming import jobs

    topic = _topic(spark)
    root = os.path.join(scratch, "quarantine")
    src, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    topic.where("kafka_offset < 6").coalesce(1).write.parquet(src, mode="append")
    first = jobs.stream_quarantine(spark, jobs.read_topic(spark, src), sink, ckpt, 4).count()
    topic.where("kafka_offset >= 6").coalesce(1).write.parquet(src, mode="append")
    final = jobs.stream_quarantine(spark, jobs.read_topic(spark, src), sink, ckpt, 4)
    got = sorted((r["kafka_offset"], r["reason"]) for r in final.collect())
    want = sorted(
        (r["kafka_offset"], r["reason"])
        for r in messages.decode(topic, 4).where("reason IS NOT NULL").collect()
    )
    assert first == 2 and got == want


def test_inference_stream_marks_unusable_records(spark, scratch):
    import os

    from shaftwatch.streaming import jobs
    from tests.test_models import _tables

    m, p = _tables(spark)
    topic = _topic(spark)
    root = os.path.join(scratch, "inference")
    topic.coalesce(1).write.parquet(f"{root}/in")
    out = jobs.stream_inference(spark, jobs.read_topic(spark, f"{root}/in"), m, p, 1, f"{root}/out", f"{root}/ckpt")
    got = {r["kafka_offset"]: (r["status"], r["prediction"]) for r in out.collect()}
    assert all(pred == -1 for status, pred in got.values() if status == "invalid")
    assert all(pred in (0, 1) for status, pred in got.values() if status != "invalid")
    assert len(got) == len(VALUES)
    with pytest.raises(models.IncompleteModel):
        jobs.stream_inference(spark, jobs.read_topic(spark, f"{root}/in"), m, p, 2, f"{root}/out2", f"{root}/ckpt2")


def test_redeliveries_compare_whole_values(spark):
    import datetime

    from shaftwatch.operators import duplicates

    t0 = datetime.datetime(2026, 5, 1)
    # Made-up topic records: a repeat, a near repeat, two null values and a late copy.
    rows = [
        (b"a", b"[1]", "t", 0, 1, t0, 0),
        (b"a", b"[1]", "t", 1, 7, t0, 0),
        (b"a", b"[2]", "t", 0, 2, t0, 0),
        (b"b", None, "t", 0, 3, t0 + datetime.timedelta(seconds=5), 0),
        (b"b", None, "t", 2, 4, t0 + datetime.timedelta(seconds=1), 0),
    ]
    df = spark.createDataFrame(rows, messages.MESSAGE_SCHEMA)
    got = {r["key"]: r for r in duplicates.redelivered_messages(df).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"]["copies"], got["a"]["first_partition"], got["a"]["first_offset"]) == (2, 0, 1)
    assert (got["b"]["first_partition"], got["b"]["first_offset"]) == (2, 4)
    late = duplicates.late_records(df).collect()
    assert [(r["kafka_partition"], r["kafka_offset"]) for r in late] == []
