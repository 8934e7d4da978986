import os
import tempfile

from pitwall.sources.feeds import FEEDS, DeliveryFolder
from pitwall.sources.files import declare_raw_tables, raw_table_counts, read_delivery, scan_csv_untyped


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_csv_nulls_and_text_marker(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    # Made-up circuits rows: \N in an INT field reads as NULL, in a text field stays text.
    _write(f"{root}/circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                                   "1,ref,Name,\\N, Italy ,45.5,9.2,\\N,u\n")
    row = read_delivery(spark, FEEDS["circuits"], f"{root}/circuits.csv").collect()[0]
    assert row.alt is None and row.location == "\\N" and row.country == " Italy "


def test_json_broken_line_wrong_case_and_quoted_number(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    # Made-up constructor and result lines, one deliberately broken.
    _write(f"{root}/constructors.json", '{"constructorId": 1, "Name": "X"}\n{broken\n')
    rows = read_delivery(spark, FEEDS["constructors"], f"{root}/constructors.json").collect()
    assert rows[0].constructorId == 1 and rows[0].name is None
    assert all(v is None for v in rows[1])
    _write(f"{root}/results.json", '{"resultId": 5, "points": "2.5"}\n')
    assert read_delivery(spark, FEEDS["results"], f"{root}/results.json").collect()[0].points is None


def test_multiline_json_and_raw_tables(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    d = f"{root}/2021-03-21"
    # Made-up delivery with one row per feed.
    _write(f"{d}/circuits.csv/part-0.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                                           "1,r,n,l,c,1.0,2.0,3,u\n")
    _write(f"{d}/races.csv/part-0.csv", "raceId,year,round,circuitId,name,date,time,url\n"
                                        "9,2020,1,1,GP,2020-07-05,\\N,u\n")
    _write(f"{d}/constructors.json/part-0.json", '{"constructorId": 3, "name": "T"}\n')
    _write(f"{d}/drivers.json/part-0.json", '{"driverId": 4, "name": {"forename": "A", "surname": "B"}}\n')
    _write(f"{d}/results.json/part-0.json", '{"resultId": 7, "raceId": 9, "driverId": 4, "constructorId": 3}\n')
    _write(f"{d}/pit_stops.json/part-0.txt", '[\n{"raceId": 9, "driverId": 4, "stop": 1, "lap": 12},\n'
                                              '{"raceId": 9, "driverId": 4, "stop": 2, "lap": 30}\n]')
    _write(f"{d}/lap_times/part-0.csv", "9,4,1,1,1:30.000,90000\n9,4,2,1,1:29.000,89000\n")
    _write(f"{d}/qualifying/part-0.json", '[\n{"qualifyId": 1, "raceId": 9, "driverId": 4, "q1": ""}\n]')
    counts = {r.feed: (r.rows, r.null_ids)
              for r in raw_table_counts(spark, declare_raw_tables(spark, root, "2021-03-21", "raw_t")).collect()}
    assert counts == {"circuits": (1, 0), "races": (1, 0), "constructors": (1, 0), "drivers": (1, 0),
                      "results": (1, 0), "pit_stops": (2, 0), "lap_times": (2, 0), "qualifying": (1, 0)}
    folder = DeliveryFolder(spark, root)
    assert folder.file_dates() == ["2021-03-21"]
    assert folder.read_drop("qualifying", "2021-03-21").collect()[0].q1 == ""


def test_untyped_csv_keeps_header_as_data(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    _write(f"{root}/c.csv", 'a,b\n1,"x, y"\n')
    rows = [tuple(r) for r in scan_csv_untyped(spark, f"{root}/c.csv").collect()]
    assert rows == [("a", "b"), ("1", "x, y")]
