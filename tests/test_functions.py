"""Test column expressions against hand-computed expected values."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from shutterkeep.functions import (
    columns,
    encoding,
    images,
    layout,
    licenses,
    text,
    times,
    urls,
)
from shutterkeep.functions.json_text import parse_json_strictly
from tests.support import JPEG, make_timestamp

CASES = {
    "to_number": (
        text.to_number,
        {
            "007": 7,
            "9" * 18: 10**18 - 1,
            "1" * 19: None,
            " 7": None,
            "7\n": None,
            "٧": None,
            "": None,
        },
    ),
    "is_blank": (
        text.is_blank,
        {"": True, " \t\n\v\f\r": True, "\xa0": False, " a": False},
    ),
    "strip": (text.strip, {"\v a  b\r\n": "a  b", "\xa0a": "\xa0a"}),
    "words": (
        text.distinct_words,
        {" Sea\tSKY sea, É ": ["sea", "sea,", "sky", "é"], " ": []},
    ),
    "floor_divide": (
        partial(columns.floor_divide, divisor=200),
        {-1: -1, 0: 0, 199: 0, 200: 1, 2**62 + 95: (2**62 + 95) // 200},
    ),
    "ceil_divide": (
        partial(columns.ceil_divide, divisor=500),
        {0: 0, 1: 1, 500: 1, 501: 2},
    ),
    "escape_html": (
        encoding.escape_html,
        {"<a> \"b\" &amp; 'c'": "&lt;a&gt; &quot;b&quot; &amp;amp; 'c'"},
    ),
    "csv_record": (
        lambda field: encoding.csv_record(field, field),
        {' a,"b"': '" a,""b"""," a,""b"""', "": ",", None: ","},
    ),
    "percent_encode": (
        encoding.percent_encode,
        {"a b+~*/é%7E": "a%20b%2B~%2A%2F%C3%A9%257E"},
    ),
    "percent_decode": (
        encoding.percent_decode,
        {"a+b%20%c3%A9": "a+b é", "50%_%20": "50%_%20", "%+1": "%+1", "%FF": "�"},
    ),
    "form_decode": (
        partial(encoding.percent_decode, plus_is_space=True),
        {"a+%2B": "a +", "+%": "+%"},
    ),
    "header_value": (
        encoding.header_value,
        {"é ü.": "é ü.", "A_1\vé.": "uri(A_1%0a%c3%a9%2e)", "\t": "uri(%09)"},
    ),
    "file_name": (
        urls.file_name,
        {
            "http://h/a/b c.jpg?x/y": "b c.jpg",
            "http://h/a#b/c?d": "a",
            "http://h/": "",
            "bare": "bare",
        },
    ),
    "name_number": (
        urls.name_number,
        {"042_a_o.jpg": 42, "42": 42, "42.jpg": None, "_a": None},
    ),
    "extension": (urls.extension, {"a.b.JPG": "jpg", "a": "", "a.": ""}),
    "is_writable_name": (
        urls.is_writable_name,
        {"": False, "..": False, "...": True, "a" * 255: True, "é" * 128: False},
    ),
    "original_form": (
        lambda url: urls.original_form(urls.original_form(url)),
        {"a.jpg": "a_o.jpg", "a.JPG": "a.JPG", "axjpg": "axjpg", "a.jpg\n": "a.jpg\n"},
    ),
    "mirror_path": (
        layout.mirror_path,
        {
            "78000042_a": "/mirror/0/0/0/7/8/0/0/0/0/4/2/78000042_a",
            "123456789012": "/mirror/1/2/3/4/5/6/7/8/9/0/1/123456789012",
            "x": None,
        },
    ),
    "store_path": (
        lambda photo_id: layout.store_path(photo_id, F.lit("f")),
        {
            78000042: "/store/0/0/7/8/0/0/0/0/4/2/f",
            123456789012: "/store/1/2/3/4/5/6/7/8/9/0/1/2/f",
        },
    ),
    "numbered_path": (
        layout.numbered_path,
        {
            1234567: "0/001/234/567",
            **{n: layout.format_numbered_path(n) for n in (0, -5, 10**12)},
        },
    ),
    "resolve_path": (
        lambda file: layout.resolve_path(F.lit("/run/"), file),
        {
            "./a//b/./": "/run/a/b",
            "/x/.y": "/x/.y",
            "../a": "/run/../a",
            "/.": "/",
            "/": "/",
        },
    ),
    "output_folder": (
        layout.output_folder,
        {
            "/stage/run.1 é/50%": "/stage/run.1 é/50%",
            "/a/../urls.txt/": "/a/%=%2E%2E/%=urls%2Etxt/%=",
            "a/%=": "/%./a/%=%25%3D",
            "": "",
        },
    ),
    "work_folder": (
        lambda folder: layout.work_folder(layout.output_folder(folder)),
        {
            name: name
            for name in ("", "..", "/a//\0/%+b", "/%./x", "/" + "é." * 300, "/a" * 50)
        },
    ),
    "license_url": (
        licenses.license_url,
        {0: "", 4: "https://licenses.example.org/by/2.0/", 9: None, -1: None},
    ),
    "license_code": (
        licenses.license_code,
        {"https://licenses.example.org/government/": 8, "": None, "x": None},
    ),
    "image_format": (
        images.image_format,
        {JPEG: "jpg", b"GIF89a": "gif", b"<html>": None},
    ),
    "is_whole_image": (
        images.is_whole_image,
        {JPEG: True, JPEG + b";": False, b"": None},
    ),
    "parse_json_strictly": (
        partial(parse_json_strictly, schema="map<string, int>"),
        {
            ' {"a": 1}\n': {"a": 1},
            **dict.fromkeys(
                ['{"a": 1', '{"a": 1} x', "{},{}", "{'a': 1}", '{"a": "b"}', "[]", ""]
            ),
        },
    ),
    "utc_text": (
        times.utc_text,
        {make_timestamp(9600.9): "2016-03-13 02:30:00", None: None},
    ),
    "utc_day": (
        lambda timestamp: times.utc_day(timestamp).cast("string"),
        {make_timestamp(599): "2016-03-12", make_timestamp(600): "2016-03-13"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(stressed, name):
    expression, expected = CASES[name]
    input_df = stressed.createDataFrame([(value,) for value in expected], ["value"])
    results = input_df.select(expression(F.col("value"))).collect()
    assert dict(zip(expected, (row[0] for row in results))) == expected
