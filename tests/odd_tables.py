"""Generate small input tables with many edge cases and a hot key in a third of the rows.

All data, including the corrupted text and payloads, is synthetic.
"""

import json
import random
from urllib.parse import quote

from shutterkeep.operators.catalog import SOURCES
from shutterkeep.operators.tasks import HARVEST_START, HARVEST_STOP
from tests.support import JPEG, make_timestamp, make_dump_line, error_line

PHOTO_IDS = [0, 7, 123456789012, 123456789013, 10**18 - 1, *range(78000040, 78000090)]
TEXTS = [
    *[
        "",
        " ",
        "sea",
        "Sea  SKY",
        "sky\tsea old",
        "old sky",
        "SEA",
        "ab",
        "Éa",
        "sea sky",
    ],
    *[
        'a "b", <c> &amp;',
        "back\\slash\\n",
        "\\N",
        "two\r\nlines",
        "my video",
        "🌅" * 260,
    ],
]
TIMES = [0, HARVEST_START - 1, HARVEST_START, HARVEST_START + 599, HARVEST_START + 600]
TIMES += [HARVEST_START + 5000, HARVEST_STOP - 1, HARVEST_STOP]
FOLDERS = [
    *(f"/stage/run{number}" for number in range(24)),
    "/stage/../x",
    "/stage/a b/",
    "/",
]
ITEMS = ["album", "0", " ", "other", "lost", "new", "bare"]
FILES = [
    "a.jpg",
    "./a.jpg",
    "sub//a.jpg",
    "/stage/x.jpg",
    "é +~*%.png",
    "../up",
    "dir/",
    "/",
    "0",
]
HEADERS = [
    "item,file,mediatype,collection,title",
    '"file",item,collection[1],collection[0],subject[1],subject[0],,my_note,my--note,mediatype',
    "item[0],file,Collection,identifier",
    "item,file,mediatype,collection",
]
BAD_HEADERS = [
    "item,file,file",
    "file,title",
    "item,file,bad name",
    "item,file,[1]",
    "",
    '"item',
]
CELLS = [
    "",
    "",
    "image",
    "0",
    " ",
    '"a,b"',
    '"say ""hi"""',
    '"two\r\nlines"',
    'x"y',
    '"q"r',
    "é\v.",
]


def generate_edge_case_tables(seed):
    """Return generated rows for every input table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "photos": generator.photos(),
        "source_photos": generator.source_photos(),
        "dump_lines": generator.dump_lines(),
        "search_tasks": generator.search_tasks(),
        "search_pages": generator.with_copies(generator.search_pages()),
        "log_lines": generator.log_lines(),
        "vend_offsets": generator.vend_offsets(),
        "downloads": generator.downloads(),
        "fetched_images": generator.with_copies(generator.fetched_images()),
        "file_listing": generator.with_copies(generator.file_listing()),
        "manifests": generator.manifests(),
        "archive_items": generator.archive_items(),
    }


def _digit_path(root, digits, name):
    return f"/{root}/{'/'.join(digits)}/{name}"


class _TableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def one_of(self, *values):
        return self.random.choice(values)

    def mostly(self, value, *alternatives):
        return value if self.random.random() < 0.85 else self.one_of(*alternatives)

    def keys(self, count):
        """Return unique IDs in random order, with gaps of varying size."""
        return self.random.sample(
            [*range(count), *range(790, 830), *range(2**17, 2**17 + 9)], count
        )

    def with_copies(self, rows):
        return rows + self.random.sample(rows, 5) + [rows[0]] * (len(rows) // 2)

    def photo_id(self):
        return self.one_of(
            PHOTO_IDS[5], self.one_of(*PHOTO_IDS), self.one_of(*PHOTO_IDS)
        )

    def id_text(self):
        photo_id = self.photo_id()
        return self.mostly(
            str(photo_id),
            f"00{photo_id}",
            f" {photo_id}",
            f"{photo_id}\n",
            "",
            "-1",
            "1e3",
        )

    def license(self):
        return self.mostly(self.one_of(1, 4, 4, 7, 8), 0, 9, -1)

    def name(self, photo_id):
        edge_cases = [
            f"{photo_id}_a.jpg",
            f"0{photo_id}_a_o.jpg",
            f"{photo_id}",
            f"{photo_id}_a.JPG",
        ]
        return self.mostly(f"{photo_id}_a_o.jpg", *edge_cases, "x.png", ".jpg")

    def url(self, photo_id):
        url = f"https://img.example.com/{self.name(self.mostly(photo_id, *PHOTO_IDS))}"
        edge_cases = [
            f"{url}?a/b#c",
            f"{url}#a?b",
            url.replace("img", "video"),
            f"{url}{'é' * 130}",
        ]
        return self.mostly(
            url,
            *edge_cases,
            "",
            "https://img.example.com/..",
            f"{photo_id}_a b\t\\.jpg",
        )

    def moment(self):
        step = self.one_of(0, 1, 1.001, 600, 3600, 9000)
        return make_timestamp(step * self.one_of(0, 1, 1, 2, 4))

    def photos(self):
        rows = []
        for key in self.keys(90):
            photo_id = self.photo_id()
            stored_path = _digit_path("store", f"{photo_id:010d}", self.name(photo_id))
            text_fields = (
                self.one_of("1@Z", "1@Z", "", '<"o">'),
                self.one_of(*TEXTS),
                self.one_of(*TEXTS),
            )
            extra_fields = (
                self.moment(),
                self.one_of(None, stored_path),
                self.one_of(None, *TIMES),
            )
            rows.append(
                (
                    key,
                    photo_id,
                    self.license(),
                    self.url(photo_id),
                    *text_fields,
                    *extra_fields,
                )
            )
        return rows

    def source_photos(self):
        rows = []
        for key in self.keys(150):
            values = [
                self.mostly(self.id_text(), "\ufeff7"),
                self.license(),
                self.url(7),
            ]
            values += [self.one_of(*TEXTS) for _ in range(3)] + [self.moment()]
            values = [self.mostly(value, value, None) for value in values]
            rows.append((key, self.one_of(*SOURCES, "other"), *values))
        return rows

    def dump_lines(self):
        rows = []
        for key in self.keys(70):
            photo_id = self.id_text()
            field_overrides = {
                3: self.one_of("A+B", "%C3%A9%2B", "50%+off", "%+1"),
                5: self.one_of(*TIMES, "", "x"),
                7: self.mostly("sea", "a  b", ""),
                17: self.one_of("", "https://licenses.example.org/by/2.0/", "x"),
                21: self.mostly("a", "b", ""),
                22: self.mostly("jpg", "png", ""),
                23: self.one_of("0", "1", "1\r"),
            }
            url = self.one_of(self.url(7), f"http://img.example.com/{photo_id}_a.jpg")
            line = make_dump_line(photo_id, url, field_overrides)
            edge_cases = [line.replace("\t", "   ", 1), f"{line}\t", line[:20], ""]
            rows.append((key, self.one_of("a", "b"), self.mostly(line, *edge_cases)))
        return rows

    def search_tasks(self):
        rows = []
        for task_id in range(60):
            start = self.mostly(self.one_of(*TIMES[1:]), None, -(2**63))
            end = self.mostly(
                max(start or 0, 0) + self.one_of(599, 599, 0, -1, 9999), None
            )
            cursor = self.mostly(
                self.one_of((0, 2), (2, 3)), (0, 1), (3, 2), (1, 102), (0, 0)
            )
            prefix_fields = self.one_of(None, 4, 9), self.one_of(None, "se", "SE", "zz")
            worker = self.mostly("w", None, "")
            kind = self.one_of("term", "slice", "prefix")
            rows.append(
                (
                    task_id,
                    kind,
                    *prefix_fields,
                    start,
                    end,
                    self.one_of(None, *TEXTS),
                    worker,
                    *cursor,
                )
            )
        return rows

    def entry(self):
        fields = {
            "id": self.one_of(self.id_text(), self.photo_id()),
            "license": self.mostly(self.one_of(4, "007", "0"), "1000", 1.5),
            "url_o": self.url(7),
        }
        for name in ("owner", "ownername", "title"):
            fields[name] = self.mostly(self.one_of(*TEXTS), 2016)
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.97
        }

    def search_pages(self):
        rows = []
        for key in self.keys(110):
            entries = [self.entry() for _ in range(self.one_of(0, 1, 3))]
            result = {
                "page": self.mostly(self.one_of(1, "2", 3, 7), 0, -1, None, 10**9),
                "pages": self.one_of(0, 1, "3", 9, 10**9 - 1),
                "photo": self.mostly(entries, None, [None], [*entries, 1], {}),
            }
            body = json.dumps({"photos": result, "stat": "ok"})
            edge_cases = [
                body[:-1],
                f"{body} x",
                f"[{body}]",
                body.replace('"', "'"),
                "<html>",
                "",
                None,
            ]
            task_id = self.one_of(
                3, self.random.randrange(63), self.random.randrange(63)
            )
            rows.append(
                (
                    key,
                    task_id,
                    self.one_of("v", "w"),
                    self.moment(),
                    self.mostly(body, *edge_cases),
                )
            )
        return rows

    def log_lines(self):
        line_factories = {
            "query": self.query_line,
            "error": self.error_line,
            "journal": self.journal_line,
        }
        keyed_kinds = [
            (key, self.one_of("journal", *line_factories)) for key in self.keys(700)
        ]
        return [
            (key, kind, self.one_of(*FOLDERS[:9]), line_factories[kind]())
            for key, kind in keyed_kinds
        ]

    def query_line(self):
        prefix = self.mostly("", " ", "\v", "-", "\\", "'", " -", "}", "http", "HTTP")
        return prefix + self.one_of(*TEXTS) + self.one_of("", "", "\r", " x", " X")

    def error_line(self):
        time_of_day = self.mostly(
            f"02:{self.one_of(0, 4, 5, 10, 30):02}:0{self.one_of(0, 1)}", "24:00:00"
        )
        line = error_line(
            time_of_day,
            host=self.mostly("h", "H", "a b"),
            stage=self.mostly(self.one_of("fetch", "send"), "", "a - b", "x\ny"),
            day=self.mostly("Mar 13", "Mar  1", "Feb 29", "Feb 30"),
            zone=self.mostly("PST", "PDT", "UTC", "CET"),
        )
        return self.mostly(line, line[:40], f" {line}")

    def journal_line(self):
        file = self.one_of(*FILES)
        fields = [
            quote(file, safe=self.one_of("", "/+%")),
            self.mostly(self.one_of("4", "6"), "x"),
        ]
        fields += [self.one_of("album", *ITEMS), quote(file.rpartition("/")[2])]
        return self.mostly("U ", "U\t", "X ") + self.mostly(" ", " \t").join(fields)

    def vend_offsets(self):
        offsets = [self.one_of(1, 65, 201, 201, 401, 801, 2**17 + 3) for _ in range(14)]
        return [*zip(self.random.sample(range(99), 14), offsets), (99, 7)]

    def downloads(self):
        return [
            (
                photo_id,
                self.mostly("d", "e"),
                self.one_of(-1, -1, 0, 0, 1, 2, 5),
                self.moment(),
            )
            for photo_id in self.random.sample(PHOTO_IDS, 30)
        ]

    def fetched_images(self):
        rows = []
        for key in self.keys(140):
            photo_id = self.photo_id()
            jpeg_variant = JPEG[:4] + bytes([self.random.randrange(120)]) + JPEG[4:]
            content = self.mostly(
                self.one_of(jpeg_variant, jpeg_variant, JPEG),
                None,
                b"",
                JPEG[:-1],
                b"GIF8;",
                b"<p>",
            )
            rows.append(
                (
                    key,
                    photo_id,
                    self.url(photo_id),
                    self.mostly("d", "e"),
                    self.moment(),
                    content,
                )
            )
        return rows

    def file_listing(self):
        paths = {"/", "/stage/x.jpg", "/mirror/", "/mirror//x", "/mirrors/a.b/c"}
        for photo_id in PHOTO_IDS:
            padded_id = f"{self.mostly(photo_id, 7):011d}"
            paths.add(_digit_path("mirror", padded_id[:11], self.name(photo_id)))
            paths.add(
                _digit_path(
                    "store", f"{photo_id:010d}", self.name(self.mostly(photo_id, 5))
                )
            )
        for folder in FOLDERS[:20]:
            paths |= {
                f"{folder}/{file}" for file in ("a.jpg", "sub/a.jpg", FILES[4], "dir")
            }
        return [
            (path, self.one_of(0, 10, 10**8), self.one_of(4, 5, 6))
            for path in sorted(paths)
        ]

    def manifest_record(self, header):
        values_by_column = {"item": ["", "", "album", *ITEMS], "file": ["", *FILES]}
        column_names = [cell.strip('"').partition("[")[0] for cell in header.split(",")]
        cells = [
            self.one_of(*values_by_column.get(name, CELLS)) for name in column_names
        ]
        return ",".join(self.mostly(cells, cells[:2], [*cells, "extra"], [" ", ""], []))

    def manifests(self):
        rows = []
        for folder in FOLDERS:
            header = self.mostly(self.one_of(*HEADERS), *BAD_HEADERS)
            records = [
                self.manifest_record(header) for _ in range(self.one_of(0, 5, 12))
            ]
            content = self.one_of("\n", "\r\n", "\r").join([header, *records])
            rows.append(
                (
                    folder,
                    "metadata",
                    content + self.one_of("", "\n", '\nalbum,"cut\n""'),
                )
            )
        task_lines = [
            "item,file",
            "",
            "a,http://x",
            "a,b,https://x\r",
            "a,https://",
            "http://x",
            "video",
        ]
        for folder in ("/stage/job1", "/stage/job2", "job 3"):
            rows.append(
                (
                    folder,
                    "tasks",
                    "\n".join(self.one_of(*task_lines) for _ in range(12)),
                )
            )
        return [*rows, ("/stage/job4", "tasks", ""), ("/stage/job5", "metadata", "")]

    def archive_items(self):
        rows = []
        for item in [
            *ITEMS[:5],
            "open-0001-07",
            *(f"open-0001-{photo_id}" for photo_id in PHOTO_IDS),
        ]:
            field_names = [
                "identifier",
                "title",
                "creator",
                "licenseurl",
                "mediatype",
                "collection",
            ]
            values = [
                "sea",
                "sea",
                "",
                None,
                [],
                ["b", "a", "b"],
                ["", "a"],
                5,
                {"a": "b"},
                '["x"]',
            ]
            metadata = json.dumps({name: self.one_of(*values) for name in field_names})
            files = [
                {
                    "filename": self.mostly("a.jpg", None, "0"),
                    "stored_at": self.one_of(None, 3, 5),
                }
                for _ in range(self.one_of(0, 2, 3))
            ]
            edge_cases = ["{}", "[]", "null", metadata[:-1], f"{metadata}}}", None]
            rows.append(
                (
                    item,
                    self.mostly(metadata, *edge_cases),
                    self.mostly(files, None, [None]),
                )
            )
        return rows
