"""Generate small edge-case versions of all tables. All values are synthetic.

The data is skewed: one product and one reviewer each account for a third of the rows. Keys collide,
differ only in case or whitespace, or sort differently in UTF-16 than by code point. Timestamps fall
on month boundaries and in the hours skipped or repeated by daylight saving time transitions.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")

_ASINS = ["c", "bc", "", "p1 ", "p1", "～", "\U0001f3ac", *[f"P{n}" for n in range(25)]]
_REVIEWERS = ["a", "ab", "AB", "", " r1", "RØ", *[f"R{n}" for n in range(60)]]
_STARS = [1.0, 2.0, 3.0, 4.0, 5.0] * 6 + [3.5, 4.3, 0.0, 10.0, NAN, INF]
_MONTH_ENDS = [1704067199, 1704067200, 1706745599, 1706745600]
_DST_TRANSITIONS = [1699164000, 1678588200]
_EDGE_TIMES = [*_MONTH_ENDS, *_DST_TRANSITIONS, 0, 9999999999]
_BAD_TIMES = [
    "",
    "-5",
    " 1704067200",
    "1704067200\n",
    "1704067200000",
    "1.5",
    "soon",
    "１",
]
_TEXTS = [
    None,
    "",
    "Film",
    "film",
    "Film ",
    'a "b"\nc',
    "\U0001f3ac" * 256,
    "x" * 257,
    "y" * 1001,
]
_PRICES = [None, 0.0, 9.99, 10.0, 25.0, 50.0, 12.5, 12.5, 12.5, -1.0, NAN, INF]
_BAD_LINES = [
    None,
    "",
    "x",
    ",",
    "a,b",
    "a,b,5,",
    "a,b,5,,,",
    ",b,5,1",
    "a,b,nan,1",
    "a,b,5,,x",
]
_IMPOSSIBLE_DATES = [
    "2023-02-30 00:00:00",
    "55912-04-18 08:00:00",
    "2023-01-05 24:00:00",
]
_BAD_DATES = [None, *_IMPOSSIBLE_DATES, "2023-1-5"]
_BAD_JSON = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"asin": null}',
    '{"asin": "P1"',
    '{"asin": "P1"} x',
]
_STREAM_START = dt.datetime(2023, 11, 5, 5, 45, tzinfo=dt.timezone.utc)


class _EdgeCaseGenerator(random.Random):
    def rarely(self, default, edge_values, probability=0.08):
        return self.choice(edge_values) if self.random() < probability else default

    def asin(self) -> str:
        return self.rarely(self.choice(_ASINS), ["P0"], 1 / 3)

    def pair(self) -> tuple[str, str]:
        default = self.rarely(self.choice(_REVIEWERS), ["R0"], 1 / 3), self.asin()
        return self.rarely(
            default, [("a", "bc"), ("ab", "c"), ("R1", "p1"), ("R1", "p1 ")]
        )

    def seconds(self) -> int:
        return self.rarely(
            1_696_118_400 + 43_200 * self.randrange(250), _EDGE_TIMES[:-1]
        )

    def time_text(self) -> str:
        return self.rarely(
            str(self.seconds()), [*_BAD_TIMES, "0000000001", str(_EDGE_TIMES[-1])]
        )

    def instant(self) -> dt.datetime:
        return dt.datetime.fromtimestamp(self.seconds(), dt.timezone.utc)

    def product_fields(self) -> dict:
        texts = {
            name: self.choice(_TEXTS) for name in ("title", "description", "im_url")
        }
        return {
            **texts,
            "price": self.choice(_PRICES),
            "brand": self.choice([None, "A", "B"]),
        }

    def review(self) -> dict:
        reviewer, asin = self.pair()
        keys = {"id": reviewer + asin, "reviewer_id": reviewer, "asin": asin}
        return {**keys, "overall": self.choice(_STARS), **self.product_fields()}

    def json_record(self) -> dict:
        fields = {
            "title": self.choice([*_TEXTS, 1917, True, {"a": [1, 2]}]),
            "price": self.choice([None, 3, 7.25, "7.99", "n/a", -2.5]),
            "imUrl": "https://img.example/1.jpg",
            "related": {"also_bought": ["P1"]},
            "Title": ["other"],
        }
        return {"asin": self.asin(), **dict(self.sample(sorted(fields.items()), 3))}

    def ratings(self) -> list[dict]:
        rows = []
        for _ in range(900):
            values = [*self.pair(), self.choice(_STARS), self.time_text()]
            rows.append([self.rarely(value, [None], 0.02) for value in values])
        rows += [[f"S{n}", "P3", 5.0, "1705000000"] for n in range(12)]
        rows += [["R5", "P5", 2.0, "1704100000"]] * 200
        dense_pairs = [
            (f"R{n}", f"P{p}") for n in range(10, 16) for p in range(10, 16) if n != p
        ]
        rows += [
            [*pair, float(1 + n % 5), "1700000000"]
            for n, pair in enumerate(dense_pairs)
        ]
        return [
            dict(zip(("reviewer_id", "asin", "overall", "unix_review_time"), r))
            for r in rows
        ]

    def rating_messages(self) -> list[dict]:
        rows = []
        arrived_at = _STREAM_START
        lines = ["R0,P0,5,1704100000"]
        for i in range(700):
            arrived_at += dt.timedelta(
                seconds=self.rarely(self.choice([0, 0.5, 2]), [300, 301], 0.01)
            )
            stars = self.rarely(
                self.randint(1, 5), ["NaN", " 4.5d", "0x1p1", "10", "-Infinity"]
            )
            line = ",".join([*self.pair(), str(stars), self.time_text()])
            lines.append(
                self.rarely(self.rarely(line, _BAD_LINES), [lines[0], *lines[-3:]], 0.3)
            )
            topic_partition = {
                "topic": self.choice("xxy"),
                "partition_id": self.choice([0, 0, 1]),
            }
            id_fields = {"msg_id": 7 * i, "msg_offset": 2**32 + 2 * i}
            rows.append(
                {
                    **topic_partition,
                    **id_fields,
                    "arrived_at": arrived_at,
                    "raw_line": lines[-1],
                }
            )
        return rows

    def offset_commits(self) -> list[dict]:
        return [
            {
                "commit_id": i,
                "consumer_group": self.choice(
                    ["table-loader", "Table-Loader", "audit"]
                ),
                "topic": self.choice("xxyz"),
                "partition_id": self.choice([0, 1]),
                "next_offset": 2**32 + self.randrange(-200, 1600),
                "committed_at": _STREAM_START,
            }
            for i in range(20)
        ]

    def product_meta(self) -> list[dict]:
        def make_links(max_count: int) -> list | None:
            count = self.randint(0, max_count)
            targets = [self.rarely(self.asin(), [None, "gone"]) for _ in range(count)]
            return self.rarely(targets, [None])

        def make_related() -> dict | None:
            return self.rarely(
                {"also_bought": make_links(5), "bought_together": make_links(1)}, [None]
            )

        category_paths = [
            None,
            [],
            [None, ["Film"]],
            [["Film", "Drama", None], ["Film"]],
            [["TV", "Drama"]],
        ]
        return [
            {
                "record_no": i,
                "asin": self.rarely(self.asin(), [None, "c", "bc"], 0.15),
                "categories": self.choice(category_paths),
                "related": make_related(),
                **self.product_fields(),
            }
            for i in range(70)
        ]

    def metadata_files(self) -> list[dict]:
        def make_json_line() -> str:
            return self.rarely(json.dumps(self.json_record()), _BAD_JSON[1:], 0.3)

        files = [
            ("array", json.dumps([self.json_record() for _ in range(4)], indent=1))
        ] * 2
        files += [
            ("lines", newline.join(make_json_line() for _ in range(12)))
            for newline in ("\n", "\r\n")
        ]
        malformed = [
            *_BAD_JSON,
            '[{"asin": "P1"}, 5]',
            '[{"asin": "P1"}, null]',
            '{"asin": "P1"}',
        ]
        files += [
            (layout, body)
            for layout in ("array", "lines", "other")
            for body in malformed
        ]
        return [
            {"file_id": n, "layout": f[0], "body": f[1]} for n, f in enumerate(files)
        ]

    def metadata_updates(self) -> list[dict]:
        return [
            {
                "update_no": i,
                "changed_at": _STREAM_START
                + dt.timedelta(minutes=self.randrange(-10, 50)),
                "json_line": self.rarely(
                    json.dumps(self.json_record()), _BAD_JSON, 0.2
                ),
            }
            for i in range(90)
        ]

    def stored_reviews(self) -> list[dict]:
        reviews = [
            {**self.review(), "review_date_time": self.instant()} for _ in range(200)
        ]
        return list(
            {
                review["id"]: review for review in reviews if review["id"] != "abc"
            }.values()
        )

    def staged_reviews(self) -> list[dict]:
        return [
            {
                "stage_no": i,
                "batch_no": self.choice([1, 2, 4]),
                "review_date_time": self.rarely(
                    f"{self.instant():%Y-%m-%d %H:%M:%S}", _BAD_DATES
                ),
                **self.review(),
            }
            for i in range(250)
        ]

    def review_documents(self) -> list[dict]:
        rows = []
        for i in range(250):
            time_format = self.choice(["", " %H:%M:%S", " %H:%M:%S.250"])
            date = self.instant().strftime(
                self.choice(["%Y-%m-%d", "%Y/%m/%d"]) + time_format
            )
            date = self.rarely(
                date, [*_BAD_DATES, "20231105", "-1", "1699164000123"], 0.2
            )
            full_doc = {**self.review(), "review_date_time": date}
            partial_doc = {
                name: self.rarely(value, [None]) for name, value in full_doc.items()
            }
            rows.append({"request_no": i, **partial_doc})
        return rows


TABLES = (
    "ratings",
    "rating_messages",
    "offset_commits",
    "product_meta",
    "metadata_files",
    "metadata_updates",
    "stored_reviews",
    "staged_reviews",
    "review_documents",
)


def write_edge_case_tables(output_dir: Path, like: str, empty: bool = False) -> str:
    """Write each table in random order to three Parquet files, using its schema from ``like``."""
    generator = _EdgeCaseGenerator(7)
    for name in TABLES:
        schema = pq.ParquetDataset(f"{like}/{name}.parquet").schema
        rows = [] if empty else getattr(generator, name)()
        generator.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], schema)
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)
