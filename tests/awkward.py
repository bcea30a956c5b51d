"""A small edge-case shop dataset with occasional null, malformed, duplicate or boundary values in every column.

All records, including the corrupted ones, are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import NOON, to_epoch_ms

DEVICES = ["a", "A", "a ", "", "b", "c", "d", "e", "设备", "😀", "￮", None]
USER_IDS = [1, 2, 3, 4, 5, 10, 15, 12345678901, 999, None]
CHANNELS = ["web", "Web", "app", "", None]
PAGES = ["home", "good_detail", "cart", "trade", "payment"]
CHANGED_TABLES = ["order_info", "order_detail", "user_info"] * 2 + [
    "payment_info",
    "base_province",
    "sku_info",
]
NAMES = [
    "Pro 手机",
    "PRO+ 手机壳 Prolite",
    "pro手机pro 手机 <em>",
    "Prolite 手机",
    "Ｐｒｏ 手机",
    "手冲咖啡机 Pro\n🎁",
    "轻薄 MAX 耳机 Café",
    "max_max max",
    "机 pro " * 60 + "手",
    "+++",
    "",
    None,
]
KEYWORDS = ["Pro 手机", "机手 PRO pro", "手", "max", "café", "nothing", "+", "", None]
BAD_TIMES = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2025-02-22",
    "2025/02/22 10:00:00",
    "2025-02-30 10:00:00",
]
BAD_TIMES += [
    "2025-02-22 24:00:00",
    "2025-02-22 10:00:00 ",
    "2025-2-22 10:00:00",
    "2025-02-22T10:00:00",
]
BIRTHDAYS = [
    "2005-02-28",
    "2005-03-01",
    "2004-02-29",
    "1995-02-28",
    "1995-03-01",
    "2025-02-28",
    "2025-03-01",
]
BIRTHDAYS += ["2016-01-01", "1999-02-29", "1999-1-1", "", None]
BROKEN_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    "not json",
    '{"ts":1',
    "{'ts':1}",
    '{"ts":1} {"ts":2}',
    "{}",
]

# Offsets from noon cover a few peak times and the report window boundaries; gaps straddle the jobs' time thresholds.
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0,
    3600,
    43199,
    -86400,
    -129600,
    -2116800,
    -3110400,
    475199,
    475200,
    432000,
]
GAPS_SECONDS = [
    0,
    0,
    1,
    5,
    60,
    599,
    600,
    600.001,
    1800,
    1800.001,
    3600,
    7200,
    7200.001,
    86400,
    200000,
]

LOWEST, HIGHEST = -(2**63), 2**63 - 1
ID_NAMES = {
    ("order_info", "id"): "order_id",
    ("user_info", "id"): "user_id",
    ("sku_info", "id"): "sku_id",
}
EXTREME_IDS = {
    "order_id": {101: HIGHEST, 102: LOWEST, 103: 0},
    "user_id": {3: -5, 4: HIGHEST},
    "sku_id": {3: LOWEST, 4: HIGHEST, 5: HIGHEST - 1},
}


class ShopDataGenerator:
    """Generates reproducible input tables from a random seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        """Generate the rows of every input table, keyed by table name."""
        order_times = {order_id: self._moment() for order_id in range(100, 160)}
        logs = self._stream([self._log_record() for _ in range(300)])
        return {
            "app_log": self._stream([row for _ in range(150) for row in self._visit()]),
            "ods_base_log": logs,
            "ods_base_db": self._stream([self._change_record() for _ in range(400)]),
            "order_info": self._stream([self._order(order_times) for _ in range(120)]),
            "order_detail": self._stream([self._line(order_times) for _ in range(600)]),
            "payment_info": self._stream(
                [self._payment(order_times) for _ in range(90)]
            ),
            "user_info": [
                self._user(user_id) for user_id in [*USER_IDS[:-2], 0, 20, 21]
            ],
            "sku_info": [self._sku(sku_id) for sku_id in range(1, 24)],
            "base_province": [
                self._province(province_id) for province_id in range(1, 5)
            ],
            "saved_offsets": self._offsets(logs),
            "search_words": [
                {"id": word_id, "word": word}
                for word_id, word in enumerate(["手机", *KEYWORDS])
            ],
            "item_requests": [self._request(request_id) for request_id in range(150)],
        }

    def extreme_tables(self) -> dict[str, list[dict]]:
        """Generate the input tables with extreme numeric values and with ``seq`` independent of arrival time."""
        tables = self.tables()
        for table, rows in tables.items():
            for row, seq in zip(
                rows, self.random.sample(range(-(10**6), 10**6), len(rows))
            ):
                row.update(
                    {
                        name: self._extreme(ID_NAMES.get((table, name), name), v)
                        for name, v in row.items()
                    }
                )
                row.update({"seq": seq} if "seq" in row else {})
        return tables

    def _extreme(self, column: str, value):
        if column in EXTREME_IDS:
            return EXTREME_IDS[column].get(value, value)
        if self.random.random() > 0.05:
            return value
        if column == "arrived_at":
            return self.pick(
                [
                    datetime(1971, 1, 1),
                    datetime(9999, 12, 31),
                    value - timedelta(microseconds=1),
                ]
            )
        if column == "ts":
            return self.pick([LOWEST, HIGHEST, 0, 253402300799999])
        return (
            float(self.pick(["nan", "inf", "-inf", "-0"]))
            if isinstance(value, float)
            else value
        )

    def _mostly(self, typical_value, *edge_cases):
        return typical_value if self.random.random() < 0.85 else self.pick(edge_cases)

    def _moment(self, base_time: datetime = NOON) -> datetime:
        return base_time + timedelta(seconds=self.pick(TIME_OFFSETS_SECONDS))

    def _near(self, base_time: datetime) -> datetime:
        return base_time + self.pick([1, 1, -1]) * timedelta(
            seconds=self.pick(GAPS_SECONDS)
        )

    def _amount(self) -> float | None:
        return self._mostly(self.random.randrange(10000) / 100, None, 0.0, -5.25)

    def _stream(self, rows: list[dict]) -> list[dict]:
        """Duplicate some ``rows``, then assign random partitions and non-contiguous ``seq`` values in arrival order."""
        duplicates = [
            {**row, "arrived_at": self._near(row["arrived_at"])}
            for row in rows
            if self.random.random() < 0.15
        ]
        seq, messages = 0, []
        for row in sorted(rows + duplicates, key=lambda row: row["arrived_at"]):
            seq += self.pick([1, 1, 7, 2**24])
            messages.append(
                {**row, "seq": seq, "partition_no": self.random.randrange(4)}
            )
        return messages

    def _visit(self) -> list[dict]:
        device = {
            "mid": self.pick(DEVICES),
            "ar": self.pick(["1", "2", None]),
            "vc": self.pick(["v1", "v2", None]),
        }
        event_time = self._near(self._moment())
        last_page = self._mostly(None, "", "home")
        rows = []
        for step in range(self.random.randint(1, 9)):
            page_id = self._mostly(
                self.pick([PAGES[step % 5]] * 4 + ["search", "good_detail"]),
                None,
                "",
                *PAGES,
            )
            item = self.pick(
                KEYWORDS if page_id == "search" else ["1", "2", "3", "4", "", None]
            )
            page = {
                "page_id": page_id,
                "last_page_id": last_page,
                "item": item,
                "during_time": self.pick([5, None]),
            }
            row = {
                "uid": self.pick(["1", "2", "01", "12345678901", "", None, None]),
                "ch": self.pick(CHANNELS),
                "page": self._mostly(page, None, {}),
                "ts": self._mostly(
                    to_epoch_ms(event_time),
                    None,
                    to_epoch_ms(event_time) // 1000,
                    to_epoch_ms(event_time) * 1000,
                    -1,
                    to_epoch_ms(event_time) + 10**10,
                ),
                "arrived_at": self._near(event_time),
            }
            rows.append(device | row)
            event_time = event_time + timedelta(seconds=self.pick(GAPS_SECONDS[:10]))
            last_page = page_id or "home"
        return rows

    def _log_record(self) -> dict:
        event_time = self._near(
            datetime(2025, 3, self.pick([2, 3, 3, 5]), self.pick([0, 9, 23]))
        )
        common = {
            "mid": self.pick([*DEVICES, "new", "newer", 5]),
            "uid": self.pick(["1", 2, None]),
            "ch": "web",
        }
        page = {
            "page_id": "home",
            "last_page_id": self._mostly(None, "", "cart"),
            "during_time": self.pick([5, "x"]),
        }
        fields = {
            "common": self._mostly(common, None, "text", [], {}),
            "page": self._mostly(page, None, {}, "text", [page]),
            "ts": self._mostly(
                to_epoch_ms(event_time),
                None,
                "n/a",
                str(to_epoch_ms(event_time)),
                1.5,
                -1,
                0,
                253402300799999,
                10**15,
                10**20,
            ),
        }
        return {"arrived_at": self._near(event_time), "payload": self._payload(fields)}

    def _payload(self, fields: dict) -> str | None:
        included_fields = [
            field
            for field in fields.items()
            if field[1] is not None or self.random.random() < 0.5
        ]
        self.random.shuffle(included_fields)
        payload = json.dumps(
            dict(included_fields),
            ensure_ascii=self.pick([True, False]),
            indent=self.pick([None, 1]),
        )
        return self._mostly(
            payload,
            payload[:-1],
            payload[: len(payload) // 2],
            payload + "x",
            *BROKEN_JSON,
        )

    def _change_record(self) -> dict:
        arrival_time = self._near(datetime(2025, 3, 1))
        table = self.pick(CHANGED_TABLES)
        fields = {
            "table": self._mostly(table, None, table.upper(), "comments"),
            "type": self._mostly(
                self.pick(["INSERT", "INSERT", "UPDATE"]),
                None,
                "",
                "DELETE",
                "ALTER",
                "insert",
            ),
            "pkNames": self._mostly(["id"], None, [], ["id", "other"], ["user_id"]),
            "data": self._mostly(
                [self._changed_row(table) for _ in range(self.pick([1, 1, 4]))],
                None,
                [],
                [None],
            ),
        }
        return {"arrived_at": arrival_time, "payload": self._payload(fields)}

    def _changed_row(self, table: str) -> dict:
        amount = self.pick(["1.50", "7", "-2e1", "", "x", None])
        foreign_key = self.pick(["1", "2", "3", "77", "x", None])
        create_time = self._mostly(f"2025-03-0{self.pick([1, 2])} 10:00:00", *BAD_TIMES)
        fields_by_table = {
            "order_info": {
                "order_status": self.pick(["unpaid", "paid", "done", "", None]),
                "user_id": foreign_key,
                "province_id": self.pick(["1", "2", "9", None]),
                "total_amount": amount,
                "create_time": create_time,
            },
            "order_detail": {
                "order_id": foreign_key,
                "sku_name": self.pick(NAMES),
                "split_total_amount": amount,
            },
            "payment_info": {"order_id": foreign_key},
            "user_info": {
                "gender": self.pick(["M", "F", "", None]),
                "user_level": self.pick(["1", "2"]),
                "新": "x",
            },
            "base_province": {"name": self.pick(["North", "South", None])},
            "sku_info": {"tm_name": self.pick(["b", None]), "price": amount},
        }
        row_id = self.random.randrange(1, 60 if table == "order_detail" else 7)
        row = {
            "id": self._mostly(
                str(row_id), "007", "12345678901", "1" * 19, "-1", "", None
            ),
            **fields_by_table[table],
        }
        return {
            name: value for name, value in row.items() if self.random.random() < 0.9
        }

    def _order(self, order_times: dict[int, datetime]) -> dict:
        order_id = self._mostly(self.pick(list(order_times)), 100)
        return {
            "id": order_id,
            "arrived_at": self._mostly(
                order_times[order_id], self._near(order_times[order_id])
            ),
            "user_id": self.pick(USER_IDS),
            "province_id": self.pick([1, 2, 3, 4, 9, None]),
            "total_amount": self._amount(),
            "feight_fee": self._amount(),
            "feight_fee_reduce": self._amount(),
            "create_time": self._mostly(
                str(self._mostly(order_times[order_id], self._moment())), *BAD_TIMES
            ),
            "expire_time": self._mostly(
                str(order_times[order_id] + timedelta(seconds=600)), *BAD_TIMES
            ),
        }

    def _line(self, order_times: dict[int, datetime]) -> dict:
        order_id = self._mostly(self.pick(list(order_times)[:-5]), 100, 100, 999, None)
        order_time = order_times.get(order_id, NOON)
        return {
            "id": self.random.randrange(500) * self.pick([1, 2**22]),
            "arrived_at": self._near(order_time),
            "order_id": order_id,
            "sku_id": self._mostly(
                min(self.random.randint(1, 25), self.random.randint(1, 25)), None, 1
            ),
            "sku_name": self.pick(NAMES),
            "sku_num": self.pick([1, 2, 0, -1, None]),
            "order_price": self._amount(),
            "split_total_amount": self._amount(),
            "create_time": self._mostly(str(order_time), *BAD_TIMES),
        }

    def _payment(self, order_times: dict[int, datetime]) -> dict:
        order_id = self._mostly(self.pick(list(order_times)), 100, 999, None)
        return {
            "id": self.random.randrange(120),
            "arrived_at": self._near(order_times.get(order_id, NOON)),
            "order_id": order_id,
            "payment_type": self.pick(["card", None]),
            "total_amount": self._amount(),
        }

    def _user(self, user_id: int) -> dict:
        return {
            "id": user_id,
            "nick_name": self.pick(['a "quoted"\nname 😀\\', "", None]),
            "user_level": self.pick(["1", "2", None]),
            "gender": self.pick(["M", "F", "M", "F", "m", "", None]),
            "birthday": self.pick(BIRTHDAYS),
            "create_time": self._mostly(str(self._moment()), *BAD_TIMES),
        }

    def _sku(self, sku_id: int) -> dict:
        return {
            "id": sku_id,
            "spu_id": self._mostly(sku_id // 2, None),
            "spu_name": self.pick(["p", "P", "😀", "￮", None]),
            "sku_name": self.pick(NAMES),
            "tm_name": self._mostly(self.pick("abcdefghABC"), None, ""),
            "category_name": self._mostly(self.pick([*"abcdefghijkl", "其他"]), None),
            "price": self._amount(),
        }

    def _province(self, province_id: int) -> dict:
        return {
            "id": province_id,
            "name": self.pick(["North", "South", None]),
            "area_code": self.pick(["1", "", None]),
        }

    def _offsets(self, logs: list[dict]) -> list[dict]:
        return [
            {
                "topic": topic,
                "group_id": group,
                "partition_no": partition_no,
                "next_seq": self.pick(logs)["seq"],
            }
            for topic in ("ods_base_log", "ods_base_db", "unknown")
            for group in ("dau_group", "base_db_group")
            for partition_no in (0, 1, 9)
        ]

    def _request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "endpoint": self._mostly(
                self.pick(["statsByItem", "detailByItem"]), "other"
            ),
            "item_name": self.pick(KEYWORDS),
            "item_date": self._mostly(
                self.pick(["2025-02-22", "2025-02-21"]), None, "2025-2-22", "1999-01-01"
            ),
            "t": self._mostly(self.pick(["gender", "age"]), None, "Gender"),
            "page_no": self._mostly(self.pick([1, 2, 3]), None, 0, 2**31 - 1),
            "page_size": self._mostly(self.pick([1, 7, 20]), None, -1, 2**31 - 1),
        }
