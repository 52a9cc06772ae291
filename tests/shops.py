"""Builders for small test data directories. All IDs, sites and products are synthetic."""

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from comeback.sources.schemas import SCHEMAS

DAY = 86_400
START_TIME = 1_494_720_000


def product(name, category=None, quantity=None, micros=None):
    return {
        "v2productname": name,
        "v2productcategory": category,
        "productquantity": quantity,
        "localproductrevenue": micros,
    }


def hit(action_type, products=()):
    product_list = None if products is None else list(products)
    return {"ecommerceaction": {"action_type": action_type}, "product": product_list}


def session(
    visitor, visit=1, date="20170101", *, hits=("0",), start=START_TIME, **fields
):
    """Build a session row, a first visit unless `newvisits` is overridden. Hits may be action type strings."""
    totals_fields = ("transactions", "bounces", "timeonsite", "pageviews")
    return {
        "fullvisitorid": visitor,
        "visitid": visit,
        "visitstarttime": start,
        "date": date,
        "channelgrouping": fields.get("channel", "Direct"),
        "totals": {"newvisits": fields.get("newvisits", 1)}
        | {n: fields.get(n) for n in totals_fields},
        "trafficsource": {name: fields.get(name) for name in ("source", "medium")},
        "device": {"devicecategory": fields.get("device", "desktop")},
        "geonetwork": {"country": fields.get("country")},
        "hits": (
            None
            if hits is None
            else [hit(h) if isinstance(h, str) else h for h in hits]
        ),
    }


def make_return_purchase(visitor, visit=2, date="20170715", **fields):
    return session(
        visitor, visit, date, **{"newvisits": None, "transactions": 1} | fields
    )


def epoch_to_datetime(seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def update(update_id, day_offset, visit):
    return {
        "update_id": update_id,
        "received_at": epoch_to_datetime(START_TIME + day_offset * DAY),
        **visit,
    }


def write(data_dir, **tables):
    """Append one Parquet file to each given table in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(SCHEMAS[name], timestamp_utc=False)
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


_TEXTS = [
    None,
    "",
    "a",
    "A",
    " a",
    "\u00e9",
    "e\u0301",
    "\uffff",
    "\U0001f600",
    "x=y",
    "it's",
]
_ACTIONS = [
    *"0123456" * 3,
    "9",
    "10",
    "06",
    "",
    " 6",
    "6\n",
    "-1",
    "\u0663",
    "1234567890",
    None,
]
_DATES = [
    *[
        "20160731",
        "20160801",
        "20161231",
        "20170101",
        "20170228",
        "20170430",
        "20170501",
    ]
    * 2,
    *["20170630", "20170701", "20170801", "20170802"] * 2,
    *[
        "20170231",
        "20161300",
        "2017-03-05",
        "201705011",
        "20170501\n",
        "2017",
        "",
        None,
    ],
]
# Start times fall on and next to hour, day and 30-day window boundaries.
_START_TIMES = [
    *(
        START_TIME + day * DAY + s
        for day in (0, 1, 29, 30, 31, 60)
        for s in (-1, 0, 1, 3599, 3600)
    ),
    *[-1, 0, -30 * DAY, None],
]
_VISITORS = [
    *["kiosk"] * 40,
    *map(str, range(70)),
    "01",
    "",
    "\uffff",
    "\U0001f600",
    None,
]
_SCORES = [None, -1, float("nan"), 1.5, 0, 1, 0.3, 0.5]
_LOGGED_VISITS = [
    {"fullvisitorid": visitor, "visitid": visit}
    for visitor in ("kiosk", "1", "01", "")
    for visit in range(6)
]


def make_messy_tables(seed=7):
    """Generate tables with nulls, duplicates, look-alike strings and key skew (one ID on a third of the rows)."""
    generator = _MessyDataGenerator(seed)
    return {
        "web_sessions": generator.with_copies(generator.session() for _ in range(600)),
        "session_updates": generator.with_copies(map(generator.update, range(300))),
        "visit_log": generator.with_copies(generator.visit_log()),
        "hit_log": generator.with_copies(generator.hit_log()),
        "product_log": generator.with_copies(generator.product_log()),
        "outside_scores": generator.with_copies(generator.scores()),
    }


class _MessyDataGenerator:
    def __init__(self, seed):
        self.pick = random.Random(seed).choice

    def with_copies(self, rows):
        rows = list(rows)
        return rows + [self.pick(rows) for _ in range(len(rows) // 6)]

    def list_of(self, factory, max_length):
        count = self.pick([None, *range(max_length + 1)])
        return None if count is None else [factory() for _ in range(count)]

    def product(self):
        pick = self.pick
        micros = pick([None, None, 0, 5_000, 1_005_000, -2_505_000, 12_500_000])
        return product(pick(_TEXTS), pick(_TEXTS[:3]), pick([None, 0, 1, 3]), micros)

    def hit(self):
        products = self.list_of(lambda: self.pick([self.product()] * 9 + [None]), 3)
        complete_hit = hit(self.pick(_ACTIONS), products)
        return self.pick(
            [complete_hit] * 18 + [complete_hit | {"ecommerceaction": None}, None]
        )

    def session(self):
        pick = self.pick
        row = session(
            pick(_VISITORS),
            pick([1, 2, 3, 11, 12, 23, -1, None]),
            pick(_DATES),
            hits=self.list_of(self.hit, 5),
            start=pick(_START_TIMES),
            newvisits=pick([1, 1, 1, None, None, 0]),
            transactions=pick([None] * 5 + [0, 1, 2]),
            bounces=pick([None, 1]),
            timeonsite=pick([None, 0, 59, 60, 500, -1]),
            pageviews=pick([None, 1, 2, 9]),
            **{name: pick(_TEXTS) for name in ("source", "country")},
            **{name: pick(_TEXTS[:4]) for name in ("medium", "channel", "device")},
        )
        struct_columns = ["totals", "trafficsource", "device", "geonetwork"]
        return row | {name: None for name in struct_columns if pick(range(20)) == 0}

    def update(self, update_id):
        visitor_override = self.pick([{}, {}, {"fullvisitorid": f"new{update_id % 9}"}])
        return update(
            update_id, self.pick([0, 1, 250, 500]), self.session() | visitor_override
        )

    def visit_log(self):
        for visit in _LOGGED_VISITS:
            if self.pick(range(5)):
                yield visit | {
                    "date": self.pick(_DATES),
                    "pageviews": self.pick([None, 2]),
                }

    def hit_log(self):
        for visit, hit_number in itertools.product(_LOGGED_VISITS, (10, 2, 1, 7)):
            if visit["visitid"] and self.pick(range(4)):
                hit_time = epoch_to_datetime(
                    START_TIME + self.pick(range(10**7)) / 1000
                )
                action_type = self.pick(_ACTIONS)
                yield visit | {
                    "hitnumber": hit_number,
                    "hit_time": hit_time,
                    "action_type": action_type,
                }

    def product_log(self):
        for visit, hit_number, line_number in itertools.product(
            _LOGGED_VISITS, (10, 2, 3), (11, 2, 1)
        ):
            if self.pick(range(2)):
                yield visit | {
                    "hitnumber": hit_number,
                    "linenumber": line_number,
                } | self.product()

    def scores(self):
        for visitor in sorted({*_VISITORS, "stranger"} - {None}):
            visits = range(60) if visitor == "kiosk" else (1, 12)
            for visit, model in itertools.product(
                visits, ("scorer_1", "scorer_2", "scorer_3")
            ):
                yield {
                    "fullvisitorid": visitor,
                    "visitid": visit,
                    "model": model,
                    "score": self.pick(
                        _SCORES + [0.07, self.pick(range(1000)) / 1000] * 6
                    ),
                    "scored_at": epoch_to_datetime(
                        self.pick(_START_TIMES[:-1]) + self.pick([0, 0, 0.5])
                    ),
                }
