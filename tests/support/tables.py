"""Small synthetic source tables that cover the edge cases their schemas allow."""

import random
import uuid
from datetime import datetime, timedelta
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sheetmart.schema import PROFILE_CATEGORIES, REVENUE_CATEGORIES

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
REVENUE_SCHEMA = {
    "row_id": LONG,
    "transaction_id": DOUBLE,
    "user_id": LONG,
    "date": TIME,
}
REVENUE_SCHEMA |= {"price_pkr": DOUBLE, **dict.fromkeys(REVENUE_CATEGORIES, TEXT)}
REVENUE_SCHEMA |= {"remarks": TEXT, "loaded_at": TIME}
PROFILE_SCHEMA = {
    "row_id": LONG,
    "user_id": LONG,
    **dict.fromkeys(PROFILE_CATEGORIES, TEXT),
}
PROFILE_SCHEMA |= {"session_duration_min": DOUBLE, "remarks": TEXT, "loaded_at": TIME}
OUTLET_SCHEMA = {"row_id": LONG, "transaction_id": TEXT, "user_id": LONG, "date": TEXT}
OUTLET_SCHEMA |= {"price_pkr": DOUBLE, "product_category": TEXT, "revenue_model": TEXT}
OUTLET_SCHEMA |= {
    "payment_status": pa.int32(),
    "region": TEXT,
    "session_duration_min": DOUBLE,
}
WORKBOOK_SCHEMA = {"workbook_id": LONG, "path": TEXT, "kind": TEXT, "loaded_at": TIME}
SCHEMAS = {
    "revenue_rows": REVENUE_SCHEMA,
    "user_profiles": PROFILE_SCHEMA,
    "outlet_revenue": OUTLET_SCHEMA,
    "revenue_updates": {"update_id": LONG, **REVENUE_SCHEMA},
    "profile_updates": {"update_id": LONG, **PROFILE_SCHEMA},
    "workbooks": {**WORKBOOK_SCHEMA, "content": pa.binary()},
}

START_TIME = datetime(2024, 1, 29)
EDGE_CASE_TEXTS = [
    None,
    None,
    "Unknown",
    "unknown",
    "",
    " ",
    "Vidéo",
    "Vidéo",
    " VIDÉO ",
    "a\tb",
]
EDGE_CASE_TEXTS += ["A  b", "ریاضی", "\U0001f4da", "～", "it's `x`.y"]
EDGE_CASE_IDS = [
    None,
    "7",
    " 012 ",
    "+8",
    "-9",
    "",
    " ",
    "T1",
    "1.5",
    "1.0",
    "1E3",
    "5\n",
    "\t5",
    "٣",
]
EDGE_CASE_IDS += [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "4"]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Append each table's rows as a new Parquet file under `folder` and return the folder path."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
        pq.write_table(
            table, folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def make_purchase(
    row_id: int, user_id: int | None = 1, price: float | None = 100.0, **overrides
) -> dict:
    """Build a revenue row whose default values pass cleaning."""
    keys = {
        "row_id": row_id,
        "transaction_id": float(row_id),
        "user_id": user_id,
        "date": START_TIME,
    }
    return {**keys, "price_pkr": price, "loaded_at": START_TIME, **overrides}


def make_profile(
    row_id: int, user_id: int | None = 1, minutes: float | None = 30.0, **overrides
) -> dict:
    """Build a profile row whose categorical attributes are unset unless given in `overrides`."""
    keys = {"row_id": row_id, "user_id": user_id}
    return {
        **keys,
        "session_duration_min": minutes,
        "loaded_at": START_TIME,
        **overrides,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate skewed tables: user 1 has about a third of purchases, user 2 a third of profiles."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        days = rng.randrange(70)
        micros = choice([0, 0, 1, 86_399_999_999])
        return START_TIME + timedelta(days=days, microseconds=micros)

    def random_user_id(hot_key: int) -> int | None:
        return (
            hot_key
            if rng.random() < 1 / 3
            else choice([None, None, 0, -5, 2**62, *range(1, 90)])
        )

    def random_price() -> float | None:
        return choice(
            [None, nan, 0.0, -0.0, 0.1, -250.0, 1e7, round(rng.uniform(1, 900), 2)]
        )

    def random_duration() -> float | None:
        return choice([None, nan, 0.0, -3.0, 30.0, 45.5, round(rng.uniform(1, 200), 1)])

    def make_revenue_row(row_id: int) -> dict:
        transaction_id = choice(
            [None, nan, -1.9, 7.0, 7.9, *map(float, rng.sample(range(500), 9))]
        )
        text_fields = {
            name: choice(EDGE_CASE_TEXTS) for name in (*REVENUE_CATEGORIES, "remarks")
        }
        if rng.random() < 0.03:
            text_fields["product_category"] = f"only {row_id}"
        date = random_timestamp() if rng.random() < 0.9 else None
        overrides = {
            "transaction_id": transaction_id,
            "date": date,
            "loaded_at": random_timestamp(),
            **text_fields,
        }
        return make_purchase(row_id, random_user_id(1), random_price(), **overrides)

    def make_profile_row(row_id: int) -> dict:
        text_fields = {
            name: choice(EDGE_CASE_TEXTS) for name in (*PROFILE_CATEGORIES, "remarks")
        }
        return make_profile(
            row_id,
            random_user_id(2),
            random_duration(),
            loaded_at=random_timestamp(),
            **text_fields,
        )

    def make_outlet_row(row_id: int) -> dict:
        raw_fields = {
            "transaction_id": choice(EDGE_CASE_IDS),
            "date": choice([None, " ", "now", "09/03/2025"]),
        }
        outlet_fields = {
            "payment_status": choice([None, 10, 90]),
            "region": choice(EDGE_CASE_TEXTS),
        }
        return (
            make_revenue_row(row_id)
            | raw_fields
            | outlet_fields
            | {"session_duration_min": random_duration()}
        )

    def generate_updates(rows: list[dict], make_row) -> list[dict]:
        ids = sorted(row["row_id"] for row in rows)
        target_ids = (
            ids[:12] + rng.choices(ids, k=len(ids) // 3) + [0, 0, 1, ids[-1] + 1]
        )
        updates = [
            (
                {"row_id": row_id, "loaded_at": random_timestamp()}
                if rng.random() < 0.2
                else make_row(row_id)
            )
            for row_id in target_ids
        ]
        updates = [
            {**row, "update_id": update_id} for update_id, row in enumerate(updates)
        ]
        return rng.sample(updates + updates[::4], len(updates) + len(updates[::4]))

    def random_row_ids(count: int) -> list[int]:
        return rng.sample(range(2, 2**60), count)

    revenue = [make_revenue_row(row_id) for row_id in random_row_ids(400)]
    profiles = [make_profile_row(row_id) for row_id in random_row_ids(150)]
    return {
        "revenue_rows": revenue,
        "user_profiles": profiles,
        "outlet_revenue": [make_outlet_row(row_id) for row_id in random_row_ids(200)],
        "revenue_updates": generate_updates(revenue, make_revenue_row),
        "profile_updates": generate_updates(profiles, make_profile_row),
    }
