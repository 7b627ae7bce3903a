"""Helpers for building small input tables in tests."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NOON = datetime(2019, 11, 26, 12)


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling missing columns with null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def write_input_tables(
    folder: Path, base_dir: Path | None = None, **tables: list[dict]
) -> str:
    """Write every input table to ``folder`` as Parquet, appending the given rows to any read from ``base_dir``."""
    for name in SCHEMAS:
        table = to_arrow_table(name, tables.get(name, []))
        if base_dir:
            table = pa.concat_tables(
                [
                    pq.read_table(base_dir / f"{name}.parquet", schema=table.schema),
                    table,
                ]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def at(seconds: float) -> datetime:
    """Return ``NOON`` offset by the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def action(
    session_id: str | None, user_id: int, time: datetime | str | None, **columns
) -> dict:
    """Build a user action row that defaults to a page view. ``columns`` adds or overrides fields."""
    action_time = (
        f"{time:%Y-%m-%d} {time.hour}:{time:%M:%S}"
        if isinstance(time, datetime)
        else time
    )
    return {
        "action_date": f"{time if isinstance(time, datetime) else NOON:%Y-%m-%d}",
        "user_id": user_id,
        "session_id": session_id,
        "page_id": 1,
        "action_time": action_time,
        "click_category_id": -1,
        "click_product_id": -1,
        "city_id": 1,
    } | columns


def ad_click(
    msg_id: int, user_id: int | None, adid: int | None, time: datetime, **columns
) -> dict:
    """Build an ad click row whose arrival time defaults to its event time. ``columns`` adds or overrides fields."""
    click_ms = round(time.replace(tzinfo=UTC).timestamp() * 1000)
    return {
        "msg_id": msg_id,
        "arrived_at": time,
        "click_ms": click_ms,
        "user_id": user_id,
        "adid": adid,
    } | columns


def message(
    msg_id: int, raw_line: str | None, time: datetime = NOON, topic: str = "words"
) -> dict:
    return {"msg_id": msg_id, "topic": topic, "arrived_at": time, "raw_line": raw_line}


def file_lines(lines: list[str | None], first_id: int = 0, **columns) -> list[dict]:
    return [
        {"line_id": line_id, "raw_line": line} | columns
        for line_id, line in enumerate(lines, first_id)
    ]
