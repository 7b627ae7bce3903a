"""Parsing of analysis tasks, each a JSON object with the parameters of a session analysis."""

import json
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Used when a job is given no task: November 2019, users aged 20 to 50, pages 1 to 7.
DEFAULT_TASK = '{startDate: "2019-11-01", endDate: "2019-11-30", startAge: 20, endAge: 50, targetPageFlow: "1,2,3,4,5,6,7"}'

_STRING_OR_BARE_KEY = re.compile(r'"(?:[^"\\]|\\.)*"|([\w$]+)(?=\s*:)')


class InvalidTaskError(ValueError):
    """Raised when a task's parameters are invalid. The message gives the reason."""


class _TaskParams:
    """A task's JSON fields, read as strings. Missing, null and empty values are treated as unset."""

    def __init__(self, params: str | None):
        quoted_json = _STRING_OR_BARE_KEY.sub(
            lambda match: f'"{match[1]}"' if match[1] else match[0], params or ""
        )
        try:
            self._values = json.loads(
                quoted_json, parse_int=str, parse_float=str, parse_constant=self._refuse
            )
        except (ValueError, RecursionError) as error:
            raise InvalidTaskError(f"the parameters are not JSON: {error}") from error
        if not isinstance(self._values, dict):
            raise InvalidTaskError("the parameters are not a JSON object")

    @staticmethod
    def _refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not a number")

    def text(self, name: str) -> str | None:
        value = self._values.get(name)
        if not isinstance(value, str | None):
            raise InvalidTaskError(f"{name} is neither a string nor a number")
        return value or None

    def choices(self, name: str) -> tuple[str, ...] | None:
        raw_value = self.text(name)
        return (
            None
            if raw_value is None
            else tuple(item for item in raw_value.split(",") if item)
        )

    def day(self, name: str) -> str:
        raw_value = self.text(name) or ""
        try:
            if date.fromisoformat(raw_value).isoformat() == raw_value:
                return raw_value
        except ValueError:
            pass
        raise InvalidTaskError(
            f"{name} is not a real date written yyyy-MM-dd: {raw_value!r}"
        )

    def flow(self, name: str) -> tuple[int, ...]:
        """Parse a flow's page IDs. Empty if any is non-numeric, since skipping it would create a false transition."""
        pages = (self.text(name) or "").strip(",").split(",")
        return (
            tuple(map(int, pages))
            if all(re.fullmatch(" *[0-9]{1,18} *", page) for page in pages)
            else ()
        )

    def age(self, name: str) -> int | None:
        raw_value = self.text(name)
        if raw_value is None:
            return None
        if not re.fullmatch("[0-9]{1,9}", raw_value):
            raise InvalidTaskError(f"{name} is not written in digits: {raw_value!r}")
        return int(raw_value)


@dataclass(frozen=True)
class SessionTask:
    """The session filters for an analysis. A filter set to ``None`` is not applied."""

    dates: tuple[str, str]
    ages: tuple[int, int] | None = None
    sex: str | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[str, ...] | None = None
    page_flow: tuple[int, ...] = ()

    @classmethod
    def from_json(cls, params: str | None) -> "SessionTask":
        """Parse a task from JSON, allowing unquoted keys. The age filter applies only if both bounds are set."""
        task_params = _TaskParams(params)
        age_range = (task_params.age("startAge"), task_params.age("endAge"))
        return cls(
            dates=(task_params.day("startDate"), task_params.day("endDate")),
            ages=None if None in age_range else age_range,
            sex=task_params.text("sex"),
            professionals=task_params.choices("professionals"),
            cities=task_params.choices("cities"),
            keywords=task_params.choices("keywords"),
            category_ids=task_params.choices("categoryIds"),
            page_flow=task_params.flow("targetPageFlow"),
        )


def parse_valid_tasks(task_table: DataFrame) -> Iterator[tuple[int, SessionTask]]:
    """Yield the ID and parsed parameters of each valid task. Invalid tasks are logged and skipped."""
    for row in task_table.select("task_id", "params").toLocalIterator():
        try:
            yield row.task_id, SessionTask.from_json(row.params)
        except InvalidTaskError as error:
            log.warning("Task %s is skipped: %s", row.task_id, error)
