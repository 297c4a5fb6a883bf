"""Options that control which documents a ledger includes and how they are presented."""

from __future__ import annotations

import re
import warnings
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.operators.joins import filter_by_membership

# Default company and reporting dates for jobs.
HEAD_OFFICE = 100
PERIOD_END = "30/09/2024"
PREVIOUS_PERIOD_END = "31/08/2024"
QUARTER_START = "01/07/2024"

Moment = str | date | datetime


class Locality(IntEnum):
    """Which vendors to include, based on whether their country matches the company's."""

    ALL = 0
    DOMESTIC = 1
    FOREIGN = 2


class Currency(IntEnum):
    """Which of the company's two currencies amounts are reported in."""

    LOCAL = 0
    FOREIGN = 1


class DateMode(IntEnum):
    """Which of a document's three dates is compared with the cut-off."""

    DOCUMENT = 0
    ENTRY = 1
    JOURNAL = 2


def to_moment(value: Moment) -> datetime:
    """Convert to a naive datetime. Dates and day/month/year strings resolve to midnight."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(f"the books keep no time zones, got {value!r}")
        return value
    if isinstance(value, date):
        return datetime.combine(value, time.min)
    try:
        return datetime.strptime(value, "%d/%m/%Y")
    except (TypeError, ValueError):
        raise ValueError(f"expected a date as day/month/year, got {value!r}") from None


def to_day(value: Moment) -> date:
    """Convert to a date. Times other than midnight are rejected rather than truncated."""
    timestamp = to_moment(value)
    if timestamp.time() != time.min:
        raise ValueError(f"expected a day without a time, got {value!r}")
    return timestamp.date()


# Matches a plain decimal id between two commas. Adjacent ids share a comma, hence the lookahead.
_LISTED_ID = re.compile(r",(0|-?[1-9][0-9]{0,18})(?=,)")
_ID_RANGE = range(-(2**63), 2**63)
_MAX_IN_LIST_SIZE = 200


@dataclass(frozen=True)
class IdFilter:
    """A filter that includes rows by id, or excludes them if ``keep=False``.

    ``ids`` is a collection or a single-column DataFrame of any size. Nulls in it are ignored,
    and rows with a null id are always dropped.
    """

    ids: Collection[int] | DataFrame
    keep: bool = True

    @classmethod
    def from_text(cls, text: str | None, flag: int | None) -> IdFilter | None:
        """Parse an id list such as ``",5,7,"`` and its flag the way the report forms do.

        An id passes if the flag equals the 1-based position of the first ``,id,`` in the text,
        where 0 means not found. Flag 0 therefore excludes the listed ids, and flag 1 keeps only
        the first one. Returns None if the text is empty.
        """
        if not text:
            return None
        positions: dict[int, int] = {}
        for match in _LISTED_ID.finditer(text):
            if int(match[1]) in _ID_RANGE:
                positions.setdefault(int(match[1]), match.start() + 1)
        if flag == 0:
            return cls(tuple(positions), keep=False)
        return cls(
            tuple(id_ for id_, position in positions.items() if position == flag)
        )

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        """Filter ``df``, using predicate pushdown for a short id list and a join otherwise."""
        ids, non_null_df = self.ids, df.filter(col(column).isNotNull())
        if not isinstance(ids, DataFrame):
            ids = [id_ for id_ in ids if id_ is not None]
            if len(ids) <= _MAX_IN_LIST_SIZE:
                is_listed = col(column).isin(ids)
                return non_null_df.filter(is_listed if self.keep else ~is_listed)
            ids = df.sparkSession.createDataFrame([(id_,) for id_ in ids], "id bigint")
        return filter_by_membership(non_null_df, ids.toDF(column), column, self.keep)


@dataclass(frozen=True)
class LedgerOptions:
    """Filtering and presentation options for a ledger.

    Attributes:
        cutoff: the inclusive cut-off timestamp; None includes documents regardless of date.
        companies: the companies to report on; None means all.
        locality: a ``Locality``; any other code selects nothing.
        currency: a ``Currency``; any code other than ``LOCAL`` means foreign.
        date_mode: a ``DateMode``; any other code selects nothing.
        types: a filter on each document's own type.
        vendors: a filter on each document's own vendor.
        journal_company: the company that supplies journal dates; None means each document's own.
        show_journal_date: show journal dates, regardless of the date used for filtering.
        any_date_mode: include documents selected by at least one date mode.
    """

    cutoff: datetime | None
    companies: Collection[int] | None = None
    locality: int | None = Locality.ALL
    currency: int | None = Currency.LOCAL
    date_mode: int | None = DateMode.DOCUMENT
    types: IdFilter | None = None
    vendors: IdFilter | None = None
    journal_company: int | None = None
    show_journal_date: bool = False
    any_date_mode: bool = False

    def __post_init__(self) -> None:
        for code, enum_cls in ((self.locality, Locality), (self.date_mode, DateMode)):
            if code not in list(enum_cls):
                warnings.warn(
                    f"{enum_cls.__name__} {code!r} selects no documents", stacklevel=3
                )
