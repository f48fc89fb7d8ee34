"""Parse the terms of a question. The question is ambiguous unless every meaningful term is consumed."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from tillhouse.ask.vocabulary import MONTHS

_RANGE_END_TERMS = "link:to link:through bound:<="
# Terms that may be left unconsumed.
_IGNORABLE_TERMS = "link:gap link:and link:to hint:each hint:per"


class Term(NamedTuple):
    """A ``phrase`` from a question, together with its vocabulary entry."""

    phrase: str
    role: str
    name: str
    sql: str | None = None
    source: str | None = None

    def fits(self, pattern: str) -> bool:
        """Return whether the term matches any ``role`` or ``role:name`` in ``pattern``, e.g. ``"measure hint:count"``."""
        return not {self.role, f"{self.role}:{self.name}"}.isdisjoint(pattern.split())


class AmbiguousQuestionError(Exception):
    """Raised when a question cannot be translated to SQL without changing its meaning."""


class ParseState:
    """Tracks a question's unconsumed terms, the source tables its consumed terms require, and any assumptions made."""

    def __init__(self, terms: Iterable[Term]):
        self._terms = [term for term in terms if term.role != "filler"]
        self.sources: set[str] = set()
        self.assumptions: list[str] = []

    def take(self, *patterns: str, leaving: int = 0) -> list[Term]:
        """Return the first term sequence matching ``patterns``, or ``[]``. Consume all but its last ``leaving`` terms."""
        for start in range(len(self._terms) - len(patterns) + 1):
            candidate = self._terms[start : start + len(patterns)]
            if all(map(Term.fits, candidate, patterns)):
                self.sources.update(term.source for term in candidate if term.source)
                # Insert a placeholder so the terms on either side do not become adjacent.
                self._terms[start : start + len(candidate) - leaving] = [
                    Term("", "link", "gap")
                ]
                return candidate
        return []

    def take_all(self, pattern: str) -> list[Term]:
        """Consume and return all terms matching ``pattern``, deduplicated by name and SQL."""
        unique_terms = {}
        while matched := self.take(pattern):
            unique_terms.setdefault((matched[0].name, matched[0].sql), matched[0])
        return list(unique_terms.values())

    def conditions(self) -> list[str]:
        """Consume the period and value terms and return their SQL filter predicates."""
        self._join_months_to_years()
        conditions = []
        while matched := self.take(
            "link:between", "period", "link", "period"
        ) or self.take("period", _RANGE_END_TERMS, "period"):
            dates = sorted(
                day
                for term in matched
                if term.role == "period"
                for day in term.sql.split(" AND ")
            )
            conditions.append(f"date_day BETWEEN {dates[0]} AND {dates[-1]}")
        if matched := self.take("link:to link:between", "period value"):
            raise AmbiguousQuestionError(
                f"It is unclear what range ends or begins with {matched[1].phrase}."
            )
        if matched := self.take("link:through", "period", leaving=1):
            self.assumptions.append(
                f"Through {matched[1].phrase} is read as during it, not as up to it."
            )
        while matched := self.take("bound", "period"):
            start, end = matched[1].sql.split(" AND ")
            conditions.append(
                f"date_day {matched[0].sql} {start if matched[0].sql in ('<', '>=') else end}"
            )
        while matched := self.take("negation", "value period", leaving=1):
            conditions += [
                f"({_build_in_predicate(terms)}) IS NOT TRUE"
                for terms in _group_by_column(self._list_from(matched[1]))
            ]
        return conditions + [
            _build_in_predicate(terms)
            for terms in _group_by_column(self.take_all("value period"))
        ]

    def two_periods(self) -> list[Term]:
        """Consume and return the two periods of a "from ... to ..." comparison, or ``[]`` if there is none."""
        self._join_months_to_years()
        return self.take("period", "link", "period")[::2]

    def finish(self) -> None:
        """Raise ``AmbiguousQuestionError`` if any meaningful term is still unconsumed."""
        if unused := [
            term.phrase for term in self._terms if not term.fits(_IGNORABLE_TERMS)
        ]:
            raise AmbiguousQuestionError(
                f"It is unclear how these words bear on the rest: {', '.join(unused)}."
            )

    def _list_from(self, first: Term) -> list[Term]:
        """Consume and return ``first`` and the values listed after it, as in "Kitchen, Garden and Toys"."""
        start = end = self._terms.index(first)
        while end < len(self._terms) and self._terms[end].fits(
            f"{first.role}:{first.name} link:and"
        ):
            end += 1
        consumed, self._terms[start:end] = self._terms[start:end], []
        return [term for term in consumed if term.role != "link"]

    def _join_months_to_years(self) -> None:
        for index, term in reversed(list(enumerate(self._terms))):
            if term.role == "year":
                has_month = index > 0 and self._terms[index - 1].fits(
                    "value:month_name"
                )
                months = (
                    [MONTHS.index(self._terms[index - 1].phrase) + 1]
                    if has_month
                    else [1, 12]
                )
                year = int(term.sql)
                bounds = date(year, months[0], 1), date(
                    year, months[-1], monthrange(year, months[-1])[1]
                )
                period = Term(
                    term.phrase,
                    "period",
                    "days",
                    " AND ".join(f"DATE '{day}'" for day in bounds),
                    "dim_date",
                )
                self._terms[index - has_month : index + 1] = [period]


def _group_by_column(terms: list[Term]) -> list[list[Term]]:
    return [
        [term for term in terms if term.name == name]
        for name in dict.fromkeys(term.name for term in terms)
    ]


def _build_in_predicate(terms: list[Term]) -> str:
    if terms[0].role == "period":
        return "(" + " OR ".join(f"date_day BETWEEN {term.sql}" for term in terms) + ")"
    return f"{terms[0].name} IN ({', '.join(term.sql for term in terms)})"
