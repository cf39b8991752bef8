"""Exchange test-symbol rules compiled to Column expressions and a SQL function.

Exchanges publish test symbols that carry no real trading.  A rule is a
regular expression with optional exclusive date bounds; a ticker is a test
symbol on a day (or at an instant) when some rule matches it and the day lies
strictly between the bounds.  Matching is a search anywhere in the ticker by
default, as the published rule lists are written; ``anchored=True`` requires
the rule to cover the whole ticker, optionally followed by one share-class
suffix.

The rule list is configuration: a handful of rows that are read once on the
driver and folded into a literal expression, so the check runs inside
whole-stage code generation with no join and no Python on the executors.
Rules without bounds are joined into one alternation, so a row is matched
against a single compiled pattern.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.codes import SHARE_CLASS_SUFFIX
from ticklake.functions.clock import market_midnight_ns

_BACKREFERENCE = re.compile(r"\\[1-9]|\\k<")


@dataclass(frozen=True)
class SymbolRule:
    regex: str
    after_day: _dt.date | None = None
    before_day: _dt.date | None = None

    def pattern(self, anchored: bool) -> str:
        if anchored:
            return f"^(?:{self.regex})(?:{SHARE_CLASS_SUFFIX})?$"
        return self.regex

    @property
    def bounded(self) -> bool:
        return self.after_day is not None or self.before_day is not None


class SymbolRules:
    """A compiled list of test-symbol rules."""

    def __init__(self, rules: list[SymbolRule], anchored: bool = False):
        self.rules = list(rules)
        self.anchored = anchored

    @classmethod
    def from_table(cls, rules: DataFrame, anchored: bool = False) -> "SymbolRules":
        """Read rules from a (regex, after_day, before_day) table."""
        rows = rules.select("regex", "after_day", "before_day").collect()
        return cls(
            [SymbolRule(r["regex"], r["after_day"], r["before_day"]) for r in rows if r["regex"] is not None],
            anchored,
        )

    @classmethod
    def default(cls, anchored: bool = False) -> "SymbolRules":
        """The built-in test-symbol rules."""
        from ticklake.codes import DEFAULT_TEST_SYMBOL_RULES

        def day(text):
            return _dt.date.fromisoformat(text) if text else None

        return cls([SymbolRule(r, day(a), day(b)) for r, a, b in DEFAULT_TEST_SYMBOL_RULES], anchored)

    def with_anchoring(self, anchored: bool) -> "SymbolRules":
        return SymbolRules(self.rules, anchored)

    def _pattern_groups(self):
        """Unbounded rules merged into one alternation, plus the bounded (or unmergeable) ones."""
        merged, separate = [], []
        for rule in self.rules:
            if rule.bounded or _BACKREFERENCE.search(rule.regex):
                separate.append(rule)
            else:
                merged.append(rule.pattern(self.anchored))
        return merged, separate

    def _test(self, ticker: Column, bound) -> Column:
        merged, separate = self._pattern_groups()
        terms = []
        if merged:
            terms.append(ticker.rlike("|".join(f"(?:{p})" for p in merged)))
        for rule in separate:
            term = ticker.rlike(rule.pattern(self.anchored))
            lower, upper = bound(rule)
            if lower is not None:
                term = term & lower
            if upper is not None:
                term = term & upper
            terms.append(term)
        if not terms:
            return F.lit(False)
        out = terms[0]
        for t in terms[1:]:
            out = out | t
        return F.coalesce(out, F.lit(False))

    def on_day(self, ticker="ticker", day="day") -> Column:
        """True when ``ticker`` is a test symbol on calendar date ``day``."""
        ticker = F.col(ticker) if isinstance(ticker, str) else ticker
        day = F.col(day) if isinstance(day, str) else day

        def bound(rule: SymbolRule):
            lower = day > F.lit(rule.after_day) if rule.after_day else None
            upper = day < F.lit(rule.before_day) if rule.before_day else None
            return lower, upper

        return self._test(ticker, bound)

    def at_instant(self, ticker="ticker", ts_ns="ts_ns") -> Column:
        """True when ``ticker`` is a test symbol at an epoch-nanosecond instant.

        Bounds are New York midnights: the instant must be strictly after the
        midnight that starts ``after_day`` and strictly before the one that
        starts ``before_day``.
        """
        ticker = F.col(ticker) if isinstance(ticker, str) else ticker
        ts_ns = F.col(ts_ns) if isinstance(ts_ns, str) else ts_ns

        def bound(rule: SymbolRule):
            lower = ts_ns > F.lit(market_midnight_ns(rule.after_day)) if rule.after_day else None
            upper = ts_ns < F.lit(market_midnight_ns(rule.before_day)) if rule.before_day else None
            return lower, upper

        return self._test(ticker, bound)

    # -- SQL ---------------------------------------------------------------

    def sql_body(self, ticker: str = "t", day: str = "d") -> str:
        """Boolean SQL expression of the rules over a ticker and a date parameter."""
        terms = []
        for rule in self.rules:
            term = f"({ticker} RLIKE {sql_string(rule.pattern(self.anchored))}"
            if rule.after_day:
                term += f" AND {day} > DATE'{rule.after_day.isoformat()}'"
            if rule.before_day:
                term += f" AND {day} < DATE'{rule.before_day.isoformat()}'"
            terms.append(term + ")")
        return "coalesce(" + (" OR ".join(terms) if terms else "false") + ", false)"

    def register_sql_function(self, spark: SparkSession, name: str = "is_test_ticker") -> str:
        """Publish the rules as a session SQL function ``name(ticker STRING, day DATE)``."""
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"not a function name: {name!r}")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t STRING, d DATE) "
            f"RETURNS BOOLEAN RETURN {self.sql_body('t', 'd')}"
        )
        return name


def sql_string(text: str) -> str:
    """Spark SQL literal holding ``text`` exactly, backslashes included."""
    if "'" not in text:
        return "r'" + text + "'"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
