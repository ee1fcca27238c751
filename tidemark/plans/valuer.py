"""Trade valuation plan that wires a register's source tables to the valuation operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.dates import in_period
from tidemark.functions.money import ALL_LIMBS, required_limb_count
from tidemark.operators import dimensions, quotes, valuation
from tidemark.operators.eligibility import ledger_period, select_trades
from tidemark.operators.joins import find_hot_keys
from tidemark.session import SingleFlightCache, broadcast_limit, run_concurrently
from tidemark.settings import DEFAULTS, HOLDING, Period, Scenario, Settings
from tidemark.sources.register import Register, schemas_with_rating
from tidemark.sources.scratch import materialize

_HOLDER_TABLES = ("holders", "holder_info")
_FUND_TABLES = ("funds", "pricing_rules", "minimum_rules")
_LOOKUP_TABLE_GROUPS = (_HOLDER_TABLES, _FUND_TABLES)

# Approximate ratio of in-memory size to Parquet file size for the holder and fund terms tables.
_ROW_EXPANSION_FACTOR = 10


@dataclass(frozen=True, eq=False)
class TradeValuer:
    """Builds valued trades from the source tables.

    The optional ``ledger`` argument overrides the register's ledger, e.g. with a single delivery or the
    corrected ledger. ``trades`` and ``activity`` also accept a streaming DataFrame.
    """

    register: Register
    settings: Settings = DEFAULTS
    keeps_lookups: bool = False
    _once: SingleFlightCache = field(default_factory=SingleFlightCache, repr=False)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        timestamp_dates: bool = False,
    ) -> Self:
        schemas = schemas_with_rating(settings.rating_column)
        return cls(
            Register.from_folder(spark, data_dir, schemas, timestamp_dates), settings
        )

    @property
    def spark(self) -> SparkSession:
        return self.register.spark

    def check(self) -> None:
        """Fail fast if a required table or column is missing, including the configured rating column."""
        self.register.check().having("holder_info", self.settings.rating_column)

    def for_batches(self) -> Self:
        """Return a copy that caches the holder, fund terms and quote lookups for reuse across small batches."""
        return replace(self, keeps_lookups=True)

    @property
    def whole_period(self) -> Period:
        """The ledger's trade date range. Without dated rows, the fallback is arbitrary, as every period is empty."""
        period = self._once(
            "whole_period", lambda: ledger_period(*self._tables("ledger"))
        )
        return period or self.settings.segmentation_period

    def trades(
        self, scenario: Scenario, period: Period, ledger: DataFrame | None = None
    ) -> DataFrame:
        return select_trades(self._ledger(period, ledger), scenario, period)

    def navs(self, period: Period, carry: bool = False) -> DataFrame:
        build_spans = partial(
            quotes.nav_spans, *self._tables("fund_prices"), period, carry
        )
        return self._lookup_table(
            lambda: quotes.clip_intervals(build_spans(), period), "navs", period, carry
        )

    def rates(self, period: Period, carry: bool = False) -> DataFrame:
        build_spans = partial(
            quotes.rate_spans, *self._tables("fx_rates"), period, carry
        )
        return self._lookup_table(
            lambda: quotes.clip_intervals(build_spans(), period), "rates", period, carry
        )

    def holder_ratings(self, rating_column: str | None = None) -> DataFrame:
        column = rating_column or self.settings.rating_column
        holder_info = self.register.having("holder_info", column)
        build_ratings = partial(
            dimensions.count_holder_ratings,
            *self._tables("holders"),
            holder_info,
            column,
        )
        return self._lookup_table(build_ratings, "ratings", column)

    def valuation_tables(
        self,
        scenario: Scenario,
        period: Period,
        ledger: DataFrame | None = None,
        carry: bool = False,
    ) -> valuation.ValuationTables:
        """Build the lookup tables joined to trades. ``carry`` forward-fills each series from its last quote."""
        build_holders = partial(
            dimensions.describe_holders,
            *self._tables(*_HOLDER_TABLES),
            self.settings.rating_column,
        )
        build_terms = partial(
            dimensions.fund_terms, *self._tables(*_FUND_TABLES), scenario.types
        )
        return valuation.ValuationTables(
            *run_concurrently(
                self.spark,
                lambda: self._lookup_table(build_holders, "holders"),
                lambda: self._lookup_table(build_terms, "terms", scenario.types),
                lambda: self.navs(period, carry),
                lambda: self.rates(period, carry),
                lambda: self._hot_keys(period, ledger),
            ),
            has_transfers=scenario.has_transfers,
        )

    def valued(
        self, scenario: Scenario, period: Period, ledger: DataFrame | None = None
    ) -> DataFrame:
        """Return eligible trades enriched from the lookup tables, with one row per combination of join matches."""
        tables = self.valuation_tables(scenario, period, ledger)
        return valuation.value_trades(self.trades(scenario, period, ledger), tables)

    def activity(
        self, scenario: Scenario, period: Period, ledger: DataFrame | None = None
    ) -> DataFrame:
        """Return valued trades as weighted activity. Much cheaper than ``valued`` for stages that only aggregate.

        Duplicate holder_info rows are accounted for later, when the aggregates are joined to the holder tables.
        """
        count_duplicates = partial(
            dimensions.count_repeated_terms,
            *self._tables(*_FUND_TABLES),
            scenario.cash_types,
        )
        duplicate_counts, trades, rates, navs, limb_count = run_concurrently(
            self.spark,
            lambda: self._keep(count_duplicates, "repeats", scenario.cash_types),
            lambda: self.trades(scenario, period, ledger),
            lambda: self.rates(period),
            lambda: self.navs(period) if scenario.has_transfers else None,
            lambda: self._limb_count(scenario, period, ledger),
        )
        return valuation.build_weighted_activity(
            trades, duplicate_counts, rates, self.register["funds"], navs, limb_count
        )

    def _limb_count(
        self, scenario: Scenario, period: Period, ledger: DataFrame | None
    ) -> int:
        """Return the number of limbs the trade amounts require. Streams have no known upper bound, so use all limbs."""
        ledger_df = self._ledger(period, ledger).filter(in_period("trade_date", period))
        if ledger_df.isStreaming:
            return ALL_LIMBS
        prices = self.register["fund_prices"] if scenario.has_transfers else None
        return required_limb_count(
            valuation.compute_amount_upper_bound(
                ledger_df, self.register["fx_rates"], prices
            )
        )

    def _hot_keys(self, period: Period, ledger: DataFrame | None) -> dict[str, list]:
        """Find skewed join keys. Skip sampling if holders and fund terms can be broadcast, as skew is then harmless."""
        if all(
            self.register.size(names) * _ROW_EXPANSION_FACTOR
            < broadcast_limit(self.spark)
            for names in _LOOKUP_TABLE_GROUPS
        ):
            return {name: [] for name in HOLDING}
        return find_hot_keys(
            self._ledger(period, ledger).filter(in_period("trade_date", period)),
            HOLDING,
        )

    def _keep(
        self, build: Callable[[], DataFrame], name: str, *key_parts: Hashable
    ) -> DataFrame:
        return self._once((name, *key_parts), lambda: materialize(build(), name))

    def _lookup_table(
        self, build: Callable[[], DataFrame], name: str, *key_parts: Hashable
    ) -> DataFrame:
        return self._keep(build, name, *key_parts) if self.keeps_lookups else build()

    def _tables(self, *names: str) -> list[DataFrame]:
        self.check()
        return [self.register[name] for name in names]

    def _ledger(self, period: Period, ledger_override: DataFrame | None) -> DataFrame:
        """Return the ledger to value. A database source is snapshotted because it may change between scans."""
        if ledger_override is not None:
            return ledger_override
        (ledger,) = self._tables("ledger")
        if self.register.folder:
            return ledger
        return self._keep(
            lambda: ledger.filter(in_period("trade_date", period)), "ledger", period
        )
