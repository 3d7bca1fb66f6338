"""The reconciled view of ingested records at one evaluation date."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.config import DEFAULT_AS_OF, Rules
from arrears.operators import rules as R
from arrears.operators.ingest import Ingested, Stage, no_stage
from arrears.operators.settlement import (
    EVENT_COLUMNS,
    SETTLEMENT_COLUMNS,
    build_ledger,
    delay_events,
    running_balances,
    settlements,
)


class Reconciled:
    """Settlements, delay events and customer classes at ``as_of``."""

    def __init__(
        self,
        transactions: DataFrame,
        payments: DataFrame,
        incomplete_evidence: DataFrame,
        as_of: dt.date | str = DEFAULT_AS_OF,
        rules: Rules = Rules(),
        ledger: DataFrame | None = None,
        stage: Stage = no_stage,
    ):
        self.transactions = transactions
        self.payments = payments
        self.incomplete_evidence = incomplete_evidence
        self.as_of = as_of
        self.rules = rules
        self._ledger = ledger
        self.stage = stage

    @classmethod
    def of(cls, ingested: Ingested, as_of: dt.date | str = DEFAULT_AS_OF, rules: Rules = Rules()) -> "Reconciled":
        return cls(
            ingested.transactions, ingested.payments, ingested.incomplete_evidence, as_of, rules, stage=ingested.stage
        )

    @cached_property
    def ledger(self) -> DataFrame:
        if self._ledger is not None:
            return self._ledger
        ledger = build_ledger(self.transactions, self.payments, self.incomplete_evidence, self.as_of, self.rules)
        return self.stage(ledger, f"ledger_{self.as_of}")

    @cached_property
    def settled(self) -> DataFrame:
        """Settlement rows with the extra columns the analyses use."""
        return settlements(self.ledger)

    @cached_property
    def settlements(self) -> DataFrame:
        return self.settled.select(*SETTLEMENT_COLUMNS)

    @cached_property
    def running(self) -> DataFrame:
        return running_balances(self.ledger)

    @cached_property
    def events(self) -> DataFrame:
        return delay_events(self.ledger, self.as_of).select(*EVENT_COLUMNS)

    @cached_property
    def customers_with_anchor(self) -> DataFrame:
        return R.classify_customers(self.settled, self.events, self.as_of, self.rules)

    @cached_property
    def customers(self) -> DataFrame:
        return self.customers_with_anchor.select(*R.CUSTOMER_COLUMNS)

    @cached_property
    def violations(self) -> DataFrame:
        return R.delinquent_violations(self.customers_with_anchor, self.events, self.as_of, self.rules)

    @cached_property
    def rate(self) -> DataFrame:
        return R.delinquency_rate(self.customers, self.as_of)

    def criterion(self, which: int) -> DataFrame:
        return R.criterion_customers(self.settled, self.events, self.as_of, which, self.rules)
