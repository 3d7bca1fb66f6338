"""Entry points: each reads the landed tables under a folder and returns one result.

Every function takes ``(spark, root)`` where ``root`` holds the Parquet tables
``transaction_feed``, ``payment_feed``, ``feed_files`` and ``access_policy``.
Evaluation dates default to 2024-12-31.  Within one session the parsed and
ingested tables of a folder are built once and shared by every job that
needs them.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.config import DEFAULT_AS_OF
from arrears.operators import accepted as A
from arrears.operators import analytics as AN
from arrears.operators import breaks as B
from arrears.operators import checks as C
from arrears.operators import collections as CO
from arrears.operators import drivers as D
from arrears.operators import governance as G
from arrears.operators import history as H
from arrears.operators import lump_payments as LP
from arrears.operators import ml as ML
from arrears.operators import private_release as PR
from arrears.operators import quality as Q
from arrears.operators import release as RE
from arrears.operators.ingest import Ingested, ingest
from arrears.operators.reconcile import Reconciled
from arrears.operators.record_history import HISTORY_COLUMNS, RecordHistory
from arrears.operators.rules import CUSTOMER_COLUMNS
from arrears.operators.versions import VersionStore, merge_versions
from arrears.plans import pipeline as P
from arrears.plans.erasure import erase_from_run
from arrears.plans.history import HistoryTable
from arrears.plans.protection import protected_run as run_protected
from arrears.plans.protection import write_role_tables
from arrears.plans.storage import ParquetStage, materialize, new_run_folder
from arrears.session import apply_runtime_conf
from arrears.sources.arrays import feeds_of, load_array_files, rejected_files
from arrears.sources.feeds import load_access_policy, load_feeds

# Results of this session by folder, each with the state of the folder they were made from.
_INGESTED: dict[tuple[str, str], tuple[frozenset, Ingested]] = {}
_RECONCILED: dict[tuple[str, str, str], tuple[Ingested, Reconciled]] = {}


def input_state(spark: SparkSession, root: str) -> frozenset:
    """Path, size and time of every file of the landed tables; no file is opened."""
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in ("transaction_feed", "payment_feed", "feed_files")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return frozenset(map(tuple, files.select("path", "length", "modificationTime").collect()))


def ingested(spark: SparkSession, root: str) -> Ingested:
    """The ingest of one folder, staged once per session and again when its files have changed."""
    apply_runtime_conf(spark)
    key, state = (spark.sparkContext.applicationId, root.rstrip("/")), input_state(spark, root)
    if key not in _INGESTED or _INGESTED[key][0] != state:
        _INGESTED[key] = state, ingest(load_feeds(spark, root), ParquetStage(spark, new_run_folder(spark, "staged")))
    return _INGESTED[key][1]


def reconciled(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> Reconciled:
    """The reconciliation of one folder at ``as_of``, built once for each state of the folder."""
    i = ingested(spark, root)
    key = (spark.sparkContext.applicationId, root.rstrip("/"), str(as_of))
    if key not in _RECONCILED or _RECONCILED[key][0] is not i:
        _RECONCILED[key] = i, Reconciled.of(i, as_of)
    return _RECONCILED[key][1]


def _parsed_both(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    i = ingested(spark, root)
    return {"transactions": i.parsed_transactions, "payments": i.parsed_payments}


def _configured(spark: SparkSession, setting: str, variable: str) -> str:
    """A secret from the session's settings or the environment; there is no default."""
    value = spark.conf.get(setting, None) or os.environ.get(variable)
    if not value:
        raise ValueError(f"set {setting} in the session or {variable} in the environment, or pass the secret")
    return value


def token_secret(spark: SparkSession) -> str:
    """The secret that tokens are made with."""
    return _configured(spark, "arrears.tokenSecret", "ARREARS_TOKEN_SECRET")


def encryption_key(spark: SparkSession) -> bytes:
    """The key that restricted columns are encrypted with; the setting holds it in hexadecimal."""
    return bytes.fromhex(_configured(spark, "arrears.encryptionKey", "ARREARS_ENCRYPTION_KEY"))


# -- ingest -------------------------------------------------------------------------


def ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ingested(spark, root).transactions


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    return ingested(spark, root).payments


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    return ingested(spark, root).quarantine


def land_raw_records(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return Q.land_raw(f.transaction_feed, f.feed_files, "transactions").unionByName(
        Q.land_raw(f.payment_feed, f.feed_files, "payments")
    )


def file_completeness(spark: SparkSession, root: str) -> DataFrame:
    return Q.file_completeness(_parsed_both(spark, root), load_feeds(spark, root).feed_files)


def merge_transaction_versions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The current version of every transaction; see ``_merge_versions`` for ``store``."""
    return _merge_versions(spark, root, "transactions", store).withColumnRenamed("record_id", "transaction_id").drop("first_status")


def merge_payment_versions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The current version of every payment; see ``_merge_versions`` for ``store``."""
    return _merge_versions(spark, root, "payments", store).withColumnRenamed("record_id", "payment_id").drop("first_arrived_at")


def _merge_versions(spark: SparkSession, root: str, dataset: str, store: str | None) -> DataFrame:
    """Merge the files that the folder ``store`` doesn't have yet; a new folder by default."""
    versions = VersionStore(spark, store or new_run_folder(spark, f"versions-{dataset}"), dataset)
    return merge_versions(versions, ingested(spark, root).parsed(dataset), load_feeds(spark, root).feed_files)


def record_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every version of every record with its period of validity.

    The folder ``store`` keeps the history between runs, and only files that it
    doesn't have yet are added; a new folder by default.
    """
    store = store or new_run_folder(spark, "record-history")
    frames = []
    for dataset in ("transactions", "payments"):
        history = RecordHistory(spark, f"{store}/{dataset}", dataset)
        history.apply(ingested(spark, root).parsed(dataset), load_feeds(spark, root).feed_files.filter(F.col("dataset") == dataset))
        frames.append(history.read().select(F.lit(dataset).alias("dataset"), *HISTORY_COLUMNS))
    return frames[0].unionByName(frames[1])


# -- per-record checks ----------------------------------------------------------------


def flatten_metadata(spark: SparkSession, root: str) -> DataFrame:
    return C.flatten_metadata(ingested(spark, root).parsed_transactions)


def coerce_amounts(spark: SparkSession, root: str) -> DataFrame:
    return C.coerce_amounts(_parsed_both(spark, root))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_dates(_parsed_both(spark, root))


def repair_dates(spark: SparkSession, root: str) -> DataFrame:
    return C.repair_dates(ingested(spark, root).parsed_transactions)


def check_amounts(spark: SparkSession, root: str) -> DataFrame:
    return C.check_amounts(_parsed_both(spark, root))


def missing_fields(spark: SparkSession, root: str) -> DataFrame:
    return C.missing_fields(_parsed_both(spark, root))


def clean_currency(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_currency(_parsed_both(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return C.check_domains(_parsed_both(spark, root))


def payment_consistency(spark: SparkSession, root: str) -> DataFrame:
    return A.payment_consistency(ingested(spark, root).typed_payments)


# -- raw-layer statistics --------------------------------------------------------------


def paid_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    return Q.paid_transaction_ids(ingested(spark, root).parsed_payments)


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    i = ingested(spark, root)
    return Q.dataset_summary(i.parsed_transactions, i.parsed_payments)


def apparent_delinquency_rate(spark: SparkSession, root: str) -> DataFrame:
    i = ingested(spark, root)
    return Q.apparent_delinquency_rate(i.parsed_transactions, i.parsed_payments)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_keys(_parsed_both(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    i = ingested(spark, root)
    return Q.quality_report(i.quarantine, i.parsed_transactions, i.parsed_payments)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_arrival_report(_parsed_both(spark, root))


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    return Q.resent_files(_parsed_both(spark, root))


# -- accepted tables ----------------------------------------------------------------------


def payable_transactions(spark: SparkSession, root: str) -> DataFrame:
    return A.payable_transactions(ingested(spark, root).transactions)


def unpaid_transactions(spark: SparkSession, root: str) -> DataFrame:
    i = ingested(spark, root)
    return A.unpaid_transactions(i.transactions, i.payments)


def inherit_parent_fields(spark: SparkSession, root: str) -> DataFrame:
    return A.inherit_parent_fields(ingested(spark, root).typed_payments)


def due_date_from_terms(spark: SparkSession, root: str) -> DataFrame:
    return A.due_date_from_terms(ingested(spark, root).transactions)


def amount_tiers(spark: SparkSession, root: str) -> DataFrame:
    return A.amount_tiers(ingested(spark, root).transactions)


def installment_numbers(spark: SparkSession, root: str) -> DataFrame:
    return A.installment_numbers(ingested(spark, root).payments)


def top_customers(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return A.top_customers(ingested(spark, root).transactions, k)


def distribution_check(spark: SparkSession, root: str) -> DataFrame:
    return A.distribution_check(spark, ingested(spark, root).transactions)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    i = ingested(spark, root)
    return A.profile_columns({"transactions": i.transactions, "payments": i.payments})


def processor_fees(spark: SparkSession, root: str) -> DataFrame:
    return A.processor_fees(ingested(spark, root).payments)


def daily_collections(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_collections(ingested(spark, root).payments)


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_customers(ingested(spark, root).payments)


# -- reconciliation and classification ---------------------------------------------------


def settle_transactions(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return reconciled(spark, root, as_of).settlements


def delay_events(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return reconciled(spark, root, as_of).events


def customer_delinquency(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return reconciled(spark, root, as_of).customers


def delinquency_rate(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return reconciled(spark, root, as_of).rate


def delinquent_customer_violations(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return reconciled(spark, root, as_of).violations


def criterion_1_customers(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return reconciled(spark, root, as_of).criterion(1)


def criterion_2_customers(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return reconciled(spark, root, as_of).criterion(2)


def running_balance(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return reconciled(spark, root, as_of).running.select(
        "transaction_id", "payment_id", "seq", "payment_date", "amount_paid", "cumulative_paid", "applied", "remaining"
    )


def installment_gaps(spark: SparkSession, root: str) -> DataFrame:
    i = ingested(spark, root)
    return AN.installment_gaps(i.payments, i.transactions)


def customer_behavior(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.customer_behavior(reconciled(spark, root, as_of).settled)


def payment_scenarios(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.payment_scenarios(reconciled(spark, root, as_of).settled)


def delay_distribution(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.delay_distribution(reconciled(spark, root, as_of).events)


def delay_buckets(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.delay_buckets(reconciled(spark, root, as_of).events)


def overpayments(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.overpayments(reconciled(spark, root, as_of).settled)


def partial_payment_impact(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.partial_payment_impact(reconciled(spark, root, as_of).settled)


def early_payment_risk(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    r = reconciled(spark, root, as_of)
    return AN.early_payment_risk(r.settled, r.customers)


def delinquency_by_method(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    r = reconciled(spark, root, as_of)
    return AN.delinquency_by_method(r.settled, r.running)


def delinquency_by_category(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.delinquency_by_category(reconciled(spark, root, as_of).settled)


def delinquency_by_channel(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.delinquency_by_channel(reconciled(spark, root, as_of).settled)


def delinquency_by_amount(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.delinquency_by_amount(reconciled(spark, root, as_of).settled)


def delinquency_by_sales_rep(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.delinquency_by_sales_rep(reconciled(spark, root, as_of).settled)


def delinquency_score(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.delinquency_score(reconciled(spark, root, as_of).settled)


def customer_ltv(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.customer_ltv(reconciled(spark, root, as_of).running)


def delinquency_cube(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.delinquency_cube(reconciled(spark, root, as_of).settled)


def aging_report(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.aging_report(reconciled(spark, root, as_of).settled, as_of)


def cohort_delinquency(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.cohort_delinquency(reconciled(spark, root, as_of).customers_with_anchor)


def customer_statement(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.customer_statement(reconciled(spark, root, as_of).settled)


def days_late_quantiles(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return AN.days_late_quantiles(reconciled(spark, root, as_of).running)


# -- several evaluation dates ------------------------------------------------------------------


def _month_end_classes(spark: SparkSession, root: str) -> DataFrame:
    """customer_delinquency at every month end of 2024, from one ledger."""
    dates = H.month_ends(2024)
    return H.classify_many(reconciled(spark, root, dates[-1]).ledger, dates)


def monthly_delinquency_trend(spark: SparkSession, root: str) -> DataFrame:
    return H.delinquency_trend(_month_end_classes(spark, root), H.month_ends(2024))


def delinquency_history(spark: SparkSession, root: str) -> DataFrame:
    table = HistoryTable(spark, new_run_folder(spark, "delinquency-history"))
    classes = ingested(spark, root).stage(_month_end_classes(spark, root), "month_end_classes")
    for d in H.month_ends(2024):
        table.upsert(d, classes.filter(F.col("as_of") == F.lit(d.isoformat()).cast("date")))
    return table.read()


def roll_rates(spark: SparkSession, root: str) -> DataFrame:
    return H.roll_rates(_month_end_classes(spark, root), H.month_ends(2024))


def delinquency_changes(
    spark: SparkSession, root: str, before: dt.date = dt.date(2024, 9, 30), after: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    return H.delinquency_changes(reconciled(spark, root, before).customers, reconciled(spark, root, after).customers)


def delinquency_features(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    return ML.delinquency_features(reconciled(spark, root, cutoff), reconciled(spark, root, ML.add_months(cutoff, 6)))


def predict_delinquency(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the test customers; the model is saved with its area under the ROC curve."""
    features = ingested(spark, root).stage(delinquency_features(spark, root), "features")
    model = ML.train_model(features.filter("split = 'train'"))
    scored = ML.score(model, features.filter("split = 'test'"))
    ML.save_model(model, scored, new_run_folder(spark, "delinquency-model"))
    return scored


def backtest_delinquency_model(spark: SparkSession, root: str, trained_at: dt.date = dt.date(2023, 12, 31), tested_at: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """The model of one half-year on the customers of a later one, in ten groups by score; the model is saved with its report."""
    stage = ingested(spark, root).stage
    model = ML.train_model(stage(delinquency_features(spark, root, trained_at), "earlier-features"))
    scored = stage(ML.score(model, delinquency_features(spark, root, tested_at)), "scored-customers")
    area = ML.save_model(model, scored, new_run_folder(spark, "backtested-model"))
    return ML.score_groups(scored, area, stage)


# -- the whole run, publishing, export ----------------------------------------------------------


def delinquency_run(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Write and publish all results at ``as_of``; returns the run's summary."""
    return P.run_on(ingested(spark, root), new_run_folder(spark, "delinquency-run"), as_of, policy=load_access_policy(spark, root))["delinquency_summary"]


def publish_tables(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    delinquency_run(spark, root, as_of)
    return P.published_tables(spark)


def export_json(spark: SparkSession, root: str) -> DataFrame:
    lines = P.export_lines(ingested(spark, root))
    out = new_run_folder(spark, "export-json")
    P.write_json_lines(lines, out)
    written = spark.read.text(out)
    record_id = F.when(
        F.col("dataset") == "transactions", F.get_json_object("value", "$.transaction_id")
    ).otherwise(F.get_json_object("value", "$.payment_id"))
    return written.select("dataset", record_id.alias("record_id"), F.col("value").alias("line"))


# -- governance -------------------------------------------------------------------------------


def column_tags(spark: SparkSession, root: str) -> DataFrame:
    return G.column_tags(spark, load_access_policy(spark, root))


def role_view(spark: SparkSession, root: str, role: str = "analyst", secret: str | None = None) -> DataFrame:
    secret = secret or token_secret(spark)
    return G.role_view(ingested(spark, root).payments, load_access_policy(spark, root), "payments", role, secret)


def publish_role_views(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """One SQL table per dataset and role of the policy, and what each lets its role see."""
    i, policy = ingested(spark, root), load_access_policy(spark, root)
    accepted = {"transactions": i.transactions, "payments": i.payments}
    return write_role_tables(accepted, policy, secret or token_secret(spark), new_run_folder(spark, "role-views"))


def pseudonymize_ids(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    i = ingested(spark, root)
    return G.pseudonymize_ids(i.transactions, i.payments, secret or token_secret(spark))


def mask_payments(spark: SparkSession, root: str) -> DataFrame:
    return G.mask_payments(ingested(spark, root).payments)


def encrypt_columns(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Ciphers under the 32-byte ``key``, by default the session's (hexadecimal) encryption key."""
    return G.encrypt_columns(ingested(spark, root).payments, key or encryption_key(spark))


def protected_run(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, secret: str | None = None, key: bytes | None = None) -> DataFrame:
    """The whole job with protected tables; reports how each sensitive column is hidden."""
    out = new_run_folder(spark, "protected-run")
    return run_protected(spark, load_feeds(spark, root), load_access_policy(spark, root), out, secret or token_secret(spark), key or encryption_key(spark), as_of)


# -- added results ---------------------------------------------------------------------------


def statement_lines(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The customer statement one row per customer and collectible transaction."""
    return AN.statement_lines(reconciled(spark, root, as_of).settled)


def row_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows per dataset and state: accepted, quarantined, superseded, duplicate."""
    return ingested(spark, root).accounting


def collection_curves(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    r = reconciled(spark, root, as_of)
    return CO.collection_curves(r.settled, r.running, as_of)


def match_orphan_payments(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return CO.match_orphan_payments(ingested(spark, root).typed_payments, reconciled(spark, root, as_of).settled, as_of)


def time_to_pay(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return CO.time_to_pay(reconciled(spark, root, as_of).settled, as_of)


def double_payments(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return CO.double_payments(ingested(spark, root).payments, days)


def lump_payments(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """For lost payments that no single debt explains, the several debts they settle together."""
    matches = ingested(spark, root).stage(match_orphan_payments(spark, root, as_of), "orphan-matches")
    return LP.lump_payments(matches, reconciled(spark, root, as_of).settled)


def received_money(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    r = reconciled(spark, root, as_of)
    return CO.received_money(ingested(spark, root).typed_payments, r.settled, r.running, as_of)


def collection_breaks(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_days: int = 28) -> DataFrame:
    return B.collection_breaks(ingested(spark, root).payments, as_of, min_days)


def private_rates(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, epsilon: float = 1.0, releases: str | None = None) -> DataFrame:
    """Noisy delinquency rates per channel and category.

    Each call is a release of its own and spends ``epsilon`` again.  The folder
    ``releases`` keeps all of them with the budget that they spent; a new folder by default.
    """
    r = reconciled(spark, root, as_of)
    folder = f"{releases or new_run_folder(spark, 'private-rates')}/release={dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
    return materialize(PR.private_rates(r.settled, r.customers, epsilon).coalesce(1), spark, folder)


def delinquency_drivers(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    r = reconciled(spark, root, as_of)
    return D.delinquency_drivers(r.settled, r.running, ingested(spark, root).transactions)


def erase_customers(spark: SparkSession, root: str, customer_ids: list[str] | None = None, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Run the whole job, erase the customers from all its tables, and return the raw records left.

    By default the customer with the most transactions is erased.
    """
    if customer_ids is None:
        customer_ids = [r["customer_id"] for r in top_customers(spark, root, 1).collect()]
    folder = new_run_folder(spark, "erasable-run")
    P.run_on(ingested(spark, root), folder, as_of, database="erasure")
    return erase_from_run(spark, folder, customer_ids, as_of, database="erasure").select("dataset", "source_file", "record_no", "raw_json")


def anonymized_release(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Transactions in groups of at least ``k`` customers, written to a folder of their own."""
    release = RE.anonymized_release(reconciled(spark, root, as_of).settled, k, ingested(spark, root).stage)
    return materialize(release, spark, new_run_folder(spark, "anonymized-release"))


def delinquency_restatement(spark: SparkSession, root: str) -> DataFrame:
    """The rates of 2024's month ends as reported then, from the files that had arrived, and as known now."""
    i, dates = ingested(spark, root), H.month_ends(2024)
    reported = [Reconciled.of(i.known_on(str(d)), d).customers for d in dates]
    return H.restatement(reduce(DataFrame.unionByName, reported), _month_end_classes(spark, root), dates)


def schema_inventory(spark: SparkSession, root: str) -> DataFrame:
    return Q.schema_inventory(_parsed_both(spark, root), load_access_policy(spark, root))


def array_files_run(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The whole job on files that hold JSON arrays; returns the customers, publishes all tables in ``exports``."""
    return run_array_files(load_array_files(spark, root), new_run_folder(spark, "array-files-run"), as_of)


def run_array_files(files: DataFrame, out: str, as_of: dt.date | str = DEFAULT_AS_OF, database: str = "exports") -> DataFrame:
    spark = files.sparkSession
    apply_runtime_conf(spark)
    rejected_files(files).write.parquet(f"{out}/rejected_files")
    tables = P.run_on(ingest(feeds_of(files), ParquetStage(spark, f"{out}/staged")), out, as_of, database=database)
    return tables["customer_delinquency"].select(*CUSTOMER_COLUMNS)
