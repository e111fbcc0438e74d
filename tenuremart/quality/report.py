"""Data quality checks for the sources and built relations, and the report of their results."""

from collections import ChainMap
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACCEPTED_TYPES,
    ACCOUNT_ID,
    ACTIVE_RATE,
    DATE_DAY,
    OPEN_USERS,
    ACCOUNT_TYPE,
)
from tenuremart.models import relations
from tenuremart.quality import generic, lifecycle, periods
from tenuremart.quality.raw_logs import get_required_columns
from tenuremart.session import run_concurrently, create_small_dataframe
from tenuremart.sources.logs import LIFECYCLE_LOGS
from tenuremart.sources.relation import DatePartitioning, Relation
from tenuremart.sources.tables import Warehouse

# Reads a raw log or a built relation by name.
RelationReader = Callable[[str], DataFrame]

QUALITY_REPORT = Relation(
    "audit",
    "quality_report",
    "The latest outcome of each data check, for each as-of day and range of days that it covered.",
    "relation_name string, check_name string, failures bigint, passed boolean, "
    "checked_on date, checked_from date",
    key=("checked_on", "checked_from", "relation_name", "check_name"),
    partitioning=DatePartitioning("checked_on"),
)


@dataclass(frozen=True)
class Check:
    """A relation-level check. `rule` receives the relation, followed by any listed in `against`.

    Each failing row counts as one failure, unless `weight` names a column with the failure count.
    `once_per_subject` indicates that the rule returns at most one row per id and timestamp.
    """

    relation: str
    name: str
    rule: Callable[..., DataFrame]
    against: tuple[str, ...] = ()
    weight: str | None = None
    once_per_subject: bool = False

    def failing_rows(self, read_relation: RelationReader) -> DataFrame:
        """Return the rows that violate the rule."""
        return self.rule(
            read_relation(self.relation), *map(read_relation, self.against)
        )


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. All row-level checks on a relation are evaluated in a single scan."""

    relation: str
    name: str
    fails_if: str

    def failing_rows(self, read_relation: RelationReader) -> DataFrame:
        """Return the rows that violate the rule."""
        return read_relation(self.relation).filter(self.fails_if)


@dataclass(frozen=True)
class CheckResult:
    """The failure count of a check. `checked_from` is the start date if it skipped earlier days."""

    relation_name: str
    check_name: str
    failures: int
    checked_from: date | None = None

    @property
    def passed(self) -> bool:
        """Whether the check had no failures."""
        return self.failures == 0


def not_null(relation: str, column: str, where: str = "true") -> RowCheck:
    """Build a check that the column is non-null in all rows matching `where`."""
    return RowCheck(relation, f"not_null:{column}", f"{column} IS NULL AND ({where})")


def unique(relation: str, column: str) -> Check:
    """Build a check that the column has no duplicate values."""
    return Check(
        relation, f"unique:{column}", partial(generic.check_unique, column=column)
    )


def foreign_key_check(
    relation: str, column: str, parent: str, parent_column: str
) -> Check:
    """Build a check that every value of the column exists in the parent relation."""

    def rule(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return generic.find_orphans(child_df, column, parent_df, parent_column)

    return Check(relation, f"relationships:{column}", rule, (parent,))


def accepted_types_check(relation: str) -> Check:
    """Build a check that every account type is in `ACCEPTED_TYPES`."""
    rule = partial(
        generic.check_accepted_values, column=ACCOUNT_TYPE, accepted=ACCEPTED_TYPES
    )
    return Check(relation, "accepted_values", rule)


def period_invariant_checks(relation: str) -> list[Check]:
    """Build an account dimension's join-safety checks: unique keys, one current row, no overlap."""
    return [
        unique(relation, "account_sk"),
        Check(relation, "one_current", periods.check_one_current),
        Check(relation, "no_overlap", periods.overlap_findings, weight="findings"),
    ]


def _declared_checks() -> Iterator[Check | RowCheck]:
    for log in LIFECYCLE_LOGS.values():
        yield from (not_null(log.name, column) for column in get_required_columns(log))

    daily_tables = (relations.INT_ACTIVITY, relations.INT_OPEN_USERS)
    for table in (relations.STG_REOPENED, *daily_tables):
        yield from (not_null(table.name, column) for column in table.key)
    staging_tables = [
        table for table in relations.RELATIONS.values() if table.layer == "stg"
    ]
    for table in (*staging_tables, *daily_tables):
        if table.is_daily_by_key:
            rule = partial(
                generic.check_no_duplicate_days, day=table.key[0], keys=table.key[1:]
            )
        else:
            rule = partial(generic.check_no_duplicates, keys=table.key)
        yield Check(table.name, "no_duplicates", rule, once_per_subject=True)

    history = relations.INT_HISTORY.name
    yield Check(history, "one_created_first", lifecycle.check_one_created_first)

    dim = relations.DIM_ACCOUNT.name
    calendar = relations.DIM_DATE.name
    for column in (
        "account_sk",
        ACCOUNT_ID,
        "is_current",
        "valid_from_at",
        "valid_from_date",
    ):
        yield not_null(dim, column)
    yield from period_invariant_checks(dim)
    yield accepted_types_check(dim)
    yield foreign_key_check(dim, ACCOUNT_ID, history, ACCOUNT_ID)
    yield foreign_key_check(dim, "valid_from_date", calendar, DATE_DAY)
    yield Check(
        dim,
        "row_count",
        generic.check_row_counts,
        (relations.INT_EXPECTED_PERIODS.name,),
    )

    fact = relations.FCT_METRICS.name
    for relation_name in (calendar, fact):
        yield not_null(relation_name, DATE_DAY)
        yield unique(relation_name, DATE_DAY)
    yield RowCheck(fact, f"between:{ACTIVE_RATE}", f"{ACTIVE_RATE} NOT BETWEEN 0 AND 1")
    yield not_null(fact, ACTIVE_RATE, where=f"{OPEN_USERS} > 0")


CHECKS = tuple(_declared_checks())


def get_checks_for(relation_names: Collection[str]) -> list[Check | RowCheck]:
    """Return the checks declared for the given relations or raw logs."""
    return [check for check in CHECKS if check.relation in relation_names]


def select_checks(
    relation_names: Collection[str] = (), check_names: Collection[str] = ()
) -> list[Check | RowCheck]:
    """Filter the declared checks by relation and check name. An empty filter matches all."""
    checks = get_checks_for(relation_names) if relation_names else CHECKS
    if unknown := set(check_names) - {check.name for check in checks}:
        raise ValueError(f"Unknown checks: {sorted(unknown)}.")
    return [check for check in checks if not check_names or check.name in check_names]


def run_checks(
    spark: SparkSession,
    read_relation: RelationReader,
    checks: Collection[Check | RowCheck] = CHECKS,
) -> list[CheckResult]:
    """Run the checks concurrently, read-only. A failing check does not stop the others."""

    def count_failures(check: Check) -> dict[Check, int]:
        total = F.zeroifnull(F.sum(check.weight)) if check.weight else F.count("*")
        return {check: check.failing_rows(read_relation).agg(total).first()[0]}

    def count_failing_rows(relation: str) -> dict[RowCheck, int]:
        rules = [check for check in row_checks if check.relation == relation]
        failing_df = read_relation(relation).filter(
            " OR ".join(f"({rule.fails_if})" for rule in rules)
        )
        counts = failing_df.agg(
            *[F.count_if(F.expr(rule.fails_if)) for rule in rules]
        ).first()
        return dict(zip(rules, counts, strict=True))

    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    jobs = [
        partial(count_failures, check) for check in checks if isinstance(check, Check)
    ]
    jobs += [
        partial(count_failing_rows, name)
        for name in {check.relation for check in row_checks}
    ]
    failure_counts = ChainMap(*run_concurrently(spark, jobs))
    return [
        CheckResult(check.relation, check.name, failure_counts[check])
        for check in checks
    ]


def write_report(
    warehouse: Warehouse, results: Collection[CheckResult], as_of: date
) -> None:
    """Upsert the results for `as_of`, preserving those of other checks, dates and date ranges."""
    rows = [
        (r.relation_name, r.check_name, r.failures, r.passed, as_of, r.checked_from)
        for r in results
    ]
    warehouse[QUALITY_REPORT].upsert(
        create_small_dataframe(warehouse.spark, rows, QUALITY_REPORT.columns)
    )


def read_report(
    warehouse: Warehouse, as_of: date, checked_from: date | None = None
) -> DataFrame:
    """Read the `as_of` results of checks starting at `checked_from`, or of full checks if None."""
    report_df = warehouse[QUALITY_REPORT].read_partitions([as_of])
    report_df = report_df.filter(F.col("checked_from").eqNullSafe(checked_from))
    return report_df.drop("checked_on", "checked_from")
