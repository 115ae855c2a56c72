"""Named data-quality rules that warn, drop rows or fail a run.

A rule is a SQL predicate over the cleaned row. A row violates it when the
predicate is false or NULL, as in ``WHERE``. All rules of a table are counted
in one aggregate over the rows that reach them (partial aggregation, a
one-row shuffle), before anything is dropped, so a fail rule aborts a run even
when the offending row would also have been dropped. Only the columns the
rules read are scanned for that count.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str

    def ok(self) -> Column:
        return F.coalesce(F.expr(self.predicate).cast("boolean"), F.lit(False))

    def violated(self) -> Column:
        return ~self.ok()


class QualityFailure(RuntimeError):
    """Raised before writing when a fail rule is violated."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        detail = ", ".join(f"{k}: {v} rows" for k, v in violations.items())
        super().__init__(f"{table}: fail rule violated ({detail}); nothing was written")


@dataclass(frozen=True)
class RuleSet:
    table: str
    rules: tuple[Rule, ...]

    def of(self, action: str) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.action == action)

    def any_violated(self, action: str) -> Column:
        flags = [r.violated() for r in self.of(action)]
        result = F.lit(False)
        for f in flags:
            result = result | f
        return result

    def kept(self, df: DataFrame) -> DataFrame:
        """Rows that pass every drop rule."""
        return df.where(~self.any_violated(DROP))

    def failed_drop_rules(self) -> Column:
        """Names of the violated drop rules, ascending."""
        names = sorted(self.of(DROP), key=lambda r: r.name)
        flagged = F.array(*[F.when(r.violated(), F.lit(r.name)) for r in names])
        return F.filter(flagged, lambda x: x.isNotNull())

    def quarantined(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Rows removed by the drop rules, with the names of the rules each broke."""
        return df.where(self.any_violated(DROP)).select(*columns, self.failed_drop_rules().alias("failed_rules"))

    def measure(self, df: DataFrame) -> DataFrame:
        """One row: rows checked, violations per rule, rows dropped and kept rows warned."""
        drop_any = self.any_violated(DROP)
        warn_any = self.any_violated(WARN)
        aggs = [F.count(F.lit(1)).alias("rows_checked")]
        aggs += [F.count_if(r.violated()).alias(f"v_{i}") for i, r in enumerate(self.rules)]
        aggs += [
            F.count_if(drop_any).alias("rows_dropped"),
            F.count_if(~drop_any & warn_any).alias("rows_warned"),
        ]
        return df.agg(*aggs)

    def metrics_rows(self, measured: DataFrame) -> DataFrame:
        """Unpivot a ``measure`` row into one row per rule."""
        parts = ", ".join(
            f"'{r.name}', '{r.action}', v_{i}" for i, r in enumerate(self.rules)
        )
        return measured.selectExpr(
            f"'{self.table}' AS table_name",
            "rows_checked",
            f"stack({len(self.rules)}, {parts}) AS (rule_name, action, violations)",
        ).select(
            "table_name",
            "rule_name",
            "action",
            F.col("rows_checked").cast("long").alias("rows_checked"),
            F.col("violations").cast("long").alias("violations"),
        )

    def check(self, df: DataFrame) -> "QualityReport":
        """Count every rule (one Spark job) and return the figures."""
        row = self.measure(df).first()
        per_rule = {r.name: int(row[f"v_{i}"]) for i, r in enumerate(self.rules)}
        return QualityReport(
            table=self.table,
            rules=self.rules,
            rows_checked=int(row["rows_checked"]),
            violations=per_rule,
            rows_dropped=int(row["rows_dropped"]),
            rows_warned=int(row["rows_warned"]),
        )


@dataclass(frozen=True)
class QualityReport:
    table: str
    rules: tuple[Rule, ...]
    rows_checked: int
    violations: dict[str, int]
    rows_dropped: int
    rows_warned: int

    @property
    def failed(self) -> dict[str, int]:
        return {r.name: self.violations[r.name] for r in self.rules if r.action == FAIL and self.violations[r.name]}

    @property
    def rows_kept(self) -> int:
        return self.rows_checked - self.rows_dropped

    def to_frame(self, spark) -> DataFrame:
        """One row per rule: table_name, rule_name, action, rows_checked, violations."""
        rows = [(self.table, r.name, r.action, self.rows_checked, self.violations[r.name]) for r in self.rules]
        return spark.createDataFrame(
            rows, "table_name string, rule_name string, action string, rows_checked bigint, violations bigint"
        )

    def raise_on_failure(self) -> None:
        if self.failed:
            raise QualityFailure(self.table, self.failed)
