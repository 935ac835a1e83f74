"""The incident report: a score per instance, and the detail tables behind it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named
from faultscope.operators.detail import DETAIL_COLUMNS, evaluate_logs_with_control_sum
from faultscope.operators.work_state import aggregate_indicators
from faultscope.runtime import checkpoint
from faultscope.settings import DEFAULTS, Settings


class EvaluatedLogs(NamedTuple):
    """The stored details of both logs, and the verdict of their control sums."""

    details: DataFrame
    control_ok: bool


@dataclass(frozen=True)
class Report:
    """The three tables of a report, each in key order, and the verdict of its control sum."""

    summary: DataFrame
    simple_detail: DataFrame
    pfe_detail: DataFrame
    control_ok: bool

    def datasets(self) -> dict[str, DataFrame]:
        """Give the tables under the names that they are published with."""
        return {
            "Statistic": self.summary,
            "Simple": self.simple_detail,
            "PFE": self.pfe_detail,
        }


def build_report(
    logs: Mapping[str, DataFrame],
    work_state: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
) -> Report:
    """Judge the logs 'simple' and 'pfe' and score every instance that either one reports."""
    return assemble_report(
        evaluate_for_report(logs, settings), work_state, customers, settings
    )


def evaluate_for_report(
    logs: Mapping[str, DataFrame],
    settings: Settings,
    latest_days: Mapping[str, date] | None = None,
) -> EvaluatedLogs:
    """The first half of :func:`build_report`, which needs only the logs."""
    details, control_ok = evaluate_logs_with_control_sum(logs, settings, latest_days)
    return EvaluatedLogs(checkpoint(details), control_ok)


def assemble_report(
    judged: EvaluatedLogs,
    work_state: DataFrame,
    customers: DataFrame,
    settings: Settings,
) -> Report:
    """The second half, which starts no job."""
    details, control_ok = judged

    def detail_of(log_name: str) -> DataFrame:
        rows = details.filter(f"log_name = '{log_name}'")
        return rows.selectExpr(*settings.series_keys, *DETAIL_COLUMNS).sort(
            *settings.series_keys
        )

    summary = summarize(details, work_state, customers, settings)
    return Report(
        summary.sort(*settings.parent_keys),
        detail_of("simple"),
        detail_of("pfe"),
        control_ok,
    )


def summarize(
    details: DataFrame,
    work_state: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Give each instance's share of flagged series per log, its work state and home datacenter.

    Reading the result fails, naming the instance, if the register lists a reported one twice.
    """
    parent_keys = settings.parent_keys
    scores = details.groupBy(*parent_keys).agg(
        *named(
            anomaly_adj_simple="avg(if(log_name = 'simple', anomaly_adj, NULL))",
            anomaly_adj_pfe="avg(if(log_name = 'pfe', anomaly_adj, NULL))",
        )
    )
    register = customers.groupBy("instance").agg(
        *named(listings="count(*)", listed_origin="max(dc_origin)")
    )
    complaint = (
        "'the customer register lists instance \"' || instance || '\" more than once'"
    )
    return (
        scores.join(aggregate_indicators(work_state, parent_keys), parent_keys, "left")
        .join(register, "instance", "left")
        .selectExpr(
            *parent_keys,
            f"if(listings > 1, raise_error({complaint}), listed_origin) AS dc_origin",
            "day_state",
            "biweek_state",
            "anomaly_adj_simple",
            "anomaly_adj_pfe",
        )
    )


def instance_scores(detail: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the series, significant ones and flagged ones per ``keys``, and give their score."""
    return detail.groupBy(*keys).agg(
        *named(
            series="count(*)",
            significant="count(anomaly_adj)",
            flagged="count_if(anomaly_adj = 1)",
            score="avg(anomaly_adj)",
        )
    )
