"""Jobs that build and publish the incident report and its detail tables from typed input tables."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators.combine import union_with_label
from faultscope.operators.detail import DETAIL_COLUMNS, anomaly_detail, evaluate_logs
from faultscope.operators.summary import Report, build_report
from faultscope.plans import shared_sql as sql
from faultscope.runtime import make_scratch_path
from faultscope.settings import DEFAULTS, SERIES_KEYS, Settings
from faultscope.sinks.datasets import Publication, publish
from faultscope.sources.tables import read_logs, read_parquet, read_table, table_path

logger = logging.getLogger(__name__)

REPORT_INPUTS = ("simple_log", "pfe_log", "work_state", "customer_instances")


def run_report(
    spark: SparkSession,
    simple_path: str,
    pfe_path: str,
    work_state_path: str,
    customers_path: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    file_format: str = "parquet",
    read: Callable[[SparkSession, str, str], DataFrame] = read_parquet,
) -> Publication:
    """Run the report pipeline on four inputs and publish its three datasets to ``output_dir``.

    ``settings`` controls per-datacenter grouping and the latency percentile. ``read`` loads a path
    using the declared schema of the named table.
    """
    report = build_report(
        {
            "simple": read(spark, simple_path, "simple_log"),
            "pfe": read(spark, pfe_path, "pfe_log"),
        },
        read(spark, work_state_path, "work_state"),
        read(spark, customers_path, "customer_instances"),
        settings,
    )
    return publish_report(report, output_dir, file_format)


def publish_report(
    report: Report,
    output_dir: str,
    file_format: str = "parquet",
    **extra_datasets: DataFrame,
) -> Publication:
    """Publish a report, logging the control total check result and saving it as metadata."""
    if report.control_ok:
        logger.info(
            "control sum holds: the history volumes add up to the logs' requests"
        )
    else:
        logger.warning(
            "control sum fails: the history volumes do not add up to the logs' requests"
        )
    datasets = report.datasets() | extra_datasets
    return publish(datasets, output_dir, file_format, control_ok=report.control_ok)


def _run_report_from_dir(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings = DEFAULTS,
    file_format: str = "parquet",
) -> Publication:
    paths = [table_path(data_dir, table) for table in REPORT_INPUTS]
    output_dir = output_dir or make_scratch_path(spark, "report")
    return run_report(spark, *paths, output_dir, settings, file_format)


def incident_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each instance by its share of anomalous request types in both logs."""
    return _run_report_from_dir(spark, data_dir, output_dir, settings).read("Statistic")


INCIDENT_REPORT_SQL = sql.summary(sql.both_details())


def incident_report_by_dc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each instance separately in every datacenter that served it."""
    return incident_report(spark, data_dir, output_dir, replace(settings, by_dc=True))


INCIDENT_REPORT_BY_DC_SQL = sql.summary(
    sql.both_details("dc, instance"), "dc, instance"
)


def report_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the report as three CSV datasets, then read back and return their keys and scores."""
    publication = _run_report_from_dir(
        spark, data_dir, output_dir, settings.require_merged(), "csv"
    )
    score_dfs = {
        name: publication.read(name).selectExpr(
            *SERIES_KEYS, "double(anomaly_adj) AS score"
        )
        for name in ("Simple", "PFE")
    }
    score_dfs["Statistic"] = publication.read("Statistic").selectExpr(
        "instance",
        "dc_origin",
        "greatest(anomaly_adj_simple, anomaly_adj_pfe) AS score",
    )
    return union_with_label(score_dfs, "dataset").select(
        "dataset", *SERIES_KEYS, "dc_origin", "score"
    )


REPORT_PUBLISH_SQL = f"""
    WITH details AS MATERIALIZED {sql.both_details()}
    SELECT 'Statistic' AS dataset, instance, NULL::VARCHAR AS request_type, dc_origin,
           greatest(anomaly_adj_simple, anomaly_adj_pfe) AS score
    FROM ({sql.summary("details")})
    UNION ALL
    SELECT if(log_name = 'pfe', 'PFE', 'Simple'), instance, request_type, NULL, anomaly_adj
    FROM details"""


def _publish_detail(
    detail_df: DataFrame, name: str, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or make_scratch_path(detail_df.sparkSession, "detail")
    return publish({name: detail_df.sort(*SERIES_KEYS)}, output_dir).read(name)


def anomaly_detail_simple(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the Simple log's detail table: five metrics per series, with raw and adjusted flags."""
    detail_df = anomaly_detail(read_table(spark, data_dir, "simple_log"), settings)
    return _publish_detail(detail_df, "Simple", output_dir)


ANOMALY_DETAIL_SIMPLE_SQL = f"SELECT * FROM {sql.SIMPLE_DETAIL}"


def anomaly_detail_pfe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the PFE log's detail table, excluding low-activity request types."""
    detail_df = anomaly_detail(
        read_table(spark, data_dir, "pfe_log"), settings, active_only=True
    )
    return _publish_detail(detail_df, "PFE", output_dir)


ANOMALY_DETAIL_PFE_SQL = f"SELECT * FROM {sql.detail(sql.active_rows('pfe_log'))}"


def anomaly_detail_by_dc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both logs' detail tables with bands and flags computed per datacenter and series."""
    settings = replace(settings, by_dc=True)
    details_df = evaluate_logs(read_logs(spark, data_dir), settings)
    return details_df.selectExpr("log_name", *settings.series_keys, *DETAIL_COLUMNS)


ANOMALY_DETAIL_BY_DC_SQL = f"SELECT * FROM {sql.both_details('dc, instance')}"


def anomaly_detail_p95(
    spark: SparkSession,
    data_dir: str,
    percentile: int = 95,
    incident_day: date | None = None,
) -> DataFrame:
    """Return the Simple log's detail table using tail latency instead of the default percentile."""
    settings = Settings(percentile=percentile, incident_day=incident_day)
    return anomaly_detail(read_table(spark, data_dir, "simple_log"), settings)


ANOMALY_DETAIL_P95_SQL = f"SELECT * FROM {sql.detail(sql.SIMPLE_ROWS, percent=95)}"
