"""Find out from request logs which service instances an incident affected."""

from faultscope.operators.detail import anomaly_detail
from faultscope.operators.summary import Report, build_report
from faultscope.settings import Settings

__all__ = ["Report", "Settings", "anomaly_detail", "build_report"]
