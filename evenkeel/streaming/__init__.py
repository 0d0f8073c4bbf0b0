"""Streaming jobs that incrementally update stored tables as files arrive."""

from evenkeel.streaming.metrics import stream_daily_stress, stream_live_metrics
from evenkeel.streaming.responses import stream_curate_responses, stream_master_rows
from evenkeel.streaming.status import stream_drop_readiness, stream_student_status

__all__ = [
    "stream_curate_responses",
    "stream_daily_stress",
    "stream_drop_readiness",
    "stream_live_metrics",
    "stream_master_rows",
    "stream_student_status",
]
