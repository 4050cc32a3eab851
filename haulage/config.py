"""Shared constants and the location of the job's working storage."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Reference time used when a caller does not pass one; it replaces the wall
# clock so that reports are reproducible.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 31, 18, 0, 0)

# Category values as the source system writes them (Portuguese).
STATUS_AVAILABLE = "Disponível"
STATUS_ON_TRIP = "Em viagem"
STATUS_MAINTENANCE = "Manutenção"

PRIORITY_HIGH = "Alta"
PRIORITY_MEDIUM = "Média"
PRIORITY_LOW = "Baixa"

# Event kinds that carry a service odometer reading.
SERVICE_EVENT_KINDS = ("Manutenção Preventiva", "Revisão Completa")

# Status document decoration: status -> (colour, icon).
STATUS_INFO = {
    "Disponível": ("verde", "✅"),
    "Em viagem": ("azul", "🚛"),
    "Manutenção": ("vermelho", "🔧"),
}

# Alert decoration: priority -> (colour, weight).
PRIORITY_INFO = {
    "Alta": ("#FF0000", 3),
    "Média": ("#FFA500", 2),
    "Baixa": ("#008000", 1),
}

# Dashboard chart labels for the three status counters, in chart order.
STATUS_SHARE_LABELS = (
    ("Disponíveis", "available"),
    ("Em Viagem", "on_trip"),
    ("Manutenção", "in_maintenance"),
)

# Location table sort weight per status; anything else sorts first with 0.
STATUS_SORT_WEIGHT = {
    "Disponível": 1,
    "Em viagem": 2,
    "Manutenção": 3,
}

# Fleet map marker colours per status; anything else is gray.
MAP_COLORS = {
    "Disponível": "#28a745",
    "Em viagem": "#007bff",
    "Manutenção": "#dc3545",
}
MAP_DEFAULT_COLOR = "gray"

SERVICE_INTERVAL_KM = 5000
DEFAULT_LOCATION = "Base"
MISSING_TEXT = "N/A"
DASHBOARD_KEY = "dashboard"


def work_root(spark: SparkSession) -> str:
    """Shared folder for the job's intermediate and output tables.

    Uses the cluster's ``spark.checkpoint.dir``. A local session without a
    checkpoint folder gets a fresh one, registered so that ``DataFrame.checkpoint``
    works too. On a cluster a missing setting is an error, as executors do not
    share local folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="haulage-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared work root."""
    return f"{work_root(spark)}/haulage/{job}/{uuid.uuid4().hex}"
