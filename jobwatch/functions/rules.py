"""Classification rules as data.

Each rule set is an ordered list; the first rule that holds gives the label.
Patterns are SQL ``LIKE`` patterns matched ignoring case, and a null input
matches no pattern. Keeping the rules as data lets a team replace them
without touching the report code.
"""

from __future__ import annotations

# Workload category of a run: (column, like-pattern, label), first match wins.
# Columns are the run's sub_application, folder and job_name.
EXECUTION_CATEGORY_RULES: list[tuple[str, str, str]] = [
    ("sub_application", "%HAMMUR%", "Hammurabi"),
    ("sub_application", "%DATAX%", "Data X"),
    ("sub_application", "%TRANSF%", "Data X"),
    ("sub_application", "%APX%", "APX"),
    ("folder", "%03", "APX"),
    ("folder", "%04", "APX"),
    ("sub_application", "%HDFS%", "HDFS"),
    ("sub_application", "%MASTER%", "Ingesta/Procesamiento"),
    ("sub_application", "%RAW%", "Ingesta/Procesamiento"),
    ("sub_application", "INGESTA%", "Ingesta/Procesamiento"),
    ("job_name", "%CP%", "Ingesta/Procesamiento"),
    ("job_name", "%VP0%", "Hammurabi"),
]
EXECUTION_CATEGORY_DEFAULT = "Otros"

# Cadence of a folder in the failure report: (like-pattern, label).
REPORT_FREQUENCY_RULES: list[tuple[str, str]] = [
    ("%DIA%", "Diaria"),
    ("%DAY%", "Diaria"),
    ("%MEN%", "Mensual"),
    ("%MON%", "Mensual"),
    ("%TMP%", "Temporal"),
]
REPORT_FREQUENCY_DEFAULT = "Otros"

# Cadence of a folder in the blacklist aging view: (like-pattern, label);
# no match gives null.
AGING_FREQUENCY_RULES: list[tuple[str, str]] = [
    ("%DIA%", "Diario"),
    ("%MEN%", "Mensual"),
]
AGING_FREQUENCY_DEFAULT = None

# Run statuses that mean failure and success, compared in lower case.
FAILED_STATUSES = ("notok", "ended not ok")
SUCCEEDED_STATUSES = ("ok", "ended ok")
# Statuses of runs that have not finished yet.
UNFINISHED_STATUSES = ("executing", "wait condition")

# Ownership classes of a failed run (execution_type).
TYPE_RELIABILITY = "Reliability"
TYPE_PROJECTS = "Proyectos"
TYPE_TEMPORARY = "Temporales"
TYPE_APX = "APX"
TYPE_OTHER = "Otros"
# Folder suffixes that mark the APX platform.
APX_FOLDER_PATTERNS = ("%03", "%04")
# Ownership classes eligible for the blacklist.
BLACKLIST_ELIGIBLE_TYPES = (TYPE_PROJECTS, TYPE_RELIABILITY)

# Launch-variable patterns that name a job's configuration, in priority order:
# (like-pattern, marker).
CONFIG_VARIABLE_PATTERNS: list[tuple[str, str]] = [
    ("%-pe-% -o %", "-pe-"),
    ("%-gl-% -o %", "-gl-"),
]
CONFIG_NAME_END = " -o "
TRANSFER_ID_WORD = "transferid"
TRANSFER_ID_END = "-n"

# Hand-typed reservation dates: literal repairs applied before parsing.
RESERVATION_DATE_REPAIRS: list[tuple[str, str]] = [
    ("//", "/"),
    ("20222", "2022"),
]

# Labels written by the readers.
ORIGIN_ACTIVE = "AJF"
ORIGIN_HISTORY = "ConsultaStatus"
UNDEFINED = "Undefined"
BLACKLISTED_YES = "Si"
BLACKLISTED_NO = "No"
