"""Object-key and path expressions for the tenant zones of the store.

Zones, relative to the store root::

    {tenant}/raw_data/{source}/{file}                 landing
    {tenant}/historical_raw_data/{hour}/{file}        raw history
    {tenant}/data_catalog/{table}/{file}              staging (catalog)
    clean_data/{lower tenant}/...                     clean Parquet
    historical_clean_data/{lower tenant}/{hour}/...   clean history
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone names as they appear in object keys.
LANDING_ZONE = "raw_data"
RAW_HISTORY_ZONE = "historical_raw_data"
CATALOG_ZONE = "data_catalog"
CLEAN_ZONE = "clean_data"
CLEAN_HISTORY_ZONE = "historical_clean_data"

# Defaults applied to upload requests that omit a field.
MISSING_TENANT = "CLIENT_ID_MISSING"
DEFAULT_SOURCE = "DEFAULT_SOURCE"
DEFAULT_LAST_FILE = "False"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_segment(c: Column | str) -> Column:
    """Text before the first ``/`` (the whole text when there is none)."""
    return F.substring_index(_col(c), "/", 1)


def segment(c: Column | str, n: int) -> Column:
    """The n-th (1-based) ``/``-separated segment; empty when absent."""
    return F.split_part(_col(c), F.lit("/"), F.lit(n))


def basename(c: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(c), "/", -1)


def table_name(name: Column | str, strip_part: bool = False) -> Column:
    """Remove the last extension; leading periods do not start one.

    ``a.tar.gz`` gives ``a.tar``, ``.env`` stays ``.env``, ``a.`` gives ``a``.
    With ``strip_part`` a trailing ``.part-<digits>`` is removed as well, so
    the parts of a multi-file extract (``sales.part-00001.csv``) share the
    table ``sales``.
    """
    stem = F.regexp_replace(_col(name), r"(?s)^(\.*[^.].*)\.[^.]*$", "$1")
    return F.regexp_replace(stem, r"(?s)^(.+)\.part-[0-9]+$", "$1") if strip_part else stem


def extract_file_name(table: Column | str, part: Column | str, parts: Column | str) -> Column:
    """Upload name of one part of an extract: ``{table}.csv``, or
    ``{table}.part-NNNNN.csv`` when the extract has several parts."""
    return F.when(_col(parts) <= 1, F.concat(_col(table), F.lit(".csv"))).otherwise(
        F.concat(_col(table), F.lit(".part-"), F.lpad(_col(part).cast("string"), 5, "0"),
                 F.lit(".csv")))


def is_folder_marker(c: Column | str) -> Column:
    return _col(c).endswith("/")


def hour_label(run_ts: datetime) -> str:
    """The hourly snapshot label ``YYYY_MM_DD_HH`` of a run time."""
    return run_ts.strftime("%Y_%m_%d_%H")


def date_label(run_ts: datetime) -> str:
    """The run date ``YYYY-MM-DD`` stamped on clean rows."""
    return run_ts.strftime("%Y-%m-%d")


def landing_key(tenant: Column | str, source: Column | str, file_name: Column | str) -> Column:
    """``{tenant}/raw_data/{source}/{file}``; NULL when any part is NULL."""
    return F.concat(_col(tenant), F.lit(f"/{LANDING_ZONE}/"), _col(source), F.lit("/"),
                    _col(file_name))


def raw_history_key(tenant: Column | str, hour: Column | str, file: Column | str) -> Column:
    return F.concat(_col(tenant), F.lit(f"/{RAW_HISTORY_ZONE}/"), _col(hour), F.lit("/"),
                    _col(file))


def catalog_key(tenant: Column | str, table: Column | str, file: Column | str) -> Column:
    return F.concat(_col(tenant), F.lit(f"/{CATALOG_ZONE}/"), _col(table), F.lit("/"),
                    _col(file))


def clean_history_key(tenant_dir: Column | str, hour: Column | str, file: Column | str) -> Column:
    return F.concat(F.lit(f"{CLEAN_HISTORY_ZONE}/"), _col(tenant_dir), F.lit("/"), _col(hour),
                    F.lit("/"), _col(file))


def is_unsafe_key(tenant: Column | str, key: Column | str) -> Column:
    """A key that must not be written: empty tenant, a ``..`` segment or absolute."""
    k = _col(key)
    return (F.coalesce(_col(tenant), F.lit("")) == "") | k.startswith("/") | \
        F.array_contains(F.split(k, "/"), "..")
