"""Transfer outcome rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP statuses that count as a successful delivery to the drive.
DELIVERY_OK = (200, 201)
# HTTP status of a stored upload to the landing zone.
UPLOAD_OK = (204,)


def transfer_ok(status: Column | str, ok_codes=DELIVERY_OK) -> Column:
    """True when the status is one of ``ok_codes``; False otherwise and for NULL."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.isin(list(ok_codes)), F.lit(False))
