"""Build YARN IDs from the ``cluster_ts``, ``app_id`` and ``attempt`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtriage.keys import ATTEMPT_KEY


def attempt_id() -> Column:
    return F.format_string("appattempt_%d_%04d_%06d", *ATTEMPT_KEY)


def container_id(container_no: Column, epoch: Column) -> Column:
    """Format a container ID for the report, omitting a null epoch and leaving the container number unpadded."""
    epoch_part = F.when(epoch.isNull(), "").otherwise(F.format_string("e%02d_", epoch))
    return F.format_string(
        "container_%s%d_%04d_%02d_%d", epoch_part, *ATTEMPT_KEY, container_no
    )


def attempt_label(key: Column) -> Column:
    """Join the three fields of an attempt key struct with underscores, without padding."""
    return F.concat_ws("_", *[key[name] for name in ATTEMPT_KEY])
