"""Every version of every mirrored database row, from its changes in order.

A row's changes are folded one after another, which no aggregate does within
bounded memory: the cells of a version are those of the one before with the
written columns replaced.  So changes are hash-partitioned by row and sorted by
Spark (which spills), and each task streams them, holding the cells of one row
at a time, however long its history is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.operators.changes import DELETE_OP

VERSION_SCHEMA = (
    "target STRING, rowkey STRING, version BIGINT, op STRING, cells MAP<STRING,STRING>, "
    "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)
_COLUMNS = ["target", "rowkey", "version", "op", "cells", "valid_from", "valid_to"]


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    row, version, cells, since, open_version = None, 0, {}, None, None
    for batch in batches:
        done = []
        for target, rowkey, op, written, ts in batch.itertuples(index=False, name=None):
            if (target, rowkey) != row:
                if open_version:
                    done.append((*open_version, None))
                row, version, cells, since, open_version = (target, rowkey), 0, {}, ts, None
            version += 1
            since = max(since, ts)
            if open_version:  # the version before is valid until this change
                done.append((*open_version, since))
            if op == DELETE_OP:
                cells, open_version = {}, None
            else:
                cells = cells | dict(written)
                open_version = (target, rowkey, version, op, cells, since)
        yield pd.DataFrame(done, columns=_COLUMNS)
    if open_version:
        yield pd.DataFrame([(*open_version, None)], columns=_COLUMNS)


def row_versions(decoded: DataFrame) -> DataFrame:
    """One row per write of ``decoded`` changes (with their ``ts``): the row's cells after it, and when they were valid.

    Changes of a row are taken by offset, partition and topic.  ``version`` counts them from 1, deletes too; after a
    delete a row starts empty.  ``valid_from`` is the latest time among the changes so far, since times arrive out of
    order; ``valid_to`` is that of the next change, null for the last.
    """
    ordered = decoded.repartition("target", "rowkey").sortWithinPartitions("target", "rowkey", "offset", "partition", "topic")
    return ordered.select("target", "rowkey", "op", "cells", F.col("ts")).mapInPandas(_fold, VERSION_SCHEMA)
